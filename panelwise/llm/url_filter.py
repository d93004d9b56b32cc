"""Check web captures against the blocklists and allowlists in effect at fetch time.

Each list is a change log of dated entries. These are converted to validity intervals and matched
to captures with an as-of join on the fetch date, so later changes never affect earlier verdicts.

A pattern is a host with an optional path, such as ``example.com/forum``. It covers the host's
subdomains and everything below the path. Matching is an equi-join on a URL's host suffixes and
path prefixes, so a host with millions of rules or captures does not cause a join explosion.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.dates import utc_date
from panelwise.llm.columns import temp_column_name, with_struct_fields
from panelwise.operators.skew import join_lookup
from panelwise.sources.scratch import checkpoint

# Captures the host and path, skipping the optional scheme, user info and port.
_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]]*\]|[^/?#:\\]*)[^/?#\\]*([^?#]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list ``entries`` to validity intervals.

    An entry has ``list_name``, ``pattern``, ``action`` (``block``, ``allow`` or ``remove``), a
    ``listed_on`` date and a nullable ``expires_on`` date. It is valid from ``listed_on`` until it
    expires or is superseded by the next entry for the same list and pattern.

    The result has ``list_name``, the canonical ``pattern``, ``action``, ``valid_from`` and the
    exclusive ``valid_to``, which is null for open intervals. Entries are deduplicated per list,
    pattern and day, preferring ``remove`` over ``block`` over ``allow``, then the latest expiry.
    Entries without a host, a date or a known action are ignored. A null list name is treated as
    its own list.
    """
    valid_entries = entries.filter(
        (F.size(_host_labels(F.col("pattern"))) > 0)
        & F.col("action").isin("block", "allow", "remove")
        & F.isnotnull("listed_on")
    )
    pattern = _build_url_pattern(
        _host_labels(F.col("pattern")), _path_segments(F.col("pattern"))
    ).alias("pattern")
    valid_from = _as_date(entries, "listed_on").alias("valid_from")
    # Keep one row per day, so a pattern's history is bounded by the date range, not the log size.
    daily = valid_entries.groupBy("list_name", pattern, valid_from).agg(
        F.max(
            F.struct(
                "action",
                F.isnull("expires_on"),
                _as_date(entries, "expires_on").alias("expiry"),
            )
        ).alias("entry")
    )
    window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    valid_to = F.least(F.lead("valid_from").over(window), "entry.expiry").alias(
        "valid_to"
    )
    intervals = daily.select(
        "list_name", "pattern", "entry.action", "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the list verdict to ``captures`` (``url``, ``fetched_at``) as of their UTC fetch date.

    ``n_entries`` counts the active entries that match the URL. The entry with the most host labels,
    then the most path segments, takes precedence; ties prefer ``block`` over ``allow``, then the
    first list by name. It supplies ``blocked``, ``list_name``, ``pattern`` and ``valid_from``.

    Host matching is case-insensitive, and scheme, user, port, query and fragment are ignored. Every
    row is kept, and duplicates get the same verdict. A capture is not blocked if it has no active
    entry or if its URL or fetch time is null or empty. URLs may be of any length.
    """
    intervals = checkpoint(build_validity_intervals(entries))
    n_labels = F.size(_host_labels(F.col("pattern")))
    n_segments = F.size(_path_segments(F.col("pattern")))
    max_labels, max_segments = intervals.agg(F.max(n_labels), F.max(n_segments)).first()
    ranked_entry = F.struct(
        -n_labels,
        -n_segments,
        F.expr("action = 'allow' AS allowed"),
        *intervals.drop("action").columns,
    )
    timelines = intervals.groupBy("pattern").agg(
        F.collect_list(ranked_entry).alias("timeline")
    )

    # Truncate hosts and paths to the maximum pattern depth, as deeper parts cannot affect a match.
    host = F.reverse(F.slice(F.reverse(_host_labels(F.col("url"))), 1, max_labels or 0))
    path = F.slice(_path_segments(F.col("url")), 1, max_segments or 0)
    fetch_date = _as_date(captures, "fetched_at")
    visit = F.struct(host.alias("host"), path.alias("path"), fetch_date.alias("day"))
    visits = checkpoint(captures.select(visit.alias("visit")).distinct())

    candidates = visits.withColumn(
        "pattern", F.explode(_covering_patterns(F.col("visit")))
    )
    active_entries = join_lookup(candidates, timelines, ["pattern"]).selectExpr(
        "visit",
        """explode(filter(timeline, entry -> entry.valid_from <= visit.day
            AND (entry.valid_to IS NULL OR visit.day < entry.valid_to))) AS entry""",
    )
    join_key = temp_column_name()
    match_col = temp_column_name()
    verdicts = active_entries.groupBy(F.col("visit").alias(join_key)).agg(
        F.expr("struct(min(entry) AS entry, count(*) AS n_entries)").alias(match_col)
    )
    joined = join_lookup(
        captures.withColumn(join_key, visit), verdicts, [join_key], "left"
    )
    entry = F.col(match_col)["entry"]
    verdict = F.struct(
        F.coalesce(~entry["allowed"], F.lit(False)).alias("blocked"),
        *(entry[name].alias(name) for name in ("list_name", "pattern", "valid_from")),
        F.coalesce(F.col(match_col)["n_entries"], F.lit(0)).alias("n_entries"),
    )
    return with_struct_fields(joined, verdict).drop(join_key, match_col)


def _as_date(df: DataFrame, col_name: str) -> Column:
    is_timestamp = df.select(col_name).dtypes[0][1] == "timestamp"
    return utc_date(col_name) if is_timestamp else F.col(col_name).cast("date")


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(F.trim(url), _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.regexp_extract(F.trim(url), _URL_PATTERN, 2), r"[/\\]"), ""
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(visit: Column) -> Column:
    """Return every combination of the visit's host suffixes and path prefixes."""
    host, path = visit["host"], visit["path"]

    def build_suffix_patterns(_: Column, index: Column) -> Column:
        suffix = F.slice(host, index + 1, F.size(host))
        depths = F.sequence(F.lit(0), F.size(path))
        return F.transform(
            depths, lambda depth: _build_url_pattern(suffix, F.slice(path, 1, depth))
        )

    return F.flatten(F.transform(host, build_suffix_patterns))
