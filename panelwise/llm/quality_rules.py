"""Rule-based quality filtering, with thresholds that adapt to each language and source.

Text metrics are computed once. Quantile sketches of the metrics give per-group outlier bounds
(Tukey fences), which are joined back to the documents. Each bound lies a multiple of the
interquartile range (IQR) beyond a quartile rather than at a fixed percentile, so a group without
outliers loses no rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm import quantile_sketch
from panelwise.llm.columns import map_texts, temp_column_name, with_struct_fields
from panelwise.llm.words import NON_SPACE, TokenizedTexts, split_words, utf8_bytes
from panelwise.operators.skew import join_lookup
from panelwise.sources.scratch import checkpoint

SYMBOLS = b"#*$%&|<>"
# Fixed limits for all groups: minimum word count and maximum percentage of repeated words.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

TEXT_METRICS_TYPE = pa.struct(
    dict.fromkeys(
        ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        + ("n_lines", "n_capitals", "n_doubled_words"),
        pa.int64(),
    )
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that flags high outliers of a metric ratio, and also low outliers if ``two_sided``.

    ``min_spread`` is a floor on the IQR, which can be near zero when most documents in a group
    have the same value.
    """

    name: str
    ratio: str
    min_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.75, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.03),
    QualityRule("capitals", "n_capitals / word_chars", 0.08),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.17),
    QualityRule("doubled_words", "n_doubled_words / n_words", 0.06),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the exact counts in :data:`TEXT_METRICS_TYPE`, which are all 0 for null and empty texts.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words in an 8-gram that occurs more than once in the text.
    ``n_doubled_words`` counts words equal to the previous word, and ``n_capitals`` counts A to Z.
    """
    return with_struct_fields(
        docs, map_texts(_compute_metrics_batch, TEXT_METRICS_TYPE)
    )


def build_metric_sketches(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``rule`` from texts that pass the fixed limits."""
    ratios = ", ".join(f"'{rule.name}', double({rule.ratio})" for rule in rules)
    ratios_df = metrics_df.filter(~_fails_fixed_limits()).selectExpr(
        "lang", "source", f"stack({len(rules)}, {ratios}) AS (rule, value)"
    )
    return quantile_sketch.sketch(ratios_df, ["lang", "source", "rule"])


def fit_outlier_bounds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    spreads: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Compute ``fences`` per ``lang`` and ``source``: a map from rule to ``low`` and ``high`` bounds.

    ``sketches`` may be a union of several :func:`build_metric_sketches` results. Groups with fewer
    than ``min_docs`` texts fall back to their language's merged sketch, then to the global sketch.
    """
    # Scopes in fallback order: 0 = group, 1 = language, 2 = global.
    scopes = F.expr("""explode(array(
        named_struct('scope', 0, 'lang', lang, 'source', source),
        named_struct('scope', 1, 'lang', lang, 'source', NULL),
        named_struct('scope', 2, 'lang', NULL, 'source', NULL))) AS pool""")
    merged_sketches = quantile_sketch.merge(
        sketches.select("*", scopes), ["pool", "rule"]
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged_sketches, ["pool", "rule"], {"q1": 0.25, "q3": 0.75}
    )
    pool_quartiles = (
        quartiles.filter(f"count >= {min_docs} OR pool.scope = 2")
        .groupBy("pool")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(rule, struct(q1, q3)))) AS quartiles"
            )
        )
    )

    def build_bounds_entry(rule: QualityRule) -> list[Column]:
        q1 = F.col("quartiles")[rule.name]["q1"]
        q3 = F.col("quartiles")[rule.name]["q3"]
        margin = spreads * F.greatest(q3 - q1, F.lit(rule.min_spread))
        low = q1 - margin if rule.two_sided else F.lit(0.0)
        return [
            F.lit(rule.name),
            F.struct(low.alias("low"), (q3 + margin).alias("high")),
        ]

    bounds = F.create_map(
        [part for rule in rules for part in build_bounds_entry(rule)]
    ).alias("fences")
    groups = sketches.select("lang", "source").distinct().select("*", scopes)
    candidate_bounds = join_lookup(
        groups, pool_quartiles.select("pool", bounds), ["pool"]
    )
    return candidate_bounds.groupBy("lang", "source").agg(
        F.expr("min_by(fences, pool.scope) AS fences")
    )


def apply_outlier_bounds(
    metrics_df: DataFrame, bounds_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Join each row of metrics to its group's outlier bounds and add the filter results.

    ``base_failed`` flags rows that violate a fixed limit. For other rows, ``broken_rules`` lists
    the rules whose bounds are exceeded, and ``kept`` is true if there are none. Bounds are
    inclusive, and groups without bounds are checked only against the fixed limits.
    """
    join_key = temp_column_name()
    bounds_col = temp_column_name()
    group = F.struct("lang", "source")
    lookup_df = bounds_df.select(group, "fences").toDF(join_key, bounds_col)
    joined_df = join_lookup(
        metrics_df.withColumn(join_key, group), lookup_df, [join_key], "left"
    )

    def flag_violation(rule: QualityRule) -> Column:
        bounds = F.col(bounds_col)[rule.name]
        return F.when(
            ~F.expr(rule.ratio).between(bounds["low"], bounds["high"]), F.lit(rule.name)
        )

    base_failed = _fails_fixed_limits()
    violations = F.when(base_failed, F.array()).otherwise(
        F.array_compact(F.array(*map(flag_violation, rules)))
    )
    is_valid = ~base_failed & (F.size(violations) == 0)
    result_df = joined_df.withColumns(
        {"base_failed": base_failed, "broken_rules": violations, "kept": is_valid}
    )
    return result_df.drop(join_key, bounds_col)


def drop_low_quality(
    docs: DataFrame, bounds_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`apply_outlier_bounds`, unchanged."""
    packed_df = docs.select("lang", "source", "text", F.struct("*").alias("row"))
    return (
        apply_outlier_bounds(compute_text_metrics(packed_df), bounds_df, rules)
        .filter("kept")
        .select("row.*")
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    spreads: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, metrics and filter results for each row of ``docs``.

    Computes metrics, builds sketches, and fits and applies bounds with one pass over the texts.

    Texts are never truncated, and null and empty texts fail. A null language or source forms its
    own group. Duplicate rows are counted and evaluated individually.
    """
    metrics_df = compute_text_metrics(docs.select("doc_id", "lang", "source", "text"))
    metrics_df = checkpoint(metrics_df.drop("text"))
    sketches = checkpoint(build_metric_sketches(metrics_df, rules))
    bounds_df = fit_outlier_bounds(sketches, rules, spreads=spreads, min_docs=min_docs)
    return apply_outlier_bounds(metrics_df, bounds_df, rules)


def _fails_fixed_limits() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _compute_metrics_batch(texts: pa.Array) -> pa.Array:
    words, (data, offsets) = split_words(texts, NON_SPACE), utf8_bytes(texts)

    def count_bytes(target_bytes: bytes) -> np.ndarray:
        flags = data.tobytes().translate(
            bytes(byte in target_bytes for byte in range(256))
        )
        return np.diff(np.flatnonzero(np.frombuffer(flags, bool)).searchsorted(offsets))

    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    text_word_codes = _factorize_pairs(words.owners, words.ids)
    counts = {
        "n_words": words.counts,
        "word_chars": words.sum_by_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": count_bytes(SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": words.sum_by_text(_in_repeated_ngram(words, text_word_codes)),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_capitals": count_bytes(bytes(range(ord("A"), ord("Z") + 1))),
        "n_doubled_words": words.sum_by_text(np.diff(text_word_codes, prepend=-1) == 0),
    }
    arrays = [np.asarray(counts[field.name], np.int64) for field in TEXT_METRICS_TYPE]
    return pa.StructArray.from_arrays(arrays, fields=list(TEXT_METRICS_TYPE))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs as dense integer codes, with one code per distinct pair."""
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _in_repeated_ngram(words: TokenizedTexts, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated 8-grams, given factorized (text, word) codes.

    N-grams are encoded by repeatedly doubling their length. One that crosses a text boundary
    cannot repeat, because its codes identify both texts.
    """
    for ngram_size in (1, 2, 4):
        codes = _factorize_pairs(codes[:-ngram_size], codes[ngram_size:])
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[:, None] + np.arange(8)] = True
    return is_repeated
