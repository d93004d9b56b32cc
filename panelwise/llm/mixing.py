"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), adjusts the sampling rate of
each (topic, language, source) cell until all marginal totals match their targets. Each document is
then sampled at its cell's rate. Only cell totals are shuffled, never documents.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.columns import map_texts, temp_column_name, with_struct_fields
from panelwise.llm.words import plain_words
from panelwise.operators.skew import join_lookup, get_hot_key_threshold
from panelwise.sources.scratch import checkpoint

# Margins are fitted in this order, so the last takes precedence when targets conflict.
DIMENSIONS = ("topic", "lang", "source")

# Either a target weight per value, or an exponent applied to each value's current token count: 1
# preserves the current distribution and 0 makes it uniform.
Target = Mapping[str | None, float] | float

_TEXT_METADATA_TYPE = pa.struct({"n_tokens": pa.int64(), "topic": pa.string()})
# Shorter words are mostly stop words and carry no topic signal.
_MIN_CONTENT_WORD_LENGTH = 5
# Cap the rate, which would otherwise grow without bound for a fully sampled cell.
_MAX_RATE = 1e6


def add_token_count_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` columns to a corpus that has neither.

    Each word counts as one token. Content words are hashed into ``n_topics`` buckets, and a text's
    topic is its most frequent bucket (the lowest on ties), so texts with similar vocabulary tend to
    share a topic. Null and empty texts have zero tokens, and texts without content words have a
    null topic.
    """

    def compute_metadata(texts: pa.Array) -> pa.Array:
        words = plain_words(texts)
        buckets = (words.vocabulary_hashes % n_topics).astype(np.int64)
        is_content_word = (
            pc.utf8_length(words.vocabulary).to_numpy() >= _MIN_CONTENT_WORD_LENGTH
        )
        flat_idx = words.owners * n_topics + buckets[words.ids]
        counts = np.bincount(
            flat_idx, is_content_word[words.ids], len(texts) * n_topics
        ).reshape(-1, n_topics)
        topic_names = pa.array([f"topic{i}" for i in range(n_topics)])
        topics = topic_names.take(
            pa.array(counts.argmax(axis=1), mask=~counts.any(axis=1))
        )
        return pa.StructArray.from_arrays(
            [words.counts, topics], fields=list(_TEXT_METADATA_TYPE)
        )

    return with_struct_fields(docs, map_texts(compute_metadata, _TEXT_METADATA_TYPE))


def calibrate_sampling_probabilities(
    docs: DataFrame,
    targets: Mapping[str, Target],
    *,
    token_share: float = 0.5,
    tolerance: float = 1e-6,
    max_sweeps: int = 100,
) -> DataFrame:
    """Return ``tokens`` and sampling ``probability`` per ``cell``, a struct of :data:`DIMENSIONS`.

    The token budget is ``token_share`` of the total ``n_tokens``. Dimensions without a target keep
    their current distribution, and values missing from a target's weights get zero weight. Sampling
    is without replacement, so a value with too few tokens is included in full and the sample falls
    short by the difference. Raking stops when every probability changes by less than ``tolerance``,
    or after ``max_sweeps`` iterations.
    """
    if unknown := targets.keys() - set(DIMENSIONS):
        raise ValueError(f"Unknown dimensions: {sorted(unknown)}")
    if not 0 < token_share <= 1:
        raise ValueError("The token share must be above 0 and at most 1")
    token_sum = F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("tokens")
    cells = checkpoint(
        docs.groupBy(_cell_key().alias("cell")).agg(token_sum).filter("tokens > 0")
    )
    n_cells, total_tokens = cells.selectExpr("count(*)", "nvl(sum(tokens), 0)").first()

    table = cells.selectExpr(
        "*", "xxhash64(cell) AS draw", f"double({token_share}) AS rate"
    )
    for dimension in DIMENSIONS:
        join_key = F.struct(F.col("cell")[dimension].alias("value")).alias(dimension)
        margin = cells.groupBy(join_key).agg(F.sum("tokens").alias("tokens"))
        target_margin = _wanted(
            margin, dimension, targets.get(dimension, 1.0), token_share * total_tokens
        )
        table = table.select("*", join_key).join(target_margin, dimension)

    rake = (
        _rake_in_memory
        if n_cells <= get_hot_key_threshold(docs.sparkSession)
        else _rake_distributed
    )
    raked = rake(table, tolerance, max_sweeps)
    return raked.selectExpr("cell", "tokens", "round(least(rate, 1), 9) AS probability")


def sample_mixture(
    docs: DataFrame, targets: Mapping[str, Target], *, seed: int = 0, **options: float
) -> DataFrame:
    """Add ``probability`` from :func:`calibrate_sampling_probabilities` and a ``selected`` flag.

    ``docs`` must contain ``doc_id``, ``n_tokens`` and the :data:`DIMENSIONS` columns. Each row's
    random value is a hash of ``seed`` and ``doc_id``, so selection is deterministic across retries
    and reruns, and rows with the same ID (including null) get the same random value. A null
    language, source or topic is its own category. Rows with a null or zero token count are never
    selected, and long texts are weighted by their full token count.
    """
    cell_col = temp_column_name()
    rate_col = temp_column_name()
    rates = (
        calibrate_sampling_probabilities(docs, targets, **options)
        .select("cell", "probability")
        .toDF(cell_col, rate_col)
    )
    joined = join_lookup(
        docs.withColumn(cell_col, _cell_key()), rates, [cell_col], "left"
    )
    probability = F.when(F.col("n_tokens") > 0, F.col(rate_col)).otherwise(0.0)
    random_value = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    mixture = joined.withColumns(
        {"probability": probability, "selected": random_value < probability}
    )
    return mixture.drop(cell_col, rate_col)


def compute_achieved_margins(mixture: DataFrame) -> DataFrame:
    """Sum ``available``, ``expected`` and ``drawn`` tokens per ``dimension`` and ``value``.

    Use this to see which targets were missed when they could not all be met.
    """
    stack_args = ", ".join(f"'{name}', string({name})" for name in DIMENSIONS)
    unpivoted = mixture.selectExpr(
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, value)",
        *("greatest(n_tokens, 0) AS tokens", "probability", "selected"),
    )
    return unpivoted.groupBy("dimension", "value").agg(
        F.expr("sum(tokens) AS available"),
        F.expr("sum(tokens * probability) AS expected"),
        F.expr("sum(IF(selected, tokens, 0)) AS drawn"),
    )


def _cell_key() -> Column:
    return F.struct(*(F.col(name).cast("string").alias(name) for name in DIMENSIONS))


def _wanted(
    margin: DataFrame, dimension: str, target: Target, token_budget: float
) -> DataFrame:
    """Return the target token count for each value of a dimension, as ``<dimension>_wanted``."""
    if isinstance(target, Mapping):
        if min(target.values(), default=-1) < 0 or not (
            total_weight := sum(target.values())
        ):
            raise ValueError(
                f"The weights of {dimension} must not be negative, nor all zero"
            )
        weights = (
            (name, float(weight)) for name, weight in target.items() if name is not None
        )
        map_args = [F.lit(part) for pair in weights for part in pair]
        value = F.col(dimension)["value"]
        mapped_weight = F.create_map(map_args).cast("map<string,double>")[value]
        weight = F.when(value.isNull(), target.get(None, 0.0)).otherwise(
            F.nvl(mapped_weight, F.lit(0))
        )
    else:
        weight = F.pow("tokens", float(target))
        total_weight = margin.agg(F.sum(weight)).first()[0]
    target_tokens = F.least("tokens", weight * token_budget / total_weight)
    return margin.select(dimension, target_tokens.alias(f"{dimension}_wanted"))


def _rake_in_memory(table: DataFrame, tolerance: float, max_sweeps: int) -> DataFrame:
    """Rake a small cell table in memory in a single task, where iterations are cheap."""

    def rake(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("draw")
        tokens = cells["tokens"].to_numpy()
        rates = cells["rate"].to_numpy()
        margins = []
        for dimension in DIMENSIONS:
            encoded = (
                cells[dimension]
                .combine_chunks()
                .field("value")
                .dictionary_encode("encode")
            )
            margins.append(
                (encoded.indices.to_numpy(), cells[f"{dimension}_wanted"].to_numpy())
            )
        for _ in range(max_sweeps):
            prev_probabilities = np.minimum(rates, 1)
            for codes, target_tokens in margins:
                expected = np.bincount(codes, tokens * np.minimum(rates, 1))[codes]
                rates = np.minimum(
                    rates * target_tokens / np.where(expected > 0, expected, np.inf),
                    _MAX_RATE,
                )
            if np.abs(np.minimum(rates, 1) - prev_probabilities).max() < tolerance:
                break
        return cells.select(["cell", "tokens"]).append_column("rate", [rates])

    return table.groupBy().applyInArrow(
        rake, table.select("cell", "tokens", "rate").schema
    )


def _rake_distributed(table: DataFrame, tolerance: float, max_sweeps: int) -> DataFrame:
    """Rake a cell table of any size, using one aggregation and join per margin per iteration."""
    for _ in range(max_sweeps):
        table = table.withColumn("before", F.expr("least(rate, 1)"))
        for dimension in DIMENSIONS:
            expected = table.groupBy(dimension).agg(
                F.expr("sum(tokens * least(rate, 1)) AS drawn")
            )
            rate_sql = f"least(nvl(try_divide(rate * {dimension}_wanted, drawn), 0), {_MAX_RATE})"
            table = join_lookup(table, expected, [dimension])
            table = table.withColumn("rate", F.expr(rate_sql)).drop("drawn")
        table = checkpoint(table)
        if table.filter(f"abs(least(rate, 1) - before) >= {tolerance}").isEmpty():
            break
    return table
