"""Group and deduplicate documents by the Hamming distance between their SimHash fingerprints.

Texts are read once and only their fingerprints are shuffled. Identical fingerprints are
deduplicated before the search, so any number of exact copies costs the same as a single document.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.bk_trees import find_near_duplicate_edges
from panelwise.llm.columns import map_texts, temp_column_name
from panelwise.llm.components import connected_components
from panelwise.operators.skew import join_lookup, skew_join
from panelwise.sources.scratch import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_SEED = 42
# Number of hashes per batch when counting bits for a long text.
_HASH_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. Text is split on ASCII whitespace,
    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than
    ``shingle_words`` is treated as one shingle, and a text with no words has fingerprint zero.
    """
    return map_texts(partial(_fingerprints, length=shingle_words), pa.int64(), text)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each group is a
    connected component. Its ID is its smallest ``doc_id``, or null if all its IDs are null. Null
    and empty texts have fingerprint zero and are matched like any other text. Duplicate rows each
    count towards the group size.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "row.doc_id", "fingerprint", "leader.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one canonical row, unchanged, per group from :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text, then by the remaining columns.
    """
    key_col = temp_column_name()
    count_col = temp_column_name()
    rank_col = temp_column_name()
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    canonical_counts = (
        groups.groupBy("row")
        .agg(F.expr("count_if(row = leader)"))
        .toDF(key_col, count_col)
    )
    # A count of 0 marks non-canonical rows to drop; above 1, several rows share the canonical key.
    duplicate_keys = checkpoint(canonical_counts.filter(F.col(count_col) != 1))
    flagged = join_lookup(
        docs.withColumn(key_col, _row_key()), duplicate_keys, [key_col], "left"
    )
    deduplicated = flagged.filter(F.col(count_col).isNull())
    if duplicate_keys.filter(F.col(count_col) > 1).count():
        dedup_window = Window.partitionBy(key_col).orderBy(F.struct("*").cast("string"))
        ranked = flagged.filter(F.col(count_col) > 1).withColumn(
            rank_col, F.row_number().over(dedup_window)
        )
        deduplicated = deduplicated.union(
            ranked.filter(F.col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(key_col, count_col)


def _row_key() -> Column:
    """Build a sortable row key. The smallest key in a group identifies its canonical row."""
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each row to its near-duplicate group.

    Returns ``fingerprint``, ``row`` (row key), ``leader`` (canonical row key) and ``group_size``.
    """
    hashed_docs = docs.select(
        _row_key().alias("row"), simhash("text", shingle_words).alias("fingerprint")
    )
    hashed_docs = checkpoint(hashed_docs)
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("row").alias("row"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints.select("fingerprint"), max_distance)
    )
    duplicates = checkpoint(
        fingerprints.join(components.toDF("fingerprint", "root"), "fingerprint", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    group_stats = duplicates.groupBy("root").agg(
        F.min("row").alias("leader"), F.sum("copies").alias("size")
    )
    group_lookup = skew_join(
        duplicates.select("fingerprint", "root"), group_stats, ["root"]
    ).drop("root")
    return skew_join(hashed_docs, group_lookup, ["fingerprint"], "left").selectExpr(
        "fingerprint",
        "row",
        "coalesce(leader, row) AS leader",
        "coalesce(size, 1) AS group_size",
    )


def _fingerprints(texts: pa.Array, length: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for text_idx, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        if words := text.lower().split():
            shifted = (
                islice(words, shift, None) for shift in range(min(length, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted, strict=False))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "u8"
            )
            batches = (
                hashes[start : start + _HASH_BATCH_SIZE]
                for start in range(0, len(hashes), _HASH_BATCH_SIZE)
            )
            fingerprint_bits[text_idx] = (
                sum(map(_bit_counts, batches)) > len(hashes) // 2
            )
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
