"""Detect benchmark contamination in documents using sliding-window SimHash.

Each document window that matches an item's length gets a 64-bit SimHash of its word bigrams.
Multi-index hashing over four 16-bit blocks finds all item fingerprints within a Hamming radius
(Norouzi, Punjani and Fleet, 2012). Candidates are then verified by the exact weighted Jaccard
similarity of their word shingles.

Benchmark items are sent to the executors in blocks of bounded size. Each block holds items of
similar length, so each scan of the documents needs only a few window sizes.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelwise.llm.columns import map_texts, temp_column_name
from panelwise.llm.words import TokenizedTexts, expand_ranges, hash_pairs, plain_words
from panelwise.operators.skew import join_lookup, skew_join
from panelwise.operators.totals import union_all
from panelwise.sources.scratch import checkpoint

LEAKS = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "start_word": pa.int64(), "similarity": pa.float64()}
    )
)

_BLOCKS = 4
_BLOCK_VALUES = 2**16
# Number of windows fingerprinted per batch, sized to keep their bit counts in the CPU cache.
_SLAB = 4096
# Approximate number of fingerprints buffered before a lookup, to amortize loading an index into
# the cache over many queries.
_GATHERED = 2**20


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 11,
    size_bits: int = 4,
    block_words: int = 200_000,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``items`` (``item_id``, ``text``) found in each document.

    Each leak describes an item's best-matching window (``item_id``, ``start_word``,
    ``similarity``), and leaks are sorted by item ID. Matching ignores case and punctuation.
    Similarity is the weighted Jaccard index of the shingles. A shingle shared by ``n`` items, such
    as question boilerplate, has weight ``1 / (1 + ln n)``. Exact copies are always detected; edited
    copies are detected if their fingerprint differs by at most ``radius`` bits.

    Window sizes are item lengths rounded down to their ``size_bits`` most significant bits. By
    default this shortens a window by less than a ninth, and keeps the number of sizes small for any
    length distribution. Verification uses the item's full length. The documents are scanned once
    per ``block_words`` words of items.

    All rows are preserved and processed independently, regardless of length. A text slightly
    shorter than a window is treated as one window. Null and empty texts have no leaks. Items with a
    null ID or shorter than one shingle never match. Duplicate item IDs produce a single leak, and
    ties go to the earliest window.
    """
    if shingle_words < 2 or min_similarity <= 0 or not 0 <= radius < 16:
        raise ValueError(
            "Needs shingles of two words, a positive similarity and a radius below 16"
        )
    leak_exprs = (
        map_texts(
            _LeakSearcher(
                block, shingle_words, min_similarity, radius, size_bits
            ).leaks,
            LEAKS,
        )
        for block in _blocks(_build_weighted_items(items, shingle_words), block_words)
    )
    first_leaks = next(leak_exprs)
    key_col = temp_column_name()
    extra_col = temp_column_name()
    # Each additional block needs a separate scan, and only its matches are checkpointed.
    scans = (
        docs.select(F.md5("text").alias(key_col), F.explode(expr).alias(extra_col))
        for expr in leak_exprs
    )
    if not (match_dfs := [checkpoint(df.distinct()) for df in scans]):
        return docs.withColumn("leaks", first_leaks)
    leaks_by_text = (
        union_all(match_dfs)
        .groupBy(key_col)
        .agg(F.collect_list(extra_col).alias(extra_col))
    )
    joined = join_lookup(
        docs.withColumn(key_col, F.md5("text")), leaks_by_text, [key_col], "left"
    )
    merged = joined.withColumn(
        "leaks", F.concat(first_leaks, F.coalesce(extra_col, F.array()))
    )
    return _keep_best_leak_per_item(merged.drop(key_col, extra_col))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which :func:`find_leaks` detects no item."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return (
        find_leaks(packed, items, **options).filter("size(leaks) = 0").select("row.*")
    )


def window_simhashes(
    features: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple]:
    """Compute the SimHash of every sliding window over hashed ``features``, for each window size.

    Yields batches as (window size, offset of the first window, consecutive fingerprints).
    """
    chunk_size = _SLAB * max(1, _GATHERED // _SLAB // max(1, len(window_sizes)))
    for chunk_start in range(0, len(features), chunk_size):
        batches_by_size = defaultdict(list)
        for batch_start in range(
            chunk_start, min(chunk_start + chunk_size, len(features)), _SLAB
        ):
            for size, fingerprints in _batch_simhashes(
                features[batch_start:], window_sizes
            ):
                batches_by_size[size].append(fingerprints)
        for size, batches in batches_by_size.items():
            yield size, chunk_start, np.concatenate(batches)


class HammingIndex:
    """Multi-index hash table for finding all fingerprints within ``radius`` bits of a query.

    A matching pair differs by at most ``radius // 4`` bits in at least one of its four blocks, so
    each fingerprint is indexed under all block values within that distance of its own.

    A matching pair also has at least two blocks that each differ by at most ``radius // 3`` bits,
    which allows a prefilter. Fingerprints are split into 32 groups, and each block value stores a
    bitmask of the groups within that distance. A query that hits no group in two blocks cannot
    match, so its lookup is skipped.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._masks = np.zeros((_BLOCKS, _BLOCK_VALUES), np.uint32)
        self._tables = []
        index_flips = _bit_flip_masks(radius // _BLOCKS)
        prefilter_flips = _bit_flip_masks(radius // (_BLOCKS - 1))
        for values, masks in zip(
            _split_into_blocks(fingerprints), self._masks, strict=True
        ):
            keys = (values[:, None] ^ index_flips).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            offsets = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)
            postings = (np.argsort(keys) // len(index_flips)).astype(np.int32)
            self._tables.append((bucket_sizes > 0, offsets, postings))
            for group, members in enumerate(np.array_split(values, 8 * masks.itemsize)):
                masks[members[:, None] ^ prefilter_flips] |= 1 << group

    def near(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return the (query index, stored fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        candidate_idx = self._screen(queries)
        queries = queries.take(candidate_idx)
        blocks = _split_into_blocks(queries).astype(np.intp, order="C")
        for values, (occupied, offsets, postings) in zip(
            blocks, self._tables, strict=True
        ):
            hits = np.flatnonzero(occupied.take(values))
            keys = values.take(hits)
            hit_idx, posting_idx = expand_ranges(
                offsets.take(keys), offsets.take(keys + 1)
            )
            query_idx = hits.take(hit_idx)
            stored_idx = postings.take(posting_idx)
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(stored_idx)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.update(
                zip(
                    candidate_idx[query_idx[matches]].tolist(),
                    stored_idx[matches].tolist(),
                    strict=True,
                )
            )
        return pairs

    def _screen(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of queries that hit the same group in at least two blocks."""
        seen_once, seen_twice = np.zeros((2, len(queries)), self._masks.dtype)
        for values, masks in zip(_split_into_blocks(queries), self._masks, strict=True):
            groups = masks.take(values, mode="wrap")
            seen_twice |= seen_once & groups
            seen_once |= groups
        return np.flatnonzero(seen_twice != 0)


@dataclass(frozen=True)
class _LeakSearcher:
    """Searches texts for one block of benchmark items. Each task builds its own indexes."""

    items: list[Row]
    shingle_words: int
    min_similarity: float
    radius: int
    size_bits: int

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = plain_words(texts)
        best_matches = [{} for _ in range(len(texts))]
        for text_idx, start, item_idx in sorted(set(self._candidates(words))):
            item = self.items[item_idx]
            text_start = words.bounds[text_idx]
            _, best_similarity = best_matches[text_idx].get(item.item_id, (None, -1))
            if best_similarity == 1:
                continue
            stop = min(
                start + len(item.weights) + self.shingle_words - 1,
                words.bounds[text_idx + 1],
            )
            start = max(start, text_start)
            similarity = self._similarity(item, words.spelled(start, stop))
            if similarity >= self.min_similarity and similarity > best_similarity:
                best_matches[text_idx][item.item_id] = start - text_start, similarity
        return pa.array(
            [[(i, *matches[i]) for i in sorted(matches)] for matches in best_matches],
            LEAKS,
        )

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start word offset, item index) for each candidate match."""
        bigrams = _hash_bigrams(words)
        for size, chunk_start, queries in window_simhashes(
            bigrams, list(self._indexes)
        ):
            index, item_offsets = self._indexes[size]
            for query_idx, stored_idx in index.near(queries):
                start, (item_idx, offset) = (
                    chunk_start + query_idx,
                    item_offsets[stored_idx],
                )
                if (text_idx := words.owners[start]) == words.owners[start + size]:
                    yield text_idx, start - offset, item_idx

        lengths, starts = words.counts - 1, words.bounds
        for size, (index, item_offsets) in self._indexes.items():
            short_texts = np.flatnonzero(
                (lengths < size) & (lengths >= self.min_similarity * size)
            )
            if queries := [
                _simhash(bigrams[starts[text_idx] :][: lengths[text_idx]])
                for text_idx in short_texts
            ]:
                for query_idx, stored_idx in index.near(np.concatenate(queries)):
                    yield short_texts[query_idx], starts[
                        short_texts[query_idx]
                    ], item_offsets[stored_idx][0]

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, list]]:
        """Map each window size to its Hamming index and each window's (item index, offset)."""
        words = plain_words(pa.array([item.text for item in self.items], pa.string()))
        bigrams = _hash_bigrams(words)
        fingerprints = defaultdict(list)
        item_offsets = defaultdict(list)
        for item_idx, (start, stop) in enumerate(pairwise(words.bounds)):
            features = bigrams[start : stop - 1]
            dropped_bits = max(0, len(features).bit_length() - self.size_bits)
            window_sizes = [len(features) >> dropped_bits << dropped_bits]
            for size, chunk_start, hashes in window_simhashes(features, window_sizes):
                fingerprints[size].append(hashes)
                item_offsets[size] += [
                    (item_idx, chunk_start + offset) for offset in range(len(hashes))
                ]
        return {
            size: (
                HammingIndex(np.concatenate(fingerprints[size]), self.radius),
                item_offsets[size],
            )
            for size in item_offsets
        }

    def _similarity(self, item: Row, window: list[str]) -> float:
        shingles = _shingles(item.text.split(" "), self.shingle_words)
        weights = dict(zip(shingles, item.weights, strict=True))
        item_counts = Counter(shingles)
        window_counts = Counter(_shingles(window, self.shingle_words))

        def sum_weights(counts: Counter) -> float:
            return sum(
                weights.get(shingle, 1.0) * count for shingle, count in counts.items()
            )

        return sum_weights(item_counts & window_counts) / sum_weights(
            item_counts | window_counts
        )


def _batch_simhashes(
    features: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size that fits and the fingerprints of its first :data:`_SLAB` windows."""
    max_size = max(window_sizes, default=1)
    batch = features[: _SLAB + max_size - 1]
    counter_dtype = np.min_scalar_type(max_size)
    bits = np.zeros((len(batch) + 1, 64), counter_dtype)
    bits[1:] = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
    # Pack several counters into each uint64. Carries cancel when prefix sums are subtracted.
    prefix_sums = np.cumsum(bits.view(np.uint64), axis=0)
    for size in window_sizes:
        if (n_windows := min(_SLAB, len(batch) - size + 1)) > 0:
            counts = (
                prefix_sums[size : size + n_windows] - prefix_sums[:n_windows]
            ).view(counter_dtype)
            yield size, np.packbits(counts > size // 2).view(np.uint64)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _bit_flip_masks(max_bits: int) -> np.ndarray:
    """Return all 16-bit masks with at most ``max_bits`` bits set."""
    return np.flatnonzero(
        np.bitwise_count(np.arange(_BLOCK_VALUES, dtype=np.uint16)) <= max_bits
    )


def _hash_bigrams(words: TokenizedTexts) -> np.ndarray:
    hashes = words.vocabulary_hashes[words.ids]
    return hash_pairs(hashes[:-1], hashes[1:])


def _simhash(features: np.ndarray) -> np.ndarray:
    [(_, _, fingerprint)] = window_simhashes(features, [len(features)])
    return fingerprint


def _shingles(words: list[str], length: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[shift:] for shift in range(length)), strict=False))


def _tokenize_texts(texts: pa.Array) -> pa.Array:
    words = plain_words(texts)
    return pa.ListArray.from_arrays(
        words.bounds, words.vocabulary.take(words.ids).cast("string")
    )


def _build_weighted_items(items: DataFrame, length: int) -> DataFrame:
    """Return distinct items with normalized ``text`` and shingle ``weights`` in text order."""
    words = map_texts(_tokenize_texts, pa.list_(pa.string()))
    items = items.select(F.col("item_id").cast("bigint"), words.alias("words"))
    items = items.filter(f"item_id IS NOT NULL AND size(words) >= {length}").distinct()
    items = checkpoint(items.withColumn("wording", F.xxhash64("words")))

    shingles_sql = f"transform(sequence(1, size(words) - {length - 1}), i -> slice(words, i, {length}))"
    shingles = items.selectExpr(
        "item_id", "wording", f"posexplode({shingles_sql}) AS (place, shingle)"
    )
    weights = shingles.groupBy("shingle").agg(
        F.expr("1 / (1 + ln(count(DISTINCT wording)))").alias("weight")
    )
    ordered_weights = F.expr(
        "sort_array(collect_list(struct(place, weight))).weight"
    ).alias("weights")
    item_weights = (
        skew_join(shingles, weights, ["shingle"])
        .groupBy("item_id", "wording")
        .agg(ordered_weights)
    )
    return items.join(item_weights, ["item_id", "wording"]).select(
        "item_id", F.array_join("words", " ").alias("text"), "weights"
    )


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[Row]]:
    """Yield one or more blocks of items in ascending order of length.

    A block exceeds ``block_words`` only if it holds a single oversized item.
    """
    block, block_size = [], 0
    sorted_items = items.orderBy(F.size("weights"), "item_id", "text")
    for item in sorted_items.toLocalIterator(prefetchPartitions=True):
        if block and block_size + len(item.weights) > block_words:
            yield block
            block, block_size = [], 0
        block.append(item)
        block_size += len(item.weights)
    yield block


def _keep_best_leak_per_item(df: DataFrame) -> DataFrame:
    """Keep the best entry in ``leaks`` per item ID, since an ID can match in several blocks."""

    def add_sort_key(leak: Column) -> Column:
        return F.struct(leak["item_id"], -leak["similarity"], leak.alias("leak"))

    def is_best(leak: Column, index: Column) -> Column:
        return ~leak["item_id"].eqNullSafe(F.get("leaks", index - 1)["item_id"])

    with_sorted_leaks = df.withColumn(
        "leaks", F.sort_array(F.transform("leaks", add_sort_key))["leak"]
    )
    return with_sorted_leaks.withColumn("leaks", F.filter("leaks", is_best))
