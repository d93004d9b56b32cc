"""Tests for detecting benchmark contamination in documents."""

import math
import re
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelwise.llm import decontamination
from panelwise.llm.decontamination import HammingIndex, find_leaks, window_simhashes
from panelwise.llm.queries import contamination_report
from panelwise.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_fixture_texts,
    collect_by_doc_id,
    generate_text,
)
from tests.support import make_df


def collect_leaks(spark, texts, items, **options) -> list[list[tuple]]:
    benchmark = make_df(spark, items, SCHEMAS["benchmark"])
    leaks_df = find_leaks(documents(spark, texts), benchmark, **options)
    return [row.leaks for row in collect_by_doc_id(leaks_df)]


@pytest.mark.parametrize("sizes", [[4, 255], [7, 300]])
def test_sliding_simhashes_match_per_window_computation(sizes):
    features = np.random.default_rng(0).integers(2**64, size=9000, dtype=np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    for size in sizes:
        chunks = [
            hashes
            for window_size, _, hashes in window_simhashes(features, sizes)
            if window_size == size
        ]
        counts = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(
            axis=2
        )
        assert np.array_equal(
            np.concatenate(chunks), np.packbits(counts * 2 > size).view(np.uint64)
        )


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=50, dtype=np.uint64)
    flip_masks = np.packbits(rng.random((4000, 64)) < (radius + 1) / 64).view(np.uint64)
    probes = rng.choice(indexed, 4000) ^ flip_masks
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert len(expected) > 500
    assert HammingIndex(indexed, radius).near(probes) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("radius", range(16))
def test_hamming_index_handles_all_bit_distributions_across_blocks(radius):
    bits_by_block = np.indices([radius + 2] * 4).reshape(4, -1).T
    probes = (2**bits_by_block - 1).astype(np.uint16, order="C").view(np.uint64).ravel()
    expected = {
        (probe, 0) for probe in np.flatnonzero(bits_by_block.sum(axis=1) <= radius)
    }
    assert HammingIndex(np.zeros(1, np.uint64), radius).near(probes) == expected


def test_window_offsets_are_preserved_across_chunks():
    features = np.random.default_rng(1).integers(2**64, size=70_000, dtype=np.uint64)
    sizes = range(5, 45)
    next_offsets = dict.fromkeys(sizes, 0)
    chunk_starts = set()
    for size, start, hashes in window_simhashes(features, sizes):
        assert start == next_offsets[size]
        for offset in (0, len(hashes) // 2, len(hashes) - 1):
            window = features[start + offset :][:size]
            counts = np.unpackbits(window.view(np.uint8)).reshape(-1, 64).sum(axis=0)
            assert hashes[offset] == np.packbits(counts * 2 > size).view(np.uint64)[0]
        next_offsets[size] += len(hashes)
        chunk_starts.add(start)
    assert len(chunk_starts) > 1
    assert next_offsets == {size: len(features) - size + 1 for size in sizes}


@pytest.mark.parametrize(
    "options", [{}, {"block_words": 100}, {"size_bits": 16, "radius": 0}]
)
def test_detects_verbatim_items_at_any_length_and_offset(spark, options):
    items = [
        (length, generate_text(length, length))
        for length in (5, 6, 17, 18, 33, 36, 59, 64, 300)
    ]
    texts = [text for _, text in items] + [
        f"{generate_text(0, 8190)} {text.upper()}!" for _, text in items
    ]
    expected = [[(item_id, start, 1.0)] for start in (0, 8190) for item_id, _ in items]
    assert collect_leaks(spark, texts, items, **options) == expected


def test_detects_edited_items_that_meet_similarity_threshold(spark):
    items = [
        (n, " ".join(f"w{n}x{position}" for position in range(59))) for n in range(60)
    ]

    def make_edited_text(text: str, *positions: int) -> str:
        words = [
            "changed" if n in positions else word for n, word in enumerate(text.split())
        ]
        return " ".join([generate_text(100, 30), *words, generate_text(101, 30)])

    texts = [
        make_edited_text(text, *positions)
        for positions in ([30], [20, 40])
        for _, text in items
    ]
    actual = collect_leaks(spark, texts, items)
    hits = [leaks[0] for leaks in actual[:60] if leaks]
    assert len(hits) >= 57 and all(
        hit.similarity == pytest.approx(50 / 60) for hit in hits
    )
    assert actual[60:] == [[]] * 60


def test_detects_slightly_truncated_item(spark):
    words = generate_text(1, 57).split()
    texts = [" ".join(words[:55]), " ".join(words[:40])]
    assert collect_leaks(spark, texts, [(1, " ".join(words))]) == [
        [(1, 0, 51 / 53)],
        [],
    ]


def test_merges_leaks_from_multiple_blocks_in_order(cramped):
    items = [(n, generate_text(n, 20)) for n in range(3)]
    texts = [" ".join(text for _, text in reversed(items))] * 8 + [None]
    actual = collect_leaks(cramped, texts, items, block_words=1)
    assert actual == [[(0, 40, 1.0), (1, 20, 1.0), (2, 0, 1.0)]] * 8 + [[]]


def test_returns_best_match_when_item_variants_span_blocks(spark):
    def make_variant(variant_id: int, length: int) -> str:
        return " ".join(f"w{variant_id}x{position}" for position in range(length))

    items = [(7, make_variant(n, 30 + n)) for n in range(6)] + [
        (9, make_variant(9, 20)),
        (1, make_variant(8, 50)),
    ]
    edited = make_variant(0, 30).replace("w0x29", "changed")
    texts = [
        f"{edited} {make_variant(5, 35)} {make_variant(2, 32)} {make_variant(9, 20)} {make_variant(8, 50)}"
    ]
    build_blocks, blocks = decontamination._blocks, []

    def capture_blocks(*args):
        blocks.extend(build_blocks(*args))
        return blocks

    with patch.object(decontamination, "_blocks", capture_blocks):
        actual = collect_leaks(spark, texts, items, block_words=60)
    assert (
        actual
        == [[(1, 117, 1.0), (7, 30, 1.0), (9, 97, 1.0)]]
        == collect_leaks(spark, texts, items)
    )
    sizes = [[len(item.weights) for item in block] for block in blocks]
    assert sizes == [[16, 26], [27, 28], [29, 30], [31], [46]]


def test_downweights_shingles_shared_across_items(spark):
    prefix = "which of the following statements"
    items = [
        (n, f"{prefix} {' '.join(f'w{n}x{i}' for i in range(20))}") for n in range(9)
    ]
    [[leak]] = collect_leaks(spark, [items[3][1].replace("which", "what")], items)
    assert leak == (3, 0, pytest.approx(20 / (21 + 1 / (1 + math.log(9)))))


def test_handles_edge_case_items_and_texts(spark):
    item = generate_text(1, 40)
    first_half = item.split()[:20]
    second_half = item.split()[20:]
    items = [
        (1, item),
        (1, item),
        (1, f"{item} too"),
        (None, generate_text(2, 9)),
        (2, None),
        (3, "one"),
    ]
    texts = [
        f"{item} {item}",
        " ".join(first_half),
        " ".join(second_half),
        generate_text(2, 9),
        *EDGE_CASE_TEXTS,
    ]
    assert collect_leaks(spark, texts, items) == [[(1, 0, 1.0)]] + [[]] * (
        len(texts) - 1
    )
    assert collect_leaks(spark, [item], []) == [[]]


def test_report_matches_substring_search(spark, given):
    def normalize(text: str) -> str:
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = list(
        map(normalize, pq.read_table(f"{given}/benchmark.parquet")["text"].to_pylist())
    )
    expected = [
        any(item in text for item in items)
        for text in map(normalize, read_fixture_texts(given))
    ]
    rows = collect_by_doc_id(contamination_report(spark, given))
    assert any(expected) and [row.similarity == 1 for row in rows] == expected
    assert all(row.contaminated == (row.similarity >= 0.8) for row in rows)
