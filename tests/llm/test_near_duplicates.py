"""Tests for SimHash fingerprints, BK-tree search and connected components."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from panelwise.llm.bk_trees import BKForest, build_trees, find_near_duplicate_edges
from panelwise.llm.components import connected_components
from panelwise.llm.near_duplicates import drop_near_duplicates
from panelwise.llm.queries import near_duplicate_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    read_fixture_texts,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)
from tests.support import make_df, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or (
        [words] if words else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority_bits = [
        column.count("1") * 2 > len(bit_strings)
        for column in zip(*bit_strings, strict=True)
    ]
    return sum(bit << 63 - position for position, bit in enumerate(majority_bits))


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = frozenset(
                {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate signed fingerprints, most within a small Hamming distance of an earlier one."""
    rng, hashes = random.Random(seed), [0]
    while len(hashes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        hashes.append(
            rng.choice(hashes) ^ flip_mask if len(hashes) % 60 else rng.getrandbits(64)
        )
    return sorted({value - (value >> 63 << 64) for value in hashes})


def test_groups_match_all_pairs_comparison(spark, given, tmp_path):
    base_text = generate_text(1, 1500)
    texts = [
        *(f"{base_text} {generate_text(n, n)}" for n in range(30)),
        base_text.upper(),
        *EDGE_CASE_TEXTS,
    ]
    texts += read_fixture_texts(given)[:400]
    hashes = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    groups = reference_connected_components(
        (a, b) for a in ids for b in ids if hamming_distance(hashes[a], hashes[b]) <= 2
    )
    assert any(len({hashes[member] for member in group}) > 3 for group in groups)

    report = near_duplicate_report(
        spark, write_corpus(tmp_path, documents=document_rows(texts))
    )
    expected = [
        (i, f"{hashes[i]:016x}", min(group), len(group))
        for group in groups
        for i in group
    ]
    assert collect_by_doc_id(report) == sorted(expected)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_finds_all_nodes_within_radius(radius):
    nodes = make_clustered_fingerprints(1, 300)
    probes = make_clustered_fingerprints(1, 400)
    [trees] = build_trees([pa.record_batch({"nodes": [[7, 8], nodes]})])
    edges = list(
        zip(trees["parents"][1].as_py(), trees["distances"][1].as_py(), strict=True)
    )
    assert len(set(edges)) == len(nodes)
    assert all(
        hamming_distance(node, nodes[p]) == d
        for node, (p, d) in zip(nodes, edges, strict=True)
    )

    matches = BKForest(trees).search(np.array(probes), np.full(len(probes), 2), radius)
    expected = [
        [a, b] for a in probes for b in nodes if hamming_distance(a, b) <= radius
    ]
    assert sorted(matches.T.tolist()) == expected


@pytest.mark.parametrize("limits", [{}, {"tree_nodes": 12, "broadcast_nodes": 0}])
def test_broadcast_and_split_shards_yield_same_components(spark, limits):
    hashes = make_clustered_fingerprints(2, 300)
    edges = find_near_duplicate_edges(
        make_df(spark, zip(hashes), "fingerprint bigint"), 2, **limits
    ).collect()
    expected_edges = [
        (a, b) for a in hashes for b in hashes if 0 < hamming_distance(a, b) <= 2
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        expected_edges
    )


def test_connected_components_when_graph_exceeds_single_task_limit(cramped):
    edges = [
        *((n, n + 1) for n in range(25)),
        *((100, n) for n in range(101, 130)),
        (200, 201),
    ]
    roots = connected_components(
        make_df(cramped, edges, "a bigint, b bigint")
    ).collect()
    assert len(roots) == 58 and len({row.root for row in roots}) == 3
    assert reference_connected_components(roots) == reference_connected_components(
        edges
    )


def test_deduplication_keeps_one_row_per_group(cramped):
    text_a, text_b, text_c, text_d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        *((doc_id, text_a, "copy") for doc_id in range(10, 40)),
        *[(5, text_a.upper(), "first"), (None, text_a, "no id")],
        *[(6, text_b, "b"), (6, text_b, "a"), (6, text_b, "a"), (6, text_c, "same id")],
        *[(None, text_d, "alone"), (8, "", "empty"), (7, None, "null")],
    ]
    deduplicated = drop_near_duplicates(
        make_df(cramped, rows, "doc_id bigint, text string, note string")
    )
    assert collect_sorted_rows(deduplicated.drop("text")) == [
        (None, "alone"),
        (5, "first"),
        (6, "a"),
        (6, "same id"),
        (7, "null"),
    ]
