"""Tests for the shared tokenizer and the lexicon trie's Levenshtein automata."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwise.llm.columns import CHUNK_BYTES, iter_chunks
from panelwise.llm.fuzzy_lexicon import LexiconTrie, allowed_edits
from panelwise.llm.words import NON_SPACE, plain_words, split_words


@given(st.lists(st.text("ab É😀\n\t\x0b.", max_size=12), max_size=6), st.integers(0, 2))
@settings(deadline=None)
def test_split_words_matches_reference_regex(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:], NON_SPACE)
    actual = [
        words.spelled(*bounds)
        for bounds in zip(words.bounds, words.bounds[1:], strict=False)
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[offset:]]


def test_plain_words_lowercases_and_strips_unicode_punctuation():
    words = plain_words(pa.array(["«ÉTÉ»—Straße,\u00a042!"]))
    assert words.spelled(0, 9) == ["été", "straße", "42"]


def test_chunks_are_size_bounded_and_never_split_texts():
    texts = ["a" * 1000] * 3000 + ["b" * 3 * CHUNK_BYTES, ""]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts))]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(map(len, chunk[1:])) <= CHUNK_BYTES for chunk in chunks)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@given(
    st.lists(st.text("aé", min_size=1, max_size=10), max_size=8, unique=True),
    st.lists(st.text("aaéé😀", max_size=13), max_size=40),
)
@settings(deadline=None, max_examples=200)
def test_automata_match_exactly_the_terms_within_allowed_edit_distance(terms, words):
    matches = LexiconTrie(terms).matches(pa.array(words, pa.string()))
    assert sorted(map(tuple, matches.T.tolist())) == [
        (word_idx, term_idx, distance)
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(terms)
        if (distance := edit_distance(word, term)) <= allowed_edits(term)
    ]


def test_max_length_terms_match_longer_words():
    words = pa.array(["ab" * 29, "ab" * 30, "ab" * 5000])
    assert LexiconTrie(["ab" * 28]).matches(words).T.tolist() == [[0, 0, 2]]
