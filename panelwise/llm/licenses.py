"""Detect licence names and notices using a positional inverted index of rare words.

Each template is indexed by its words with the highest inverse document frequency (IDF) and their
positions. When a text contains an indexed word, each posting implies a start offset for its
template. Postings that agree on an offset form a candidate, which must then contain the template's
key phrases and most of its words by weight. The index is small enough to send to every task, so no
shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelwise.llm.columns import map_texts, with_struct_fields
from panelwise.llm.license_templates import TEMPLATES, LicenseTemplate
from panelwise.llm.words import ALPHANUMERIC, TokenizedTexts, expand_ranges, split_words

# Limit the total word count across templates, since the index is sent to every task.
MAX_TEMPLATE_WORDS = 2_000_000

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start_word": pa.int64(),
            "template": pa.int32(),
            "label": pa.string(),
            "score": pa.float64(),
        }
    )
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "licenses": _MATCHES_TYPE})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    anchors: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches sorted by position.

    Each match has ``start_word``, ``template`` (an index into ``templates``), ``label`` and
    ``score``. The score is the IDF-weighted fraction of template words matched in order, and must
    be at least ``min_score``. Each template is indexed by its ``anchors`` rarest words, at least
    two of which must occur at the expected relative offsets. Text is tokenized on ASCII whitespace
    and punctuation, and ASCII letters are lowercased.

    All rows are preserved and processed independently, regardless of length. Null and empty texts
    have no matches. Templates that match at the same position are all reported, in template order.
    """
    return with_struct_fields(
        docs,
        map_texts(_InvertedIndex(templates, anchors, min_score).scan, SCAN_RESULT_TYPE),
    )


@dataclass(frozen=True)
class _CompiledTemplate:
    """Tokenized template with its word weights, key phrases and key phrase positions."""

    label: str
    words: list[str]
    weights: list[float]
    phrases: list[tuple[int, list[str]]]

    @property
    def slack(self) -> int:
        """Maximum distance, in words, between part of a match and its expected position."""
        return len(self.words) // 4 if self.phrases else 0

    @property
    def least_words(self) -> int:
        """Minimum number of words that must match at exactly their expected positions."""
        return min(2, len(self.words)) if self.phrases else len(self.words)

    def verify(self, window: list[str], start: int) -> tuple[int, float] | None:
        """Return the (offset, score) of the match expected at ``start`` in ``window``, or None."""
        if not self.phrases:
            return (start, 1.0) if window == self.words else None
        match_starts = []
        for position, phrase in self.phrases:
            shifts = [
                offset - position - start
                for offset in _find_phrase_positions(phrase, window)
            ]
            if abs(shift := min(shifts, key=abs, default=math.inf)) > self.slack:
                return None
            match_starts.append(start + shift)
        blocks = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()
        matched_weight = sum(
            sum(self.weights[offset : offset + size]) for offset, _, size in blocks
        )
        return match_starts[0], round(matched_weight / sum(self.weights), 6)


class _InvertedIndex:
    """Inverted index from rare words to (template index, position) postings."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], anchors: int, min_score: float
    ):
        self._patterns = _patterns(templates)
        self._min_score = min_score
        postings = sorted(
            (pattern.words[position], template_idx, position)
            for template_idx, pattern in enumerate(self._patterns)
            for position in np.argsort(np.negative(pattern.weights), stable=True)[
                :anchors
            ]
        )
        posting_counts = Counter(word for word, _, _ in postings)
        self._rare_words = pa.array(list(posting_counts), pa.large_string())
        self._bounds = np.cumsum([0, *posting_counts.values()])
        self._postings = np.array(
            [posting[1:] for posting in postings], np.int64
        ).reshape(-1, 2)
        self._votes = np.array(
            [min(anchors, pattern.least_words) for pattern in self._patterns]
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
        scores_by_text = [{} for _ in range(len(texts))]
        for text_idx, template_idx, start in self._candidates(words):
            pattern, (text_start, text_end) = (
                self._patterns[template_idx],
                words.bounds[text_idx : text_idx + 2],
            )
            window_start = max(text_start, start - pattern.slack)
            window = words.spelled(
                window_start, min(text_end, start + len(pattern.words) + pattern.slack)
            )
            if (result := pattern.verify(window, start - window_start)) and result[
                1
            ] >= self._min_score:
                match = (
                    max(0, window_start + result[0] - text_start),
                    template_idx,
                    pattern.label,
                )
                scores_by_text[text_idx][match] = max(
                    result[1], scores_by_text[text_idx].get(match, 0)
                )
        matches = [
            [(*match, scores[match]) for match in sorted(scores)]
            for scores in scores_by_text
        ]
        arrays = [words.counts, pa.array(matches, _MATCHES_TYPE)]
        return pa.StructArray.from_arrays(arrays, fields=list(SCAN_RESULT_TYPE))

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Return each (text index, template index, start offset) supported by enough postings."""
        anchor_ids = (
            pc.index_in(words.vocabulary, self._rare_words)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        hits = np.flatnonzero(anchor_ids >= 0)
        hit_idx, posting_idx = expand_ranges(
            self._bounds[anchor_ids[hits]], self._bounds[anchor_ids[hits] + 1]
        )
        template_idx, positions = self._postings[posting_idx].T
        votes = np.stack(
            [words.owners[hits[hit_idx]], template_idx, hits[hit_idx] - positions],
            axis=1,
        )
        candidates, counts = np.unique(votes, axis=0, return_counts=True)
        return map(tuple, candidates[counts >= self._votes[candidates[:, 1]]].tolist())


def _tokenize(text: str) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xFF]+", text.encode().lower())
    ]


def _find_phrase_positions(phrase: list[str], words: list[str]) -> list[int]:
    return [
        start
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def _patterns(templates: Sequence[LicenseTemplate]) -> list[_CompiledTemplate]:
    tokenized_texts = [_tokenize(template.text) for template in templates]
    if sum(map(len, tokenized_texts)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates may have at most {MAX_TEMPLATE_WORDS} words together"
        )
    doc_frequency = Counter(word for words in tokenized_texts for word in set(words))
    patterns = []
    for template, words in zip(templates, tokenized_texts, strict=True):
        phrases = [_tokenize(phrase) for phrase in template.key_phrases]
        if not words or not all(
            phrase and _find_phrase_positions(phrase, words) for phrase in phrases
        ):
            raise ValueError(
                f"A template needs words, and must hold its key phrases: {template}"
            )
        weights = [
            math.log(1 + len(tokenized_texts) / doc_frequency[word]) for word in words
        ]
        indexed_phrases = [
            (_find_phrase_positions(phrase, words)[0], phrase) for phrase in phrases
        ]
        patterns.append(
            _CompiledTemplate(template.label, words, weights, indexed_phrases)
        )
    return patterns
