"""Detect and mask personal data (PII) using only built-in Spark functions.

Regular expressions find candidate spans, checksums and range checks validate them, and context
keywords raise or lower their scores. Detection is a single column expression with no shuffles or
Python UDFs, and its cost is roughly linear in text length.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.columns import sanitize_text

MIN_SCORE = 0.5
# Context window on each side of a span, truncated at the nearest candidate of the same kind.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2
# Keywords suggesting that a number is not personal data.
NEGATIVE_CONTEXT_PATTERN = (
    "build|dummy|invoice|isbn|order|release|sample|serial|sku|test|tracking|version"
)

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double,start_byte:int,end_byte:int>>"
# Prefix scans run in blocks of this size because each step copies the accumulator array.
_SCAN_BLOCK_SIZE = 128


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string has a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Return whether an uppercase alphanumeric IBAN passes the ISO 7064 mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_ipv4_address(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(found: Column) -> Column:
    return F.length(_extract_digits(found)).between(13, 19) & passes_luhn(
        _extract_digits(found)
    )


def _is_phone_number(found: Column) -> Column:
    return F.length(_extract_digits(found)).between(9, 15)


def _is_iban(found: Column) -> Column:
    iban = F.replace(found, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod97(iban)


def _is_social_security_number(found: Column) -> Column:
    return ~found.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Detector:
    """Detection rules for one kind of personal data.

    ``pattern`` matches candidate spans, ``confirm`` validates each one, and nearby keywords
    matching ``context`` boost ``score``. Texts without ``marker`` cannot match and are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = F.isnotnull
    marker: str = ""


# Possessive quantifiers and lookbehinds keep Java regex matching linear and prevent stack overflows
# on long inputs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "contact|e-?mail|mailto|write",
        marker="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        "address|client|host|ip|login|server",
        _is_ipv4_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        "amex|card|credit|debit|mastercard|visa",
        _is_card_number,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        "call|fax|mobile|phone|tel",
        _is_phone_number,
        "+",
    ),
    Detector(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)(?!\w)",
        0.9,
        "account|bank|iban|transfer",
        _is_iban,
    ),
    Detector(
        "ssn",
        r"[0-9](?<![\w-]\w)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        "social security|ssn|taxpayer",
        _is_social_security_number,
        "-",
    ),
    Detector(
        "local_phone",
        r"(?<![\w+-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        0.3,
        "call|fax|mobile|phone|tel",
        marker="-",
    ),
)


def find_personal_data(
    docs: DataFrame,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``personal_data`` column of validated spans that score at least ``min_score``.

    Each span has ``kind``, ``start``, ``end``, ``score``, ``start_byte`` and ``end_byte``. Offsets
    are zero-based and end-exclusive, in code points and in UTF-8 bytes. Spans follow the order of
    ``detectors``, then text position. Spans of the same kind are leftmost, non-overlapping matches,
    and substrings of a candidate that fails validation are not retried. With the defaults, negative
    context never filters out an email, IP address, card, international phone number or IBAN.

    All rows are preserved and processed independently, without truncation. Null and empty texts
    have no spans.
    """
    spans = _evaluate_once(
        sanitize_text(), lambda text: _spans(text, detectors, min_score)
    )
    return docs.withColumn("personal_data", spans)


def mask_personal_data(
    docs: DataFrame,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the :func:`find_personal_data` spans in ``text`` with tags such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. All rows are preserved, and null
    texts stay null.
    """

    def mask_text(text: Column) -> Column:
        return _evaluate_once(
            _spans(text, detectors, min_score),
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans_with_tags(text, spans)
            ).otherwise(text),
        )

    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), _evaluate_once(sanitize_text(), mask_text))
    )


def _spans(text: Column, detectors: Sequence[Detector], min_score: float) -> Column:
    spans = F.concat(*(_detect_spans(text, detector) for detector in detectors))
    return F.filter(spans, lambda span: span["score"] >= min_score)


def _detect_spans(text: Column, detector: Detector) -> Column:
    """Return one span per candidate (null if invalid), or an empty array if none is valid."""
    empty_spans = F.array().cast(_SPANS_TYPE)

    def locate_candidates(candidates: Column) -> Column:
        gaps = F.split(text, detector.pattern)
        spans = _evaluate_once(
            gaps, lambda gaps: _compute_span_offsets(detector, candidates, gaps)
        )
        return F.when(F.exists(candidates, detector.confirm), spans).otherwise(
            empty_spans
        )

    spans = _evaluate_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_candidates
    )
    return F.when(text.contains(detector.marker), spans).otherwise(empty_spans)


def _compute_span_offsets(
    detector: Detector, candidates: Column, gaps: Column
) -> Column:
    """Build spans, deriving offsets from the lengths of the candidates and the gaps between them."""

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        lengths = F.transform(
            candidates, lambda found, i: length_fn(gaps[i]) + length_fn(found)
        )
        return _prefix_scan(lengths, operator.add)

    def build_span(found: Column, i: Column, ends: Column) -> Column:
        window_size = F.lit(CONTEXT_CHARS)
        context = F.concat_ws(
            " ", F.right(gaps[i], window_size), F.left(gaps[i + 1], window_size)
        )
        span = F.struct(
            F.lit(detector.kind).alias("kind"),
            (ends["chars"][i] - F.length(found)).alias("start"),
            ends["chars"][i].alias("end"),
            _score_span(detector, context).alias("score"),
            (ends["bytes"][i] - F.octet_length(found)).alias("start_byte"),
            ends["bytes"][i].alias("end_byte"),
        )
        return F.when(detector.confirm(found), span)

    end_offsets = F.struct(
        compute_end_offsets(F.length).alias("chars"),
        compute_end_offsets(F.octet_length).alias("bytes"),
    )
    return _evaluate_once(
        end_offsets,
        lambda ends: F.transform(
            candidates, lambda found, i: build_span(found, i, ends)
        ),
    )


def _score_span(detector: Detector, context: Column) -> Column:
    def has_keyword(pattern: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{pattern})\b").cast("int")

    bonus = CONTEXT_BONUS * has_keyword(detector.context)
    penalty = CONTEXT_PENALTY * has_keyword(NEGATIVE_CONTEXT_PATTERN)
    return F.round(F.least(F.lit(1.0), detector.score + bonus - penalty), 2)


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with tags, slicing by byte offset to avoid rescanning the text."""

    def to_mask(span: Column) -> Column:
        tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(
            span["start_byte"].alias("start"),
            span["end_byte"].alias("end"),
            tag.alias("tag"),
        )

    def rebuild_text(text_bytes: Column, masks: Column, max_ends: Column) -> Column:
        def build_segment(mask: Column, i: Column) -> Column:
            unmasked = F.substring(
                text_bytes, max_ends[i] + 1, mask["start"] - max_ends[i]
            ).cast("string")
            return F.when(mask["start"] >= max_ends[i], F.concat(unmasked, mask["tag"]))

        suffix = F.substr(text_bytes, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat(F.array_join(F.transform(masks, build_segment), ""), suffix)

    def apply_masks(masks: Column) -> Column:
        max_ends = F.array_prepend(_prefix_scan(masks["end"], F.greatest), 0)
        inputs = F.struct(text.cast("binary").alias("data"), max_ends.alias("covered"))
        return _evaluate_once(
            inputs, lambda args: rebuild_text(args["data"], masks, args["covered"])
        )

    return _evaluate_once(F.sort_array(F.transform(spans, to_mask)), apply_masks)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sums or maxima of a non-empty array of non-negative integers."""

    def scan(array: Column, initial_value: Column) -> Column:
        return F.aggregate(
            array,
            F.array(initial_value).cast("array<int>"),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(array), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(array, start, _SCAN_BLOCK_SIZE)
        )

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, value: combine(acc, value))

    def scan_blocks(blocks: Column) -> Column:
        initial_values = F.slice(
            scan(F.transform(blocks, reduce_block), F.lit(0)), 1, F.size(blocks)
        )
        scans = F.zip_with(blocks, initial_values, scan)
        return F.flatten(
            F.transform(
                scans, lambda block_scan: F.slice(block_scan, 2, _SCAN_BLOCK_SIZE)
            )
        )

    return _evaluate_once(_evaluate_once(values, split_into_blocks), scan_blocks)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark may otherwise recompute it in lambdas."""
    return F.transform(F.array(value), func)[0]
