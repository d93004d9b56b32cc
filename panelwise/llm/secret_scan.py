"""Detect keys and passwords using regex patterns and a compression-based score.

Identifiers reuse words from nearby code and other codebases, so they compress well, while
generated secrets do not. A candidate's *novelty* is the number of bytes per character it adds to
the Zstandard-compressed size of its surrounding text, using a dictionary of identifier words.
High-novelty strings that follow a sensitive keyword are reported along with known-pattern matches.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.columns import map_texts

# Words commonly used in identifiers and placeholders in code and configuration.
IDENTIFIER_WORDS = """
    access account address admin application authentication authorization bearer bucket cache
    callback certificate change changeme client config configuration connection context controller
    credential credentials current database default description development directory encoded
    encrypted encryption endpoint environment example expiration expired factory field filename
    format from function generate generator handler header here identifier information insert
    instance internal invalid length local manager message missing name number object options
    parameter password placeholder private production profile project property provider public
    redacted refresh replace request required resource response sample secret security server
    service session settings signature storage store string system temporary token update username
    validate validation value variable version your
""".split()

# (kind, regex, minimum secret length). Group 1 captures the secret. Matches are reported
# regardless of novelty.
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
SENSITIVE_CONTEXT_PATTERN = (
    r"(?i:auth[^o]|authoriz|bearer|credential|key|passw|pwd|secret|signature|token)"
)
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Number of characters before a candidate, on the same line, to search for a sensitive keyword.
CONTEXT_CHARS = 48
# Number of characters from each side of a candidate to use as compression context.
SURROUNDING_CHARS = 512

# Prepended to every compression input. It repeats no word, but primes the entropy coder with every
# symbol and the letter frequencies of identifiers, so the cost of a new table does not inflate novelty.
_PREAMBLE = "_".join(IDENTIFIER_WORDS)[::-1] + string.printable[::-1]

SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "novelty": pa.float64(),
        }
    )
)


def get_top_identifier_words(docs: DataFrame, top_n: int = 4096) -> list[str]:
    """Return the ``top_n`` words in snake_case or camelCase identifiers by document frequency.

    Only short alphabetic words are counted, which excludes secrets repeated across many documents.
    """
    identifier_pattern = r"\b[A-Za-z][a-z]++(?:(?:_[A-Za-z]|[A-Z])[a-z]++)++\b"
    identifiers = F.array_join(
        F.regexp_extract_all("text", F.lit(identifier_pattern), 0), " "
    )
    parts = F.regexp_extract_all(identifiers, F.lit("[A-Za-z][a-z]++"), 0)
    words = docs.select(
        F.explode(F.array_distinct(F.transform(parts, F.lower))).alias("word")
    )
    counts = words.filter("length(word) BETWEEN 4 AND 15").groupBy("word").count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(top_n)]


def find_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), *, min_novelty: float = 0.8
) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start``, ``end`` and ``novelty``.

    Each kind in :data:`SECRET_PATTERNS` yields its leftmost, non-overlapping matches. Any other
    candidate in a sensitive context is reported as ``novel`` if it scores at least ``min_novelty``.
    Pattern matches outside a sensitive context, such as a checksum in a log, have null novelty.
    ``identifiers``, e.g. from :func:`get_top_identifier_words`, extend the built-in dictionary.
    Offsets are zero-based and end-exclusive, in code points. Spans are sorted by start, with ties
    in pattern order and ``novel`` last.

    All rows are preserved and processed independently, without truncation. Null and empty texts
    have no spans.
    """
    scanner = _SecretScanner((*identifiers, *IDENTIFIER_WORDS), min_novelty)
    return docs.withColumn("secrets", map_texts(scanner.scan, SECRETS_TYPE))


@dataclass(frozen=True)
class _SecretScanner:
    identifiers: tuple[str, ...]
    min_novelty: float

    def scan(self, texts: pa.Array) -> pa.Array:
        prefilter = "|".join(
            [*(pattern for _, pattern, _ in SECRET_PATTERNS), SENSITIVE_CONTEXT_PATTERN]
        )
        spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            spans[row] = sorted(
                self._spans(texts[row].as_py()), key=lambda span: span[1]
            )
        return pa.array(spans, SECRETS_TYPE)

    def _spans(self, text: str) -> Iterator[tuple[str, int, int, float | None]]:
        is_reported = np.zeros(len(text), bool)
        for kind, pattern, min_length in SECRET_PATTERNS:
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[1]) >= min_length:
                    is_reported[slice(*match.span())] = True
                    yield kind, *match.span(), self._novelty(text, *match.span(1))
        for start, end in (
            match.span() for match in re.finditer(CANDIDATE_PATTERN, text)
        ):
            novelty = (
                None
                if is_reported[start:end].all()
                else self._novelty(text, start, end)
            )
            if novelty is not None and novelty >= self.min_novelty:
                yield "novel", start, end, novelty

    def _novelty(self, text: str, start: int, end: int) -> float | None:
        """Return the compressed bytes a span adds per character, or None outside a sensitive context."""
        context = text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2]
        if not re.search(SENSITIVE_CONTEXT_PATTERN, context, re.ASCII):
            return None
        candidate = text[start:end]
        before = text[max(0, start - SURROUNDING_CHARS) : start]
        # Remove other occurrences of the candidate, or a repeated secret would compress well.
        baseline = f"{text[end : end + SURROUNDING_CHARS]}\n{before}".replace(
            candidate, ""
        )
        baseline = _PREAMBLE + baseline
        sizes = [
            len(self._compressor.compress(s.encode()))
            for s in (baseline, baseline + candidate)
        ]
        return round(max(0, sizes[1] - sizes[0]) / len(candidate), 4)

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        case_variants = (
            "_".join(self.identifiers),
            "-".join(self.identifiers),
            "_".join(self.identifiers).upper(),
            "".join(map(str.capitalize, self.identifiers)),
        )
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(case_variants).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        # Pin the settings, since Zstandard would otherwise vary them with input size.
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT,
            min_match=4,
            search_log=4,
            write_content_size=False,
        )
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=settings
        )
