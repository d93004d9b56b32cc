"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import re
import string
from hashlib import sha256

from panelwise.llm.queries import secret_report
from panelwise.llm.secret_scan import find_secrets, get_top_identifier_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    read_fixture_texts,
    collect_by_doc_id,
    write_corpus,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_digest(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in KINDS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
    return *counts, sha256(serialized.encode()).hexdigest()


def random_token(seed: int, length: int) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def test_pattern_detection_matches_reference_regexes(spark, given, tmp_path):
    rng = random.Random(1)
    fragments = [*"\"' :=é😀\n", "Token=", "apikey", "0123abcd", "AKIA", "ABCDEF7"]
    fragments += ["\N{LATIN SMALL LETTER LONG S}ecret=", "to\N{KELVIN SIGN}en:"]
    texts = [
        *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
        "token=secret= 0123abcd0123abcd",
        *EDGE_CASE_TEXTS,
        *read_fixture_texts(given),
    ]
    rows = collect_by_doc_id(
        secret_report(spark, write_corpus(tmp_path, documents=document_rows(texts)))
    )
    assert [row[1:5] for row in rows] == [reference_digest(text) for text in texts]
    assert all(sum(row[f"n_{kind}"] for row in rows) for kind in KINDS)


def test_detects_random_tokens_in_sensitive_context(spark):
    keys = [
        random_token(seed, length) for seed in range(20) for length in (20, 40, 200)
    ]
    texts = [f"é\nAuthorization: Bearer {key}\nretry with {key}" for key in keys]
    for key, row in zip(
        keys, collect_by_doc_id(find_secrets(documents(spark, texts))), strict=True
    ):
        [span] = row.secrets
        assert (span.kind, row.text[span.start : span.end]) == ("novel", key)


def test_novelty_distinguishes_secret_from_placeholder_and_checksum(spark):
    texts = [
        f"password={random_token(1, 24)}",
        "password=your_password_here",
        f"md5 {'0f' * 16}",
    ]
    rows = collect_by_doc_id(find_secrets(documents(spark, texts)))
    secret_score, placeholder_score, checksum_score = (
        span.novelty for row in rows for span in row.secrets
    )
    assert secret_score > 0.8 > placeholder_score and checksum_score is None


def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(spark):
    texts = [
        "auth = getAuthenticationTokenFromRequest(request)",
        "signing_key: YOUR_PRIVATE_SIGNATURE_HERE",
        "Bearer xxxxxxxxxxxxxxxxxxxxxxxxxxxx",
        "sort_key = customer_shipping_preferences",
        f"video {random_token(1, 30)}",
        f"the key is below\n{random_token(1, 30)}",
        f"class {random_token(2, 30)}Base: ...\nkey = {random_token(2, 30)}Impl",
    ]
    assert [row.secrets for row in find_secrets(documents(spark, texts)).collect()] == [
        []
    ] * 7


def test_corpus_identifier_dictionary_suppresses_false_positives(spark):
    identifier = "Qzxwvj_Kyqjzx_Wxqzvk"
    texts = [
        f"key = {identifier}",
        "qzxwvjKyqjzx wxqzvk_kyqjzx",
        f"see {random_token(3, 30)}",
    ]
    docs = documents(spark, texts)
    words = get_top_identifier_words(docs)
    assert words == ["kyqjzx", "qzxwvj", "wxqzvk"]
    without_vocab, with_vocab = (
        collect_by_doc_id(find_secrets(docs, vocab))[0].secrets for vocab in ((), words)
    )
    assert [span.kind for span in without_vocab] == ["novel"] and with_vocab == []
