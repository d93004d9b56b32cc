"""Tests for license detection."""

import re

import pytest

from panelwise.llm.license_templates import NOTICES, LicenseTemplate
from panelwise.llm.licenses import scan_licenses
from panelwise.llm.queries import license_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    read_fixture_texts,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICE_TEXTS = {template.label: template.text for template in NOTICES}


def reference_phrase_matches(text: str | None) -> tuple:
    lowercased = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_index_matches_brute_force_phrase_search(spark, given, tmp_path):
    texts = [
        *(
            "ends with the MIT",
            "License begins this",
            "cc",
            "by",
            "mit licenses",
            "émit license",
        ),
        *("CC_BY cc\nby CC cc BY-SA", "GNU General  Public\tLICENSE; apache-license"),
        "cc by " * 900,
        generate_text(1, 50_000) + " MIT License",
        *EDGE_CASE_TEXTS,
        *read_fixture_texts(given),
    ]
    rows = collect_by_doc_id(
        license_report(spark, write_corpus(tmp_path, documents=document_rows(texts)))
    )
    assert [row[1:6] for row in rows] == [
        reference_phrase_matches(text) for text in texts
    ]
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1.0 if row.labels else 0.0)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    texts = [
        "Copyright Example. "
        + NOTICE_TEXTS["mit"].replace("any person", "each and every person"),
        NOTICE_TEXTS["mit"].replace("free of charge", "against a fee"),
        NOTICE_TEXTS["bsd"].replace("are permitted", "are not permitted"),
        "It is hereby granted, free of charge, and without restriction.",
        NOTICE_TEXTS["gpl-2.0"],
    ]
    edited_mit, paid_mit, negated_bsd, phrases_only, gpl_v2 = collect_by_doc_id(
        scan_licenses(documents(spark, texts))
    )
    [match] = edited_mit.licenses
    assert (match.label, match.start_word) == ("mit", 2) and 0.9 < match.score < 1
    assert paid_mit.licenses == negated_bsd.licenses == phrases_only.licenses == []
    assert {match.label for match in gpl_v2.licenses} == {"gpl", "gpl-2.0"}


def test_supports_custom_templates(spark):
    docs = documents(spark, ["Beerware! beerware"])
    [row] = scan_licenses(docs, [LicenseTemplate("beer", "Beerware")]).collect()
    assert [match.start_word for match in row.licenses] == [0, 1]
    assert scan_licenses(docs, []).first().licenses == []
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(docs, [LicenseTemplate("odd", "some words", ("other words",))])
