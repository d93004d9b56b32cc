"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from panelwise.llm.personal_data import find_personal_data, mask_personal_data
from panelwise.llm.queries import personal_data_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    read_fixture_texts,
    collect_by_doc_id,
    write_corpus,
)
from tests.support import physical_plan

CARD = "4111 1111 1111 1111"
IBAN = "DE89 3704 0044 0532 0130 00"


def extract_digits(found: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", found)]


def is_card(found: str) -> bool:
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(found)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_digest(text: str | None) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in KINDS.items()
    ]
    serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
    return *map(len, spans_by_kind), sha256(serialized_spans.encode()).hexdigest()


def test_spans_match_reference_regexes(spark, given, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"ab@._+- ()é😀\n",
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        CARD,
        "+49 30 901820",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=25)) for _ in range(600)),
        *(
            "a@b.c_d@e.f",
            "1.2.3.4.5.6.7.8",
            "999.1.2.3.4",
            "0" * 30 + "1.2.3.4",
            f"7 {CARD}",
        ),
        "é a@b.co 1.1.1.1, " * 700,
        *(text for text in EDGE_CASE_TEXTS if len(text or "") < 10_000),
        *read_fixture_texts(given),
    ]
    report = personal_data_report(
        spark, write_corpus(tmp_path, documents=document_rows(texts))
    )
    assert [row[1:6] for row in collect_by_doc_id(report)] == [
        reference_digest(text) for text in texts
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(report))


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 100_000 + "c",
    ]
    rows = collect_by_doc_id(
        find_personal_data(documents(spark, [*texts, "a@b.co " * 20_000]))
    )
    assert [len(row.personal_data) for row in rows] == [0, 0, 0, 1, 20_000]


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        f"see {CARD}": [("card", 0.8)],
        f"my Visa is {CARD}": [("card", 1.0)],
        f"{CARD} is the tracking code": [("card", 0.6)],
        "my card is 4111 1111 1111 1112": [],
        f"pay to {IBAN}.": [("iban", 0.9)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "SSN 123-45-6789": [("ssn", 0.8)],
        "SSN 666-45-6789": [],
        "order 123-45-6789": [],
        "call (212) 555-0147": [("local_phone", 0.6)],
        "got 212-555-0147": [],
    }
    rows = find_personal_data(documents(spark, expected)).collect()
    assert {
        r.text: [(span.kind, span.score) for span in r.personal_data] for r in rows
    } == expected


def test_masking_replaces_only_detected_spans(spark):
    expected = {
        f"😀 a@b.co, é 10.0.0.1 and {CARD}.": "😀 <EMAIL>, é <IP> and <CARD>.",
        "a@b.co": "<EMAIL>",
        "root@10.0.0.1.example.org wrote": "<EMAIL> wrote",
        "é a@b.co" * 300: "é <EMAIL>" * 300,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    masked = collect_by_doc_id(mask_personal_data(documents(spark, expected)))
    assert [row.text for row in masked] == list(expected.values())
