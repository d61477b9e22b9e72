"""Anchor expansion against scanning with whole patterns. All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from ninefold.llm.personal_data import (
    BASE_KINDS,
    AnchorScanner,
    redact_personal_data,
    with_personal_data,
)
from ninefold.llm.queries import personal_data_findings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_random_texts
from tests.support import assert_same_rows, read_rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            map(
                int,
                "".join(
                    str(digit * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
                ),
            )
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_anchor_scanner_matches_full_regex_scan():
    fragments = [
        "0",
        "1.",
        "25.",
        "256",
        "007",
        "4111",
        "1111",
        " ",
        "-",
        ".",
        "+1",
        "(",
        ")",
        "@",
        "a",
    ]
    fragments += ["b.c", "é", "😀", "٣", ":"]
    scanner, seen_kinds = AnchorScanner(), set()
    for text in generate_random_texts(
        [*fragments, "4111 1111 1111 1111", "\0"], 20_000, 20
    ):
        spans = [span for span in scanner.spans(text) if span.kind in BASE_KINDS]
        assert spans == reference_spans(text), text
        seen_kinds |= {span.kind for span in spans}
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("😀 mailto:jo.b@mail.example.org.", "😀 mailto:[EMAIL]."),
        ("jo [at] example (dot) org or so", "[SPELT_EMAIL] or so"),
        ("from 2001:db8::8a2e:370, at 12:30:45", "from [IPV6], at 12:30:45"),
        ("10.0.0.7 4111111111111111", "[IP] [ADJOINING_CARD]"),
        ("+1 (202) 555-0143 4111111111111111", "[ADJOINING_PHONE] [ADJOINING_CARD]"),
        (
            "Tel: (202) 555-0143, hotel: 202 555 0143",
            "Tel: [LOCAL_PHONE], hotel: 202 555 0143",
        ),
        ("ftp://jo:p4ss!@localhost/x", "ftp://[URL_LOGIN]@localhost/x"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 BIC", "IBAN: [IBAN] BIC"),
        ("SSN 123-45-6789, account no. 0012-3456", "SSN [SSN], account no. [ACCOUNT]"),
        ("at 221B Old Mill Street, left", "at [STREET_ADDRESS], left"),
        (
            "IBAN GB82 WEST 1234 5698 7654 33, std::vector, SSN 000-12-3456, 3 Streets, a@b, 1.2.3.256",
            None,
        ),
        ("1" * 50_000 + ".1.1.1 " + "@" * 50_000 + "a:" * 50_000, None),
    ],
    ids=lambda text: ascii(text)[:30],
)
def test_values_are_expanded_validated_and_redacted(text, redacted):
    assert AnchorScanner().redacted(text) == redacted


def test_report_has_counts_and_digest_of_base_spans(spark, medium_data):
    expected = []
    for row in read_rows(medium_data, "documents"):
        spans = reference_spans(row["text"])
        digest = sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
                digest,
            )
        )
    assert_same_rows(personal_data_findings(spark, medium_data).drop("spans"), expected)


def test_redaction_changes_only_rows_with_findings(spark, odd_docs, no_docs):
    assert_same_rows(redact_personal_data(odd_docs), odd_docs)
    assert_same_rows(
        with_personal_data(odd_docs).select("doc_id", "spans"),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    redacted_df = redact_personal_data(
        documents(spark, [(None, "é jo@example.org")] * 2)
    )
    assert_same_rows(redacted_df.select("text", "n_chars"), [("é [EMAIL]", 9)] * 2)
    assert redact_personal_data(no_docs).collect() == []
