"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds anchors: at-signs, digits, URL schemes and keywords. The parsers in
`anchor_parsers` run only at those anchors to find the boundaries of a value, so plain prose is cheap to scan.
"""

from __future__ import annotations

from collections import defaultdict
from string import digits

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ninefold.llm import anchor_parsers as parsers
from ninefold.llm.spans import SPAN_FIELDS, Span, sort_spans, redact
from ninefold.llm.texts import map_texts, temp_column_name, with_column_evaluated_once

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "spelt_email",
    "ipv6",
    "adjoining_card",
    "adjoining_phone",
    "local_phone",
    "url_login",
    "iban",
    "ssn",
    "account",
    "street_address",
)


def _case_variants(*keywords: str) -> set[str]:
    return {
        to_case(keyword)
        for keyword in keywords
        for to_case in (str.lower, str.upper, str.title, str.capitalize)
    }


_ANCHORS = {
    parsers.parse_email: {"@"},
    parsers.parse_ipv4: set(digits),
    parsers.parse_card: set(digits),
    parsers.parse_phone: {f"+{digit}" for digit in digits},
    parsers.parse_spelt_email: _case_variants("[at]", "(at)"),
    parsers.parse_ipv6: {":"},
    parsers.parse_url_login: {"://"},
    parsers.parse_keyword_phone: _case_variants(
        "fax", "mobile", "phone", "sms", "tel", "telephone"
    ),
    parsers.parse_iban: _case_variants("iban"),
    parsers.parse_ssn: _case_variants("social security", "ssn"),
    parsers.parse_account: _case_variants("account", "acct", "passport", "routing"),
    parsers.parse_street_address: {
        " Ave",
        " Avenue",
        " Boulevard",
        " Drive",
        " Lane",
        " Road",
        " Street",
    },
}


class AnchorScanner:
    """Finds the anchors in a text and dispatches each to the parsers registered for it."""

    def __init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for anchor in set().union(*_ANCHORS.values()):
            self._automaton.add_word(
                anchor,
                (
                    len(anchor),
                    [parse for parse in _ANCHORS if anchor in _ANCHORS[parse]],
                ),
            )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        matches, parsed_up_to = [], defaultdict(int)
        for last_index, (anchor_length, anchor_parsers) in self._automaton.iter(text):
            start = last_index + 1 - anchor_length
            for parse in anchor_parsers:
                if start >= parsed_up_to[parse]:
                    for span in parse(text, start, last_index + 1, parsed_up_to[parse]):
                        parsed_up_to[parse] = max(parsed_up_to[parse], span.end)
                        if span.kind != parsers.INVALID:
                            matches.append(span)
        return sort_spans(matches, KINDS)

    def redacted(self, text: str) -> str | None:
        """Return the redacted text, or None if there is nothing to redact, to avoid sending it back to the JVM."""
        spans = self.spans(text)
        return redact(text, spans) if spans else None


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with each finding's ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then in `KINDS` order. Spans of the same kind never overlap; the leftmost
    match is kept. Null and empty texts have no spans. Each row is scanned independently.
    """
    return with_column_evaluated_once(
        docs, "spans", map_texts(AnchorScanner().spans, f"array<struct<{SPAN_FIELDS}>>")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows.

    ``n_chars``, if present, is set to the new length. Rows without findings, including null texts, are unchanged.
    """
    temp_col = temp_column_name(docs)
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(temp_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return (
        with_column_evaluated_once(
            docs, temp_col, map_texts(AnchorScanner().redacted, "string")
        )
        .withColumns(updates)
        .drop(temp_col)
    )
