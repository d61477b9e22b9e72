"""Labelled text spans, with helpers to sort and redact them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

SPAN_FIELDS = "kind: string, start: int, end: int"


class Span(NamedTuple):
    """A labelled range of text. Offsets are zero-based code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Deduplicate spans and sort them by start offset, then in ``kinds`` order."""
    return sorted(
        set(spans), key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

    ``spans`` must be ordered by `sort_spans`. Overlapping spans are merged under the first placeholder.
    """
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
