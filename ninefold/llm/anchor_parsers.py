"""Deterministic parsers that expand an anchor match to the surrounding e-mail, address or account and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the offset it has already scanned to.
It yields the spans it consumed, with kind `INVALID` for those that fail validation, and never rescans them.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from string import ascii_letters, digits, hexdigits

from ninefold.llm.spans import Span

Parser = Callable[[str, int, int, int], Iterator[Span]]

INVALID = ""

_EMAIL_LOCAL_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]+)+"
)
_DOTTED_NUMBERS = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PLAIN_CARD = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|[3-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
)
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SHORTEST_PHONE = re.compile(r"\+(?:[ ().-]{0,2}[0-9]){10,15}?(?=[.)]? )")
_KEYWORD_PHONE = re.compile(
    r"[.:]{1,2} ?(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})(?![0-9])"
)
_USER_INFO = re.compile(r"[^\s/:@]+:[^\s/@]+(?=@)")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*")
_IBAN = re.compile(r"[: ]{1,2}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_SSN = re.compile(
    r"(?i: number| no\.?)?[:# ]{1,3}((?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4})\b"
)
_ACCOUNT = re.compile(
    r"\.?(?i: number| no\.?)?[:# ]{1,3}([A-Z]{0,2}[0-9](?:-?[0-9]){5,19})\b"
)
_STREET_NUMBER_AND_NAME = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z]+|[0-9]{1,3}(?:st|nd|rd|th))){1,3}\Z"
)
_MAX_STREET_LENGTH = 80


def parse_email(text: str, start: int, end: int, floor: int) -> Iterator[Span]:
    local_start = _expand_left(text, start, floor, _EMAIL_LOCAL_CHARS)
    if local_start < start and (domain := _DOMAIN.match(text, end)):
        yield Span("email", local_start, domain.end())


def parse_spelt_email(text: str, start: int, end: int, floor: int) -> Iterator[Span]:
    """Parse an obfuscated e-mail address such as ``name [at] host [dot] org``."""
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _expand_left(text, local_end, floor, _EMAIL_LOCAL_CHARS)
    if local_start < local_end and (domain := _OBFUSCATED_DOMAIN.match(text, end)):
        yield Span("spelt_email", local_start, domain.end())


def parse_ipv4(text: str, start: int, end: int, floor: int) -> Iterator[Span]:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    is_valid = match[1] and all((len(octet), octet) <= (3, "255") for octet in octets)
    yield Span("ip" if is_valid else INVALID, *match.span())


def parse_ipv6(text: str, start: int, end: int, floor: int) -> Iterator[Span]:
    span_start = _expand_left(text, start, floor, hexdigits)
    span_end = _HEX_GROUPS.match(text, end).end()
    candidate = text[span_start:span_end]
    adjacent_chars = text[span_start - 1 : span_start] + text[span_end : span_end + 1]
    # Short forms such as ``a::b`` are valid addresses, but are far more likely to be source code.
    is_plausible = len(candidate.replace(":", " ").split()) > 2 and not any(
        map(str.isalnum, adjacent_chars)
    )
    yield Span(
        "ipv6" if is_plausible and _is_ipv6(candidate) else INVALID,
        span_start,
        span_end,
    )


def parse_card(text: str, start: int, end: int, floor: int) -> Iterator[Span]:
    """Parse a run of digit groups as one card number, falling back to card numbers embedded in the run."""
    match = _DIGIT_GROUPS.match(text, start)
    if _is_card(match[0]):
        yield Span("card", *match.span())
        return
    yield Span(INVALID, *match.span())
    for submatch in _PLAIN_CARD.finditer(text, *match.span()):
        if _is_card(submatch[0]):
            yield Span("adjoining_card", *submatch.span())


def parse_phone(text: str, start: int, end: int, floor: int) -> Iterator[Span]:
    """Parse an international phone number, falling back to the shortest valid prefix if other numbers follow it."""
    if match := _PHONE.match(text, start):
        is_valid = 10 <= len(_extract_digits(match[0])) <= 15
        yield Span("phone" if is_valid else INVALID, *match.span())
        if not is_valid and (submatch := _SHORTEST_PHONE.match(text, *match.span())):
            yield Span("adjoining_phone", *submatch.span())


def parse_url_login(text: str, start: int, end: int, floor: int) -> Iterator[Span]:
    if match := _USER_INFO.match(text, end):
        yield Span("url_login", *match.span())


def parse_iban(text: str, start: int, end: int, floor: int) -> Iterator[Span]:
    """Parse the longest prefix of groups that passes the mod-97 checksum, since uppercase words may follow the IBAN."""
    match = _IBAN.match(text, end)
    candidate = match[1] if match else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
            == 1
        ):
            yield Span("iban", match.start(1), match.start(1) + len(candidate))
            return
        candidate = candidate.rpartition(" ")[0]


def parse_street_address(text: str, start: int, end: int, floor: int) -> Iterator[Span]:
    match = _STREET_NUMBER_AND_NAME.search(
        text, max(floor, start - _MAX_STREET_LENGTH), start
    )
    if match and not text[end : end + 1].isalnum():
        yield Span("street_address", match.start(), end)


def _make_keyword_parser(kind: str, pattern: re.Pattern) -> Parser:
    """Build a parser for the value that follows a whole-word keyword such as ``passport``."""

    def parse(text: str, start: int, end: int, floor: int) -> Iterator[Span]:
        if not text[start - 1 : start].isalnum() and (
            match := pattern.match(text, end)
        ):
            yield Span(kind, *match.span(1))

    return parse


parse_keyword_phone = _make_keyword_parser("local_phone", _KEYWORD_PHONE)
parse_ssn = _make_keyword_parser("ssn", _SSN)
parse_account = _make_keyword_parser("account", _ACCOUNT)


def _expand_left(
    text: str, pos: int, floor: int, allowed_chars: frozenset[str] | str
) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _extract_digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character in digits]


def _is_card(candidate: str) -> bool:
    """Return whether the candidate has 14 to 19 digits and passes the Luhn check."""
    values = _extract_digits(candidate)[::-1]
    return (
        14 <= len(values) <= 19
        and (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10
        == 0
    )


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True
