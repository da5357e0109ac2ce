"""Regex detection of fixed-format PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# _EMAIL and _IP also consume the leading run of characters alone; a match counts only if the capture
# group matched. Retrying from later in a failed run would fail too, so this keeps the scan linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, ordered by kind and start, dropping invalid ones."""
    matches = (
        _find_emails(text),
        _find_ip_addresses(text),
        _find_card_numbers(text),
        _find_phone_numbers(text),
    )
    return [
        Span(kind, *match.span())
        for kind, kind_matches in zip(PATTERN_KINDS, matches, strict=True)
        for match in kind_matches
    ]


def _find_emails(text: str) -> Iterator[re.Match]:
    if "@" in text:
        yield from (match for match in _EMAIL.finditer(text) if match[1])


def _find_ip_addresses(text: str) -> Iterator[re.Match]:
    for match in _IP.finditer(text):
        if match[1] and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
        ):
            yield match


def _find_card_numbers(text: str) -> Iterator[re.Match]:
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _NOT_DIGITS.sub("", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield match


def _find_phone_numbers(text: str) -> Iterator[re.Match]:
    return (
        match
        for match in _PHONE.finditer(text)
        if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
