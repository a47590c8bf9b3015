"""Regex detection of structured PII: email addresses, IP addresses, card and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

import regex

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class PiiPattern(NamedTuple):
    """A regex and validator for one kind of PII.

    Matches are leftmost and non-overlapping. A match that fails ``valid`` is dropped, not retried.
    """

    kind: str
    expression: regex.Pattern
    valid: Callable[[str], bool]


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip(text: str) -> bool:
    return all(float(octet) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    checksum = sum(digits[::-2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# A match that fails at the start of a character run also fails at every later position in it.
# (*SKIP) avoids those retries, keeping the scan linear.
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PATTERNS = (
    PiiPattern("email", regex.compile(_EMAIL_PATTERN), bool),
    PiiPattern("ip", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    PiiPattern("card", regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    PiiPattern("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)
PATTERN_KINDS = tuple(pattern.kind for pattern in PATTERNS)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for every valid match, ordered by kind and then by start offset."""
    return [
        (pattern.kind, *match.span())
        for pattern in PATTERNS
        for match in pattern.expression.finditer(text)
        if pattern.valid(match[0])
    ]
