"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

# The optional suffix in `_EMAIL` and the lookbehind in `_IP` do not affect the results. They prevent the search from
# restarting at every character of a long run of letters or digits.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_identifier_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, sorted by start, then email, ip, card, phone.

    Spans of the same kind never overlap; spans of different kinds may. Substrings of an invalid match are not retried.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in _RULES.items()
        if required_substring in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def normalise_identifier(kind: str, spelling: str) -> str:
    """Return an identifier's canonical form: digits only for card and phone numbers, lowercase otherwise."""
    return _extract_digits(spelling) if kind in ("card", "phone") else spelling.lower()


def _extract_digits(spelling: str) -> str:
    return "".join(filter(str.isdigit, spelling))


def _is_ip(spelling: str) -> bool:
    octets = [octet.lstrip("0") for octet in spelling.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(spelling: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(spelling))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each identifier kind to a required substring (used as a prefilter), a pattern and a match validator.
_RULES = {
    "email": ("@", _EMAIL, lambda spelling: "@" in spelling),
    "ip": (".", _IP, _is_ip),
    "card": ("", _CARD, _is_card),
    "phone": ("+", _PHONE, lambda spelling: 10 <= len(_extract_digits(spelling)) <= 15),
}
IDENTIFIER_KINDS = tuple(_RULES)
