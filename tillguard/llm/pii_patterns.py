"""Detect PII in standard formats using regexes and checksums."""

import re
from collections.abc import Iterable

from tillguard.llm.span_tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also consume failed candidates, leaving the capture group unset. No
# match can start later in the same run of characters, so skipping it keeps the search linear.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}


def find_pattern_spans(text: str, *, check_cards: bool = True) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each kind as code point spans."""
    return sort_spans(
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if any(char in text for char in _PREFILTER_CHARS[kind])
        for match in pattern.finditer(text)
        if match[1] and _is_valid(kind, match[0], check_cards)
    )


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid(kind: str, match: str, check_cards: bool) -> bool:
    digits = extract_digits(match)
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in match.split("."))
        return all(
            len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets
        )
    if kind == "card":
        return 12 <= len(digits) <= 19 and (not check_cards or _passes_luhn(digits))
    return kind == "email" or 9 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
