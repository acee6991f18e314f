"""Rule-based PII detection, with one regex and one validation check per kind.

Matches are leftmost and non-overlapping within a kind. If a match fails validation, its substrings are not retried.
Every search runs in linear time, even on a text that is a single run of letters or digits.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

RULE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PUNCTUATION = str.maketrans("", "", " +-().")


def ruled_spans(text: str) -> list[Span]:
    """Return ``(kind, start, stop)`` for every valid rule match, with offsets in code points."""
    rules = [
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ]
    spans = (
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return [*_find_emails(text), *spans]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning back from each domain, no further than the previous address or ``@``."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else start


def _is_ip_address(match: str) -> bool:
    return all(
        len(part) <= 3 and int(part or 0) <= 255
        for part in (part.lstrip("0") for part in match.split("."))
    )


def _is_card(match: str) -> bool:
    digits = match.translate(_PUNCTUATION)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(match.translate(_PUNCTUATION)) <= 15
