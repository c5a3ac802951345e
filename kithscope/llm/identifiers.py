"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers.

Each identifier type uses the leftmost non-overlapping matches of its pattern. A match that fails validation is
dropped without trying a shorter one. Every search runs in linear time, even on long runs of a single character.
"""

import re
import string
from collections.abc import Callable, Iterator

Span = tuple[int, int]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from the @. Matching the local part first would rescan it at each character."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _DIGIT.findall(found)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT.findall(found)) <= 15


def _make_validated_finder(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[Span]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


FINDERS = {
    "email": _find_emails,
    "ip": _make_validated_finder(_IP, _is_ip),
    "card": _make_validated_finder(_CARD, _is_card),
    "phone": _make_validated_finder(_PHONE, _is_phone),
}


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) tuples with code point offsets, sorted by kind in `FINDERS` order, then by start."""
    return [
        (kind, start, end)
        for kind, finder in FINDERS.items()
        for start, end in finder(text)
    ]


def canonicalise(kind: str, found: str) -> str:
    """Normalise an identifier so that differently formatted variants map to the same key."""
    return f"{kind}:{''.join(_DIGIT.findall(found)) if kind in ('card', 'phone') else found.lower()}"
