"""Executor-side helpers that find PII and identifier-like spans in text."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import regex

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Context window sizes, in words, used to build a mention's patterns.
WORDS_BEFORE = (1, 2, 3)
WORDS_AFTER = (2, 3)

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]+)+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Matches digit groups, or a word containing a digit, an at sign or an underscore.
_IDENTIFIER = re.compile(
    r"(?<![\w@./+-])(?:[+(]?[0-9]++(?:[\x20().-]{1,2}[0-9]++){1,7}(?![\w@])"
    r"|(?=(?:[^\W0-9_]|[./+-])*+[0-9@_])[\w@][\w@./+-]*\w)"
)
_MIN_IDENTIFIER_LENGTH = 5
_CONTEXT_CHARACTERS = 100
_CONTEXT_WORD = regex.compile(r"[\p{L}\p{N}\p{M}]+")


class Mention(NamedTuple):
    """A text span with zero-based code point offsets; ``end`` is exclusive."""

    start: int
    end: int
    kind: str


def find_seed_mentions(text: str) -> Iterator[Mention]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers in linear time."""
    yield from _find_email_addresses(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _has_valid_octets),
        ("card", _CARD, _passes_luhn),
        ("phone", _PHONE, lambda number: 9 <= sum(map(str.isdigit, number)) <= 15),
    ):
        yield from (
            Mention(*m.span(), kind) for m in pattern.finditer(text) if is_valid(m[0])
        )


def find_all_mentions(text: str) -> Iterator[Mention]:
    """Yield the seed mentions, then any identifier-like spans that do not overlap a seed."""
    seed_mask = bytearray(len(text))
    for seed in find_seed_mentions(text):
        seed_mask[seed.start : seed.end] = b"\1" * (seed.end - seed.start)
        yield seed
    for match in _IDENTIFIER.finditer(text):
        if (
            len(match[0]) >= _MIN_IDENTIFIER_LENGTH
            and seed_mask.find(1, *match.span()) < 0
        ):
            yield Mention(*match.span(), DISCOVERED_KIND)


def extract_context_patterns(text: str, mention: Mention) -> list[str]:
    """Extract lexical patterns around a mention, such as ``call me at *`` and ``* for details``."""
    before = text[max(0, mention.start - _CONTEXT_CHARACTERS) : mention.start]
    after = text[mention.end : mention.end + _CONTEXT_CHARACTERS]
    before, after = _CONTEXT_WORD.findall(before.lower()), _CONTEXT_WORD.findall(
        after.lower()
    )
    return [
        *(
            " ".join([*before[-size:], "*"])
            for size in WORDS_BEFORE
            if size <= len(before)
        ),
        *(" ".join(["*", *after[:size]]) for size in WORDS_AFTER if size <= len(after)),
    ]


def _find_email_addresses(text: str) -> Iterator[Mention]:
    """Find email addresses by matching the domain, then scanning backward for the local part.

    Matching the local part first would take quadratic time on long words.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        has_local_part = start < domain.start()
        min_start = domain.end() if has_local_part else domain.start()
        if has_local_part:
            yield Mention(start, domain.end(), "email")


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
