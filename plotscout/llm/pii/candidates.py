"""Generates candidate PII spans. Every pattern runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
_SECRET_NAME = "(?:pass(?:wor)?d|pwd|secret|token|key)"


class Span(NamedTuple):
    """A PII kind and its half-open range [`start`, `end`) of code point offsets."""

    kind: str
    start: int
    end: int


_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER_RUN = re.compile(r"[+(]?[0-9]++(?:[ ().+/-]{1,3}[0-9]++)*+")
_NUMBER_GROUP = re.compile(r"[+(]?([0-9]+)")
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_MAX_DIGIT_GROUPS = 6

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_DIGIT = "[0-9]"
_ANY_LETTER = r"[\w\x{80}-\x{10FFFF}-]"
_ASSIGNMENT = rf"""{_SECRET_NAME}["']? ?[:=]"""


class CandidatePattern(NamedTuple):
    """A regex that captures a candidate in group 1, and a prefilter (`clue`) found in every match.

    Prefilters use RE2 syntax. Arrow evaluates them much faster than Python runs the full patterns.
    """

    kind: str
    pattern: str
    clue: str


CANDIDATE_PATTERNS = [
    CandidatePattern(
        "email",
        rf"(?i)(?<![\w.%+-])([\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,6}})",
        f"(?i:{_AT}{_ANY_LETTER}+{_DOT}{_ANY_LETTER})",
    ),
    CandidatePattern(
        "ip",
        r"(?<![0-9])(?=([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))",
        _DIGIT,
    ),
    CandidatePattern(
        "ip",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})\b",
        ":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]",
    ),
    CandidatePattern(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _DIGIT,
    ),
    CandidatePattern(
        "secret",
        rf"""(?i){_ASSIGNMENT} ?["']?([^\s"',;]{{6,}})""",
        f"(?i:{_ASSIGNMENT})",
    ),
    CandidatePattern(
        "secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])([A-Za-z0-9_-]{20,})", _DIGIT
    ),
]
_COMPILED_PATTERNS = [
    (kind, re.compile(pattern)) for kind, pattern, _ in CANDIDATE_PATTERNS
]
# High-confidence and numeric spans need a digit or an @. Texts that fail this filter have no spans.
PREFILTER_PATTERN = "|".join(
    sorted({_DIGIT, "@", *(pattern.clue for pattern in CANDIDATE_PATTERNS)})
)


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def are_valid_octets(octets: list[str]) -> bool:
    """Return whether every digit string represents a number no greater than 255."""
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in octets
    )


def find_high_confidence_spans(text: str) -> list[Span]:
    """Find well-formed emails, IPv4 addresses, card numbers and international phone numbers.

    For each kind, take the leftmost non-overlapping matches and drop those that fail validation.
    Spans are ordered by kind, then by start offset.
    """
    spans, min_start = [], 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            spans.append(Span("email", start, min_start := domain.end()))
    for match in _DOTTED_QUAD.finditer(text):
        if are_valid_octets(match[0].split(".")):
            spans.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        if len(digits := extract_digits(match[0])) in _DIGIT_COUNTS[
            "card"
        ] and passes_luhn(digits):
            spans.append(Span("card", *match.span()))
    for match in _INTERNATIONAL.finditer(text):
        if 9 <= len(extract_digits(match[0])) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


def generate_candidates(text: str) -> list[Span]:
    """Return all candidate PII spans, deduplicated and sorted. Candidates may overlap."""
    pattern_spans = (
        Span(kind, *match.span(1))
        for kind, pattern in _COMPILED_PATTERNS
        for match in pattern.finditer(text)
    )
    return sorted({*pattern_spans, *_generate_numeric_candidates(text)})


def _generate_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield each window of adjacent digit groups once per kind that allows its digit count."""
    for run in _NUMBER_RUN.finditer(text):
        groups = list(_NUMBER_GROUP.finditer(text, *run.span()))
        for index, first_group in enumerate(groups):
            n_digits = 0
            for last_group in groups[index : index + _MAX_DIGIT_GROUPS]:
                n_digits += len(last_group[1])
                for kind, valid_counts in _DIGIT_COUNTS.items():
                    if n_digits in valid_counts:
                        yield Span(kind, first_group.start(), last_group.end())
