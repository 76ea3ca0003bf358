"""Extracts format and context features for batches of candidate PII spans."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plotscout.llm.arrays import sizes_to_offsets, parent_indices
from plotscout.llm.pii.candidates import KINDS, Span, are_valid_octets

# Cue words that typically precede each kind of PII, or similar-looking non-PII values.
CUES = {
    "email": "email mail contact write correo courriel",
    "ip": "ip host server client address login",
    "card": "card visa mastercard amex credit tarjeta carte karte",
    "phone": "phone tel call mobile cell fax teléfono téléphone telefon",
    "ssn": "ssn social security",
    "iban": "iban account bank transfer cuenta compte konto",
    "secret": "password passwd pwd secret token key bearer",
}
NON_PII_CUES = (
    "version release build section order invoice isbn sku serial total commit checksum"
)
PASSWORD_CUES = "password passwd pwd"

_CONTEXT, _ADJACENT = 32, 4
# Lowercase Latin letters, which cover all cue words.
_LETTERS = "a-zß-öø-ɏ"
_DATE = r"(?:19|20)\d\d[./-][01]\d[./-][0-3]\d|\b\d\d[./-]\d\d[./-](?:19|20)\d\d\b"
_YEARS = r"^(?:(?:1[5-9]|20)\d\d\D{0,3})+$"
# The published prefixes of common access keys.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk_live_", "xoxb-")


def extract_features(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    """Return one feature row per (text, span) pair. `candidates` must not be empty."""
    kinds = np.array([span.kind for _, span in candidates])
    values = [text[start:end] for text, (_, start, end) in candidates]
    left_contexts = [
        text[max(start - _CONTEXT, 0) : start] for text, (_, start, _) in candidates
    ]
    right_contexts = [text[end : end + _ADJACENT] for text, (_, _, end) in candidates]
    columns = [
        *(kinds == kind for kind in KINDS),
        *_format_features(kinds, values),
        *_boundary_features(
            [context[: -_ADJACENT - 1 : -1] for context in left_contexts]
        ),
        *_boundary_features(right_contexts),
        *_cue_features(kinds, pc.utf8_lower(pa.array(left_contexts))),
    ]
    return np.array(columns, float).T


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _test_code_points(
    code_points: np.ndarray, predicate: Callable[[str], bool]
) -> np.ndarray:
    """Apply a character predicate to code points, evaluating it once per distinct value."""
    lookup = np.bincount(code_points.ravel()) > 0
    lookup[lookup] = [
        predicate(chr(code_point)) for code_point in np.flatnonzero(lookup)
    ]
    return lookup[code_points]


def _matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _format_features(kinds: np.ndarray, values: list[str]) -> list[np.ndarray]:
    texts = pa.array(values)
    code_points = _code_points("".join(values))
    lengths = pc.utf8_length(texts).to_numpy()
    row_ids = parent_indices(lengths)
    row_starts = sizes_to_offsets(lengths)[:-1]

    def sum_per_row(mask: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(row_ids[mask], weights, len(values))

    is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
    is_group_start = is_digit & ~np.roll(is_digit, 1)
    is_group_start[row_starts] = is_digit[row_starts]
    digits = code_points[is_digit] - ord("0")
    n_digits = sum_per_row(is_digit)
    n_groups = sum_per_row(is_group_start)
    digit_offsets = sizes_to_offsets(n_digits)
    group_starts = sizes_to_offsets(n_groups)[:-1]
    group_sizes = np.bincount(
        is_group_start.cumsum()[is_digit], minlength=1
    )  # Group ids are 1-based

    def get_group_size(group: np.ndarray | int) -> np.ndarray:
        return group_sizes[
            np.where((group >= 0) & (group < n_groups), group_starts + group + 1, 0)
        ]

    min_sizes = get_group_size(0)
    max_sizes = get_group_size(0)
    np.minimum.at(min_sizes, row_ids[is_group_start], group_sizes[1:])
    np.maximum.at(max_sizes, row_ids[is_group_start], group_sizes[1:])
    trailing_sizes = np.column_stack(
        [get_group_size(n_groups - offset) for offset in (3, 2, 1)]
    )
    is_doubled = (
        digit_offsets[1:][row_ids[is_digit]] - np.arange(len(digits))
    ) % 2 == 0
    luhn_sums = sum_per_row(
        is_digit, np.where(is_doubled, 2 * digits - 9 * (digits > 4), digits)
    )
    numeric_checks = {
        "card": luhn_sums % 10 == 0,
        "phone": (trailing_sizes == [3, 3, 4]).all(axis=1),
        "ssn": (trailing_sizes == [3, 2, 4]).all(axis=1) & (n_groups == 3),
    }
    well_formed = np.select(
        [kinds == kind for kind in numeric_checks], [*numeric_checks.values()], False
    )
    for row in np.flatnonzero(~np.isin(kinds, [*numeric_checks])):
        well_formed[row] = is_well_formed(kinds[row], values[row])
    return [
        lengths,
        n_digits,
        np.bincount(pc.unique(pa.array(row_ids << 21 | code_points)).to_numpy() >> 21),
        *(
            sum_per_row(_test_code_points(code_points, predicate)) / lengths
            for predicate in (str.isupper, str.islower)
        ),
        *(sum_per_row(code_points == ord(char)) for char in " .-/:@[+"),
        sum_per_row(code_points == ord("(")) - sum_per_row(code_points == ord(")")),
        np.select([code_points[row_starts] == ord(char) for char in "(+"], [0, 1], -1),
        np.where(n_digits > 0, np.append(digits, 0)[digit_offsets[:-1]], -1),
        n_groups,
        *(
            get_group_size(0),
            get_group_size(n_groups // 2),
            trailing_sizes[:, -1],
            min_sizes,
            max_sizes,
        ),
        well_formed,
        *(_matches_regex(texts, pattern) for pattern in (_DATE, _YEARS)),
    ]


def _boundary_features(contexts: list[str]) -> list[np.ndarray]:
    """Flag spans that adjoin a token, are joined to one by punctuation, or are next to a number.

    Each context must read outward from the span, so left contexts are passed reversed.
    """
    padded = "".join(context.ljust(_ADJACENT) for context in contexts)
    code_points = _code_points(padded).reshape(-1, _ADJACENT)
    is_alnum = _test_code_points(code_points, str.isalnum)
    is_delimiter = _test_code_points(
        code_points[:, 0], lambda char: char.isspace() or char in "=\"'"
    )
    nearest_indices = _test_code_points(
        code_points, lambda char: char not in " ()"
    ).argmax(axis=1)
    nearest_code_points = code_points[np.arange(len(code_points)), nearest_indices]
    return [
        is_alnum[:, 0],
        ~is_delimiter & is_alnum[:, 1],
        _test_code_points(nearest_code_points, str.isdigit),
    ]


def _cue_features(kinds: np.ndarray, left_contexts: pa.Array) -> list[np.ndarray]:
    """Flag a preceding assignment operator and each type of cue in the previous three words."""

    def contains_cue(cues: str, texts: pa.Array = left_contexts) -> np.ndarray:
        sep = f"[^{_LETTERS}]"
        word = f"[{_LETTERS}]+"
        cue = cues.replace(" ", "|")
        return _matches_regex(
            texts, f"(?:^|{sep})(?:{cue})(?:{sep}+{word}){{0,2}}{sep}*$"
        )

    has_kind_cue = np.zeros(len(kinds), bool)
    for kind in np.unique(kinds):
        has_kind_cue[kinds == kind] = contains_cue(
            CUES[kind], left_contexts.filter(kinds == kind)
        )
    return [
        _matches_regex(left_contexts, """[=:]["' ]*$"""),
        has_kind_cue,
        contains_cue(NON_PII_CUES),
        contains_cue(PASSWORD_CUES),
    ]


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def is_well_formed(kind: str, value: str) -> bool:
    """Validate the format of a single email, IP address, IBAN or secret.

    Unlike digit sequences, these kinds produce few candidates.
    """
    match kind:
        case "email":
            return bool(re.search(r"\W[A-Za-z]{2,6}\Z", value[-7:]))
        case "ip" if ":" not in value:
            return are_valid_octets(re.findall("[0-9]+", value))
        case "ip":
            try:
                return ipaddress.IPv6Address(value).version == 6
            except ValueError:
                return False
        case "iban":
            return iban_remainder(value) == 1
    return value.startswith(KEY_PREFIXES)
