"""Generates the default training set: synthetic PII and hard negatives embedded in random text.

Real PII cannot be distributed, and annotated data may not be available. All values are randomly
generated; any match with a real number or key is coincidental.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from itertools import pairwise
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plotscout.llm.pii.candidates import Span, extract_digits, passes_luhn
from plotscout.llm.pii.features import (
    CUES,
    NON_PII_CUES,
    KEY_PREFIXES,
    PASSWORD_CUES,
    iban_remainder,
)

# Placeholders: # is a digit, N a digit 2-9, H a hex digit, U an uppercase letter or digit, X any
# letter or digit, O an octet (0-255), W a word and Y a year; {n} repeats a character placeholder.
FORMATS = {
    "email": "W@W.com|W.W##@W.W.org|W [at] W [dot] com|W(at)W(dot)de|W at W dot org|W @ W.net",
    "ip": "O.O.O.O|O[.]O[.]O[.]O|2001:db8::H{4}:H{3}|2H{3}:H{4}:H{4}:H{2}:H{4}:H{4}:H{3}:H{4}",
    "card": "4#{15}|5#{15}|4### #### #### ####|5###-####-####-####|37## #{6} #{5}|6011#{12}",
    "phone": "+1 (N##) N##-####|(N##) N##-####|N##-N##-####|N##.N##.####|+N# ### ### ###"
    "|+N# # ## ## ## ##|+N#{10}|0N ## ## ## ##|0N# #{7}|0N##/#{6}|0N# #### ####|+N# ## #### ####",
    "ssn": "N##-##-####",
    "iban": "DE00#{18}|ES00 #### #### #### #### ####|FR00 #### #### #### #### #### ###|AT00#{16}",
    "secret": "H{16}|H{24}|H{32}|H{40}|X{12}|X{28}|W####!",
}
_HARD_NEGATIVE_FORMATS = {
    "dates": "Y-0N-1#|1#.0N.Y|0N/2#/Y|Y-Y|Y Y Y Y|Y-0N-1# 1#:3#:4#|1#:2#:3#",
    "amounts": "N.###.###|N ### ### ###|N###.####|#.#{9}",
    "serial numbers": "978-#-###-#####-#|978#{10}|1#{9}|1#{12}|#{7}|#{8}|N#{8}|9#{15}",
    "dotted numbers": "#.#.#.#.#.#|###.9##.#.##",
    "tables": "## ## ### # ## ### ## ##|#### #### #### #### #### #### ####|N## N## N## N## N## N##",
    "identifiers": "#####-####|H{8}-H{4}-H{4}-H{4}-H{12}|H{32}|H{40}|W_W_W_Y_W_W|W-W-W-W-##-W",
    "code": "W at W.W|W@#.#.#|W @ ##.##|AB##U{12}|ace::add|key: W|token: WW",
    "references": "version #.#.#.#|section #.#.##.#|order N##-N##-####",
}
_ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "H": "0123456789abcdef",
    "U": string.ascii_uppercase + string.digits,
    "X": string.ascii_letters + string.digits,
}
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def generate_synthetic_examples(
    spark: SparkSession,
    n_examples: int,
    seed: int = 0,
    formats: Mapping[str, str] = FORMATS,
) -> DataFrame:
    """Generate short texts with labelled PII `spans`, using the per-kind templates in `formats`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rngs = (Random(f"{seed} {row_id}") for row_id in batch["id"].to_pylist())
            texts, spans = zip(*(example(rng, formats) for rng in rngs))
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, SPANS_ARROW_TYPE)}
            )

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return spark.range(n_examples).mapInArrow(generate_batches, schema)


def example(
    rng: Random, formats: Mapping[str, str] = FORMATS, free_form: float = 0.2
) -> tuple[str, list[Span]]:
    """Generate one text and its PII spans.

    `free_form` is the fraction of spans with no fixed format. These always follow a cue word.
    """
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += "".join(f"{_word(rng)} " for _ in range(rng.choice([0, 0, 1, 3, 5])))
        if rng.random() < 0.5:
            cue = f"{rng.choice(NON_PII_CUES.split())} " if rng.random() < 0.3 else ""
            text += cue + _fill_template(rng, "|".join(_HARD_NEGATIVE_FORMATS.values()))
        else:
            is_free_form = rng.random() < free_form
            kind, prefix, value = (
                _generate_cued_value(rng)
                if is_free_form
                else _generate_formatted_value(rng, formats)
            )
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + '"' * prefix.endswith('"')
        text += rng.choice([" ", " ", " ", ", ", ". ", "\n"])
    return text + rng.choice(["", _word(rng)]), spans


def _generate_cued_value(rng: Random) -> tuple[str, str, str]:
    """Return (kind, prefix, value) for a value identifiable as PII only by the preceding cue."""
    kind = rng.choice(["phone", "phone", "secret", "email"])
    if kind == "secret":
        prefix = rng.choice(PASSWORD_CUES.split()) + rng.choice(["=", ": ", ' = "'])
        return kind, prefix, _fill_template(rng, "WWW|WWWW|W-W-W|W_W#")
    prefix = rng.choice(CUES[kind].split()) + rng.choice([" ", ": ", ". "])
    if kind == "email":
        return kind, prefix, _fill_template(rng, "W at W.com|W.W at W.org")
    n_digits = rng.randint(8, 11)
    boundaries = [
        0,
        *sorted(rng.sample(range(2, n_digits - 1), rng.randint(0, 3))),
        n_digits,
    ]
    groups = (f"#{{{stop - start}}}" for start, stop in pairwise(boundaries))
    return kind, prefix, _fill_template(rng, rng.choice("  -.").join(groups))


def _generate_formatted_value(
    rng: Random, formats: Mapping[str, str]
) -> tuple[str, str, str]:
    """Return (kind, prefix, value) for a PII kind chosen at random from `formats`."""
    kind = rng.choice([*formats])
    value, cue = _fill_template(rng, formats[kind]), rng.choice(CUES[kind].split())
    if kind == "secret":
        if rng.random() < 0.7:
            return kind, cue + rng.choice(["=", ": ", ' = "', '="']), value
        value = rng.choice(KEY_PREFIXES) + _fill_template(rng, "U{16}|X{24}|X{36}")
    elif kind == "card":
        card_numbers = (value[:-1] + digit for digit in string.digits)
        value = next(
            number for number in card_numbers if passes_luhn(extract_digits(number))
        )
    elif kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return kind, rng.choice(["", "", f"{cue} ", f"{cue.title()}: "]), value


def _word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(rng: Random, formats: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[1] in _ALPHABETS:
            return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2] or 1)))
        int_ranges = {"O": (0, 255), "Y": (1900, 2030)}
        return (
            str(rng.randint(*int_ranges[match[1]]))
            if match[1] in int_ranges
            else _word(rng)
        )

    return re.sub(
        r"([#NHUXOWY])(?:\{(\d+)\})?",
        expand_placeholder,
        rng.choice(formats.split("|")),
    )
