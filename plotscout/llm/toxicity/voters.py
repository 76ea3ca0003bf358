"""Labeling functions for weak supervision. Each either flags a text as toxic or abstains."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plotscout.llm.arrays import flatten_bytes, parent_indices
from plotscout.llm.text import WORD_NO_PUNCT_BYTE_TABLE, hash_ranges, split

# Common abusive words by category, in English, Spanish, French and German.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin dimwit loser losers jerk clown buffoon",
    "contempt": "stupid dumb pathetic worthless disgusting brainless repulsive despicable",
    "dehumanising": "scum trash vermin filth subhuman lowlife degenerate degenerates",
    "profanity": "fuck fucking fucker shit bullshit asshole bitch bastard dickhead",
    "spanish": "idiota imbécil estúpido estúpida gilipollas pendejo cabrón escoria mierda",
    "french": "connard connasse salaud salope abruti crétin ordure enculé merde",
    "german": "arschloch vollidiot dummkopf trottel abschaum wichser schlampe scheiße",
}
# Case-insensitive RE2 patterns for abusive phrases.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|dumb)",
    "threat": r"\b(?:i|we)(?:'ll| will| am going to| are going to) (?:kill|hurt|beat|end) you\b",
    "death_wish": r"\b(?:kill yourself|go die|drop dead|hope you die)\b",
    "dismissal": r"\b(?:shut up|go to hell|nobody likes you|get lost)\b",
    "masked": r"\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|1d[i1][o0]t|m0r[o0]n|stup[1!]d)",
}
# Term prefix lengths in bytes (0 means the whole word). Prefixes act as stems to match inflections.
TERM_LENGTHS = (0, 4, 5, 6, 7, 8)
# Each lexicon votes once per threshold: (min distinct matching words, min fraction of all words).
VOTE_THRESHOLDS = {"once": (1, 0.0), "often": (2, 0.004), "densely": (1, 0.012)}


class Terms(NamedTuple):
    """Terms in a batch of texts, hashed once per distinct word."""

    hashes: np.ndarray  # one row per TERM_LENGTHS entry, one column per distinct word
    texts: (
        np.ndarray
    )  # with `words` and `counts`: a text-by-word count matrix in COO format
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        words = split(pc.utf8_lower(texts), WORD_NO_PUNCT_BYTE_TABLE)
        dict_array = words.strings().dictionary_encode()
        data, offsets = flatten_bytes(dict_array.dictionary)
        starts, sizes = offsets[:-1], np.diff(offsets)
        hashes = [
            hash_ranges(data, starts, np.minimum(sizes, length) if length else sizes)
            + length
            for length in TERM_LENGTHS
        ]
        pairs, counts = np.unique_counts(
            parent_indices(words.counts) << 32 | dict_array.indices.to_numpy()
        )
        return cls(
            np.array(hashes).view(np.int64), pairs >> 32, pairs & 0xFFFFFFFF, counts
        )


class LabelingFunctions(NamedTuple):
    """Labeling functions for up to 63 lexicons at each of `VOTE_THRESHOLDS`, plus `PATTERNS`."""

    lexicons: tuple[str, ...]
    terms: np.ndarray  # term hashes, sorted ascending
    lexicons_of: np.ndarray  # bitmask of the lexicons containing each term

    @classmethod
    def including(cls, learned: Mapping[str, np.ndarray]) -> LabelingFunctions:
        """Combine the built-in labeling functions with learned lexicons of term hashes."""
        built_in = {
            name: Terms.of(pa.array([text])).hashes[0]
            for name, text in LEXICONS.items()
        }
        lexicons = built_in | dict(learned)
        terms, term_idx = np.unique_inverse(np.concatenate(list(lexicons.values())))
        lexicon_masks = np.zeros(len(terms), np.int64)
        np.bitwise_or.at(
            lexicon_masks, term_idx, 1 << parent_indices([*map(len, lexicons.values())])
        )
        return cls(tuple(lexicons), terms, lexicon_masks)

    @property
    def names(self) -> list[str]:
        return [
            *(
                f"{name}_{threshold}"
                for threshold in VOTE_THRESHOLDS
                for name in self.lexicons
            ),
            *PATTERNS,
        ]

    def vote(self, texts: pa.Array, terms: Terms) -> np.ndarray:
        """Return a binary vote matrix with one row per text and columns in `names` order."""
        return np.hstack(
            [*self._by_lexicon(len(texts), terms), _compute_pattern_votes(texts)]
        ).astype(np.int8)

    def _by_lexicon(self, num_texts: int, terms: Terms) -> list[np.ndarray]:
        term_idx = np.searchsorted(self.terms, terms.hashes) % len(self.terms)
        term_masks = np.where(
            self.terms[term_idx] == terms.hashes, self.lexicons_of[term_idx], 0
        )
        word_masks = np.bitwise_or.reduce(term_masks)[terms.words]
        match_idx = np.flatnonzero(word_masks)
        in_lexicon = word_masks[match_idx, None] >> np.arange(len(self.lexicons)) & 1
        distinct_hits, total_hits = np.zeros(
            (2, num_texts, len(self.lexicons)), np.int64
        )
        np.add.at(distinct_hits, terms.texts[match_idx], in_lexicon)
        np.add.at(
            total_hits,
            terms.texts[match_idx],
            in_lexicon * terms.counts[match_idx, None],
        )
        lengths = np.bincount(terms.texts, terms.counts, num_texts)[:, None]
        return [
            (distinct_hits >= n) & (total_hits >= min_rate * lengths)
            for n, min_rate in VOTE_THRESHOLDS.values()
        ]


def _compute_pattern_votes(texts: pa.Array) -> np.ndarray:
    votes = np.zeros((len(texts), len(PATTERNS)), bool)
    candidate_idx = np.flatnonzero(_match_pattern(texts, "|".join(PATTERNS.values())))
    for column, pattern in enumerate(PATTERNS.values()):
        votes[candidate_idx, column] = _match_pattern(
            texts.take(candidate_idx), pattern
        )
    return votes


def _match_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    is_match = pc.match_substring_regex(texts, pattern, ignore_case=True)
    return is_match.fill_null(False).to_numpy(zero_copy_only=False)
