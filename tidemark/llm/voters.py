"""Lexicon and regex labeling functions that produce noisy toxicity labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.ftrl import CsrMatrix
from tidemark.llm.texts import (
    ASCII_PUNCTUATION_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
)

# Prefixes of these lengths serve as stems, so lexicons also match unseen word forms.
STEM_LENGTHS = (4, 6)

# Common abusive words, by category or language.
LEXICONS = {
    "name_calling": "bastard creep fool freak idiot imbecile jerk loser moron scum scumbag",
    "contempt": "brainless despicable disgusting dumb pathetic repulsive stupid vile worthless",
    "profanity": "asshole bitch bullshit crap fuck fucking shit",
    "french": "abruti connard crétin enfoiré imbécile salaud salope",
    "german": "arschloch dummkopf miststück scheiße trottel vollidiot",
    "spanish": "cabrón estúpido gilipollas idiota imbécil mierda pendejo",
}

# RE2 patterns for phrasing and writing styles associated with abuse.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an? |nothing but |a waste of )",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|hate) (?:you|yourself)\b",
    "masked_word": r"\b[A-Za-z][*#@$]{2,4}[a-z]{1,4}\b",
    "shouting": r"(?:\b[A-Z]{3,}[ ,.!]+){5}",
    "punctuation_run": r"[!?]{3}",
}


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase sequences of letters, combining marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return TokenizedTexts.split(normalized, ASCII_PUNCTUATION_TABLE)


def extract_terms(words: TokenizedTexts) -> pa.ListArray:
    """Return each text's distinct words and stems. Stems end in an asterisk, e.g. ``idio*``."""
    encoded = words.strings().dictionary_encode()
    forms = pa.concat_arrays(_word_forms(encoded.dictionary)).dictionary_encode()
    term_matrix = _term_presence_matrix(
        words, encoded.indices.to_numpy(), forms.indices
    )
    offsets = pa.array(term_matrix.offsets, pa.int32())
    return pa.ListArray.from_arrays(offsets, forms.dictionary.take(term_matrix.indices))


def vectorize_texts(texts: pa.Array, vocabulary: pa.Array) -> CsrMatrix:
    """Build a binary document-term matrix over ``vocabulary`` (see :func:`extract_terms`)."""
    words = tokenize_words(texts)
    encoded = words.strings().dictionary_encode()
    term_indices = pc.index_in(
        pa.concat_arrays(_word_forms(encoded.dictionary)), vocabulary
    )
    return _term_presence_matrix(words, encoded.indices.to_numpy(), term_indices)


def vectorize_term_lists(terms: pa.ListArray, vocabulary: pa.Array) -> CsrMatrix:
    """Build a binary document-term matrix over ``vocabulary`` from lists of terms."""
    term_indices = pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy()
    row_indices = terms.value_parent_indices().to_numpy()
    return _binary_sparse_rows(
        row_indices[term_indices >= 0], term_indices[term_indices >= 0], len(terms)
    )


def _word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems of each length. A stem is null if the word is too short."""
    lengths = pc.utf8_length(words)

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        return pc.if_else(pc.greater_equal(lengths, length), stems, None)

    return [words, *map(extract_stems, STEM_LENGTHS)]


def _term_presence_matrix(
    words: TokenizedTexts, word_ids: np.ndarray, form_to_term: pa.Array
) -> CsrMatrix:
    term_lookup = (
        form_to_term.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    )
    matched_positions = np.flatnonzero((term_lookup >= 0).any(axis=0)[word_ids])
    term_indices = term_lookup[:, word_ids[matched_positions]]
    row_indices = np.broadcast_to(words.owners[matched_positions], term_indices.shape)
    return _binary_sparse_rows(
        row_indices[term_indices >= 0],
        term_indices[term_indices >= 0],
        len(words.counts),
    )


def _binary_sparse_rows(
    row_indices: np.ndarray, col_indices: np.ndarray, num_rows: int
) -> CsrMatrix:
    packed_coords = np.sort(row_indices << 32 | col_indices)
    packed_coords = packed_coords[np.diff(packed_coords, prepend=-1) != 0]
    offsets = lengths_to_offsets(np.bincount(packed_coords >> 32, minlength=num_rows))
    return CsrMatrix(
        offsets, packed_coords % (1 << 32), np.ones(len(packed_coords), np.float32)
    )


@dataclass(frozen=True)
class LabelingFunctionSet:
    """Named labeling functions. A lexicon fires on any of its terms, a pattern on a regex match."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if not 0 < len(self.names) < 64:
            raise ValueError("A panel has 1 to 63 voters")

    @property
    def names(self) -> list[str]:
        """The labeling function names in bit order, lexicons first."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> set[str]:
        """The words and stems of all lexicons."""
        return {term for lexicon in self.lexicons.values() for term in lexicon}

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask of the labeling functions that fire on each text."""
        masks_by_term = dict.fromkeys(self.terms, 0)
        for bit, lexicon in enumerate(self.lexicons.values()):
            for term in lexicon:
                masks_by_term[term] |= 1 << bit
        term_matrix = vectorize_texts(texts, pa.array(list(masks_by_term), pa.string()))
        masks = np.array(list(masks_by_term.values()), np.int64)[term_matrix.indices]
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            votes, np.repeat(np.arange(len(texts)), term_matrix.lengths), masks
        )
        for bit, pattern in enumerate(self.patterns.values(), start=len(self.lexicons)):
            votes |= (
                pc.match_substring_regex(texts, pattern).cast(pa.int64()).to_numpy()
                << bit
            )
        return pa.array(votes)

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack :meth:`vote` bitmasks into a binary matrix, one column per labeling function."""
        return votes[:, None] >> np.arange(len(self.names)) & 1


DEFAULT_LABELING_FUNCTIONS = LabelingFunctionSet(
    {name: words.split() for name, words in LEXICONS.items()}, PATTERNS
)
