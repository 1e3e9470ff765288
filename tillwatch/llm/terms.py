"""Sparse TF-IDF vectorisation of texts over hashed words and word stems."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import changes, mix_hash64, sizes_to_parent_indices
from tillwatch.llm.words import ALPHANUMERIC, TokenizedTexts

# Word prefixes of these byte lengths also count as terms, so that inflected forms match.
STEM_BYTES = (4, 5, 6, 7)

_FILTER_SLOTS = 2**20


def normalise_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, dropping ASCII punctuation."""
    return TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC)


def iter_term_occurrences(
    words: TokenizedTexts, different: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all occurrences, for words and then each stem length.

    With ``different``, words are deduplicated per text, so a stem counts once per distinct form.
    """
    row_indices = sizes_to_parent_indices(words.counts)
    hashes = words.hashes()
    lengths = words.lengths
    prefixes = words.load(words.starts, 8)
    if different:
        _, unique_indices = np.unique(
            hashes + mix_hash64(row_indices.view(np.uint64)), return_index=True
        )
        row_indices = row_indices[unique_indices]
        hashes = hashes[unique_indices]
        lengths = lengths[unique_indices]
        prefixes = prefixes[unique_indices]
    yield row_indices, hashes.view(np.int64)
    for stem_length in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= stem_length)
        row_indices = row_indices[eligible]
        lengths = lengths[eligible]
        prefixes = prefixes[eligible]
        yield row_indices, mix_hash64(
            prefixes & np.uint64(256**stem_length - 1)
        ).view(np.int64)


def count_term_frequencies(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term) pairs and their counts; indices must fit in int32."""
    pairs = np.sort(rows << 32 | terms)
    run_starts = np.flatnonzero(changes(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & (2**32 - 1),
        np.diff(run_starts, append=len(pairs)),
    )


class Vocabulary:
    """Selected terms indexed in hash order, followed by the synthetic ``any_word`` term.

    ``any_word`` counts all words in a text, so vectors reflect the density of the other terms.
    """

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.any_word = len(terms)
        self._possible = np.zeros(_FILTER_SLOTS, bool)
        self._possible[self.terms & (_FILTER_SLOTS - 1)] = True

    def __len__(self) -> int:
        return len(self.terms) + 1

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (row, term, count) arrays, omitting texts with no vocabulary term."""
        words = normalise_words(texts)
        rows = []
        terms = []
        for row_indices, hashes in iter_term_occurrences(words):
            candidates = np.flatnonzero(self._possible[hashes & (_FILTER_SLOTS - 1)])
            term_ids = np.minimum(
                np.searchsorted(self.terms, hashes[candidates]), self.any_word - 1
            )
            in_vocabulary = self.terms[term_ids] == hashes[candidates]
            rows += [row_indices[candidates[in_vocabulary]]] * 2
            terms += [
                term_ids[in_vocabulary],
                np.full(in_vocabulary.sum(), self.any_word),
            ]
        rows, terms, counts = count_term_frequencies(
            np.concatenate(rows), np.concatenate(terms)
        )
        return rows, terms, np.where(terms == self.any_word, words.counts[rows], counts)


def normalised_tfidf(
    rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return TF-IDF weights with log-scaled term frequencies, L2-normalised per row."""
    weights = (1 + np.log(counts, dtype=float)) * idf[terms]
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]
