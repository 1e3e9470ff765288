"""Toxicity scoring with k-nearest neighbours over labelled examples.

Abuse is typically a few words in otherwise ordinary text, so cosine similarity over all words would
match on topic instead. The TF-IDF features are therefore limited to terms associated with the toxic
label. Neighbours are found by exact search, their votes are weighted by distance, and a logistic
curve converts the vote to a probability. The index is bounded in size by the settings and is
broadcast, so the texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, posexplode, try_divide, when

from tillwatch.functions.arrow import to_list_array, to_vectors
from tillwatch.functions.columns import random_bits
from tillwatch.llm.batches import (
    changes,
    filter_texts,
    map_texts,
    mix_hash64,
    sizes_to_offsets,
    sizes_to_parent_indices,
)
from tillwatch.llm.block_max import BlockMaxIndex
from tillwatch.llm.corpus import KEY_TYPE, select_keyed_texts, store
from tillwatch.llm.terms import (
    Vocabulary,
    normalise_words,
    iter_term_occurrences,
    count_term_frequencies,
    normalised_tfidf,
)
from tillwatch.llm.words import RollingHash

THRESHOLD = 0.5

_SCORES_SCHEMA = f"""
    key {KEY_TYPE}, score double,
    evidence array<struct<doc_id: bigint, toxic: int, similarity: double>>
"""
_NUM_SIGNATURES = 4
_MIN_TOXIC_EXAMPLES = 3
# Replaces the IDF of the synthetic ``any_word`` term, which counts every word.
_ANY_WORD_WEIGHT = 2.0
# Added to distances so that an identical example doesn't get infinite weight.
_MIN_DISTANCE = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits, feature selection thresholds and k-NN parameters for the model.

    At most ``max_examples`` labelled documents are sampled for fitting. A term is eligible if at
    least ``min_precision`` of the examples containing it are toxic and its G statistic reaches
    ``min_significance``; the ``max_terms`` most significant are selected. ``neighbours`` is the
    number of nearest examples that vote, and ``evidence`` is the number reported.
    """

    max_examples: int = 40_000
    max_terms: int = 8192
    min_precision: float = 0.5
    min_significance: float = 22.0
    neighbours: int = 7
    evidence: int = 3
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model with a calibration ``curve`` and a base score for texts with no neighbours."""

    settings: ToxicitySettings
    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    curve: tuple[float, float] = (0.0, 0.0)
    base_score: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Fit the model on the ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

        Other labels are ignored, and conflicting labels resolve to 1. Duplicates and
        near-duplicates count as one example. Document frequencies are computed over all ``docs``.
        If there are no toxic examples, every score is 0.
        """
        texts = select_keyed_texts(docs)
        sampled = _sample_labelled_texts(texts, labels, settings)
        examples = _deduplicate_examples(sampled)
        example_texts = sampled.join(broadcast(examples), "key", "left_semi")
        example_table = examples.orderBy("key").toArrow()
        toxic = example_table["toxic"].to_numpy()
        ids = example_table["key"].combine_chunks().field("doc_id").to_numpy()

        vocabulary = _select_discriminative_terms(
            example_texts, _toxic_fraction(toxic), settings
        )
        idf = _inverse_document_frequencies(texts, vocabulary)
        entries = _term_counts(example_texts, vocabulary).select(
            "key.doc_id", "term", "count"
        )
        entries = (
            store(entries, "example-terms").toArrow().sort_by("term").sort_by("doc_id")
        )
        doc_ids, terms, counts = (column.to_numpy() for column in entries.columns)
        rows = np.searchsorted(ids, doc_ids)
        weights = normalised_tfidf(rows, terms, counts, idf)

        order = _order_by_similarity(
            rows, terms, weights, len(ids), vocabulary.any_word
        )
        rows = np.argsort(order)[rows]
        index = BlockMaxIndex(rows, terms, weights, len(vocabulary))
        model = cls(settings, vocabulary, idf, index, ids[order], toxic[order])
        return model._calibrated(rows, terms, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, its ``score`` from 0 to 1 and its nearest examples.

        A score depends only on the text. Texts with no vocabulary term, including null and empty
        ones, have no ``evidence`` and score the toxic fraction of the examples with no neighbours.
        """
        return map_texts(select_keyed_texts(docs), _score_batch, _SCORES_SCHEMA, self)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return filter_texts(
            docs, lambda texts, model: _score_texts(texts, model)[0] < threshold, self
        )

    def vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Return the toxic fraction of ``neighbours``, weighted by inverse cosine distance."""
        weights = 1 / (1 - similarities + _MIN_DISTANCE)
        return float(weights @ self.labels[neighbours] / weights.sum())

    def _calibrated(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> Self:
        """Return a copy of the model calibrated on leave-one-out votes."""
        votes = np.full(len(self.labels), np.nan)
        k = self.settings.neighbours
        for row_slice in _run_slices(rows):
            neighbours, similarities = self.index.nearest(
                terms[row_slice], weights[row_slice], k + 1
            )
            others = np.flatnonzero(neighbours != rows[row_slice.start])[:k]
            if len(others):
                votes[rows[row_slice.start]] = self.vote(
                    neighbours[others], similarities[others]
                )
        is_isolated = np.isnan(votes)
        base_score = (self.labels[is_isolated].sum() + _toxic_fraction(self.labels)) / (
            is_isolated.sum() + 1
        )
        curve = _fit_platt_scaling(votes[~is_isolated], self.labels[~is_isolated])
        return replace(self, curve=curve, base_score=float(base_score))


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids, returning ``key``, ``text`` and ``toxic``."""
    doc_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").try_cast("int")
    )
    doc_labels = (
        doc_labels.filter("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled = doc_labels.join(texts.select("key.doc_id"), "doc_id", "left_semi")
    sampled = sampled.orderBy(random_bits("examples", settings.seed, "doc_id"))
    sampled = store(sampled.limit(settings.max_examples), "drawn-labels")
    labelled = texts.join(broadcast(sampled), col("key.doc_id") == col("doc_id"))
    return store(labelled.drop("doc_id").distinct(), "drawn-texts")


def _deduplicate_examples(sampled: DataFrame) -> DataFrame:
    """Deduplicate examples by MinHash signature and by id, returning ``key`` and ``toxic``.

    Duplicates would make ordinary words look discriminative.
    """
    signatures = map_texts(
        sampled,
        _minhash_signatures,
        f"key {KEY_TYPE}, toxic int, signatures array<bigint>",
    )
    signatures = signatures.select(
        "key", "toxic", posexplode("signatures").alias("band", "signature")
    )
    first_per_bucket = signatures.groupBy("band", "signature", "toxic").agg(
        F.min("key").alias("key")
    )
    originals = (
        first_per_bucket.groupBy("key", "toxic")
        .count()
        .filter(col("count") == _NUM_SIGNATURES)
    )
    first_per_id = originals.groupBy("key.doc_id", "toxic").agg(
        F.min("key").alias("key")
    )
    return store(first_per_id.select("key", "toxic").coalesce(1), "examples")


def _minhash_signatures(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Compute signatures of two MinHash values each over word trigrams.

    Near-duplicates share at least one signature with high probability.
    """
    words = normalise_words(rows["text"])
    sizes, starts, stops = words.shingles(3)
    hashes = RollingHash(words.hashes()).between(starts, stops)
    signatures = np.zeros((rows.num_rows, _NUM_SIGNATURES), np.uint64)
    for permutation in range(2 * _NUM_SIGNATURES):
        hashes = mix_hash64(hashes)
        min_hashes = np.minimum.reduceat(
            hashes, sizes_to_offsets(sizes)[:-1][sizes > 0]
        )
        signatures[sizes > 0, permutation // 2] += min_hashes
    return rows.select(["key", "toxic"]).append_column(
        "signatures", to_vectors(signatures.view(np.int64))
    )


def _select_discriminative_terms(
    examples: DataFrame, prior: float, settings: ToxicitySettings
) -> Vocabulary:
    """Select the terms most associated with the toxic label, ranked by G statistic.

    Each form of a stem within a text adds evidence, but with diminishing weight compared with
    occurrences in separate texts.
    """
    schema = "term bigint, weight double, toxic_weight double, toxic_examples bigint"
    counts = map_texts(examples, _term_weights_by_label, schema)
    counts = counts.groupBy("term").sum(*counts.columns[1:]).toDF(*counts.columns)
    weight = col("weight")
    toxic_weight = col("toxic_weight")

    def deviance(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0,
            2 * observed * log(try_divide(observed, weight * expected_rate)),
        ).otherwise(0.0)

    significance = F.round(
        deviance(toxic_weight, prior) + deviance(weight - toxic_weight, 1 - prior), 6
    )
    eligible_terms = counts.filter(
        (col("toxic_examples") >= _MIN_TOXIC_EXAMPLES)
        & (toxic_weight >= max(settings.min_precision, prior) * weight)
        & (significance >= settings.min_significance)
    )
    top_terms = eligible_terms.orderBy(significance.desc(), "term").limit(
        settings.max_terms
    )
    return Vocabulary(store(top_terms, "terms").toArrow()["term"].to_numpy())


def _term_weights_by_label(rows: pa.RecordBatch) -> pa.RecordBatch:
    occurrences = iter_term_occurrences(normalise_words(rows["text"]), different=True)
    row_indices, terms = map(np.concatenate, zip(*occurrences))
    encoded = pa.array(terms).dictionary_encode()
    row_indices, term_ids, form_counts = count_term_frequencies(
        row_indices, encoded.indices.to_numpy()
    )
    weights = 1 + np.log2(form_counts)
    toxic = rows["toxic"].to_numpy()[row_indices]
    return pa.record_batch(
        {
            "term": encoded.dictionary,
            "weight": np.bincount(term_ids, weights).astype(float),
            "toxic_weight": np.bincount(term_ids, weights * toxic).astype(float),
            "toxic_examples": np.bincount(term_ids, toxic).astype(np.int64),
        }
    )


def _order_by_similarity(
    rows: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    n_examples: int,
    any_word: int,
) -> np.ndarray:
    """Order examples by top-weighted term, then term density, for tight block-max bounds."""
    top_terms = np.full(n_examples, any_word)
    any_word_weights = np.zeros(n_examples)
    is_any_word = terms == any_word
    by_weight = np.lexsort((-weights, is_any_word, rows))
    top_entries = by_weight[changes(rows[by_weight])]
    top_terms[rows[top_entries]], any_word_weights[rows[is_any_word]] = (
        terms[top_entries],
        weights[is_any_word],
    )
    return np.lexsort((any_word_weights, top_terms))


def _term_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_batch(rows: pa.RecordBatch, vocab: Vocabulary) -> pa.RecordBatch:
        row_indices, terms, counts = vocab.counts(rows["text"])
        return pa.record_batch(
            {"key": rows["key"].take(row_indices), "term": terms, "count": counts}
        )

    return map_texts(
        texts, count_batch, f"key {KEY_TYPE}, term bigint, count bigint", vocabulary
    )


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    doc_counts = store(
        _term_counts(texts, vocabulary).groupBy("term").count(), "frequencies"
    ).toArrow()
    frequencies = np.zeros(len(vocabulary))
    frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    idf = 1 + np.log((1 + texts.count()) / (1 + frequencies))
    idf[vocabulary.any_word] = _ANY_WORD_WEIGHT
    return idf


def _toxic_fraction(labels: np.ndarray) -> float:
    return float(labels.mean()) if len(labels) else 0.0


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. A prior keeps the curve close to the raw vote where data is sparse."""
    design = np.column_stack([np.ones(len(votes)), 2 * votes - 1])
    prior = coefficients = np.array([0.0, 3.0])
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (probabilities - labels) + coefficients - prior
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return float(coefficients[0] - coefficients[1]), float(2 * coefficients[1])


def _run_slices(values: np.ndarray) -> list[slice]:
    boundaries = [*np.flatnonzero(changes(values)).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def _score_batch(rows: pa.RecordBatch, model: ToxicityModel) -> pa.RecordBatch:
    scores, evidence = _score_texts(rows["text"], model)
    return pa.record_batch({"key": rows["key"], "score": scores, "evidence": evidence})


def _score_texts(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, pa.Array]:
    """Return each text's toxicity score and its nearest examples as evidence."""
    row_indices, terms, counts = model.vocabulary.counts(texts)
    weights = normalised_tfidf(row_indices, terms, counts, model.idf)
    scores = np.full(len(texts), model.base_score)
    evidence_sizes = np.zeros(len(texts), np.int64)
    max_evidence = model.settings.evidence
    evidence_indices = [evidence_sizes[:0]]
    evidence_similarities = [scores[:0]]
    intercept, slope = model.curve
    for row_slice in _run_slices(row_indices):
        neighbours, similarities = model.index.nearest(
            terms[row_slice], weights[row_slice], model.settings.neighbours
        )
        log_odds = intercept + slope * model.vote(neighbours, similarities)
        scores[row_indices[row_slice.start]] = 1 / (1 + np.exp(-log_odds))
        evidence_sizes[row_indices[row_slice.start]] = len(neighbours[:max_evidence])
        evidence_indices.append(neighbours[:max_evidence])
        evidence_similarities.append(similarities[:max_evidence])
    evidence_indices = np.concatenate(evidence_indices)
    evidence = pa.StructArray.from_arrays(
        [
            model.example_ids[evidence_indices],
            model.labels[evidence_indices],
            np.concatenate(evidence_similarities),
        ],
        ["doc_id", "toxic", "similarity"],
    )
    return scores, to_list_array(
        sizes_to_parent_indices(evidence_sizes), evidence, len(texts)
    )
