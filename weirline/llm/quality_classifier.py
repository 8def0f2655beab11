"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on each document or abstain. Expectation-maximisation estimates
their accuracies from their agreement across the corpus, and the resulting soft labels train a
linear model on hashed word and text-metric features. The model also scores documents on which
every labelling function abstains.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from weirline.frames import materialize
from weirline.llm import ragged
from weirline.llm.rows import with_unique_key, map_slices, select_texts
from weirline.llm.words import Words, extend_hashes, hash_strings, build_shingle_sets

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_FEATURES = 3_000_000
DIMENSIONS = 1 << 18

_EM_ITERATIONS = 200
_TRAINING_ITERATIONS = 60
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9
_PENALTY = 1e-4


@dataclass(frozen=True)
class Measures:
    """Text metrics for a batch, used by labelling functions. All but ``words`` are per-word averages."""

    words: np.ndarray
    length: np.ndarray
    non_letters: np.ndarray
    symbols: np.ndarray
    letterless: np.ndarray
    shouted: np.ndarray
    sentence_ends: np.ndarray
    doubled: np.ndarray
    repeated_pairs: np.ndarray
    repeated_phrases: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Measures":
        vocabulary = words.distinct
        counts = np.maximum(words.counts, 1)
        lengths = pc.utf8_length(vocabulary)
        non_letters = pc.count_substring_regex(vocabulary, r"[^\pL\pM]")
        is_doubled = (words.index == np.roll(words.index, 1)) & (
            ragged.positions_in_row(words.bounds) > 0
        )

        def duplicate_ngram_ratio(width: int) -> np.ndarray:
            distinct_ngrams = np.maximum(
                np.diff(build_shingle_sets(words, width)[1]), 1
            )
            return 1 - distinct_ngrams / np.maximum(counts - width + 1, 1)

        return cls(
            words=words.counts,
            length=words.total(lengths) / counts,
            non_letters=words.total(non_letters) / counts,
            symbols=words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]"))
            / counts,
            letterless=words.total(pc.equal(lengths, non_letters)) / counts,
            shouted=words.total(pc.utf8_is_upper(vocabulary)) / counts,
            sentence_ends=words.total(pc.match_substring_regex(vocabulary, "[.!?]$"))
            / counts,
            doubled=ragged.row_sums(is_doubled, words.bounds) / counts,
            repeated_pairs=duplicate_ngram_ratio(2),
            repeated_phrases=duplicate_ngram_ratio(5),
        )


@dataclass(frozen=True)
class LabellingFunction:
    """Votes for good (+1) or bad (-1) where its condition holds, and abstains elsewhere."""

    vote: int
    condition: Callable[[Measures], np.ndarray]


def _is_plain_text(text: Measures) -> np.ndarray:
    has_low_repetition = (text.repeated_phrases < 0.3) & (text.doubled < 0.3)
    return (text.words > 0) & (text.symbols < 0.05) & has_low_repetition


def _has_sentences(text: Measures) -> np.ndarray:
    return (
        _is_plain_text(text) & (text.sentence_ends > 0.01) & (text.sentence_ends < 0.39)
    )


LABELLING_FUNCTIONS = {
    "few_words": LabellingFunction(-1, lambda text: text.words < 5),
    "symbols": LabellingFunction(-1, lambda text: text.symbols > 0.15),
    "letterless_words": LabellingFunction(-1, lambda text: text.letterless > 0.33),
    "punctuation": LabellingFunction(-1, lambda text: text.non_letters > 1.8),
    "shouting": LabellingFunction(-1, lambda text: text.shouted > 0.5),
    "fragments": LabellingFunction(-1, lambda text: text.sentence_ends > 0.6),
    "stutter": LabellingFunction(-1, lambda text: text.doubled > 0.3),
    "repeated_pairs": LabellingFunction(-1, lambda text: text.repeated_pairs > 0.45),
    "repeated_phrases": LabellingFunction(
        -1, lambda text: text.repeated_phrases > 0.35
    ),
    "mostly_letters": LabellingFunction(
        +1, lambda text: _is_plain_text(text) & (text.non_letters < 0.8)
    ),
    "sentences": LabellingFunction(+1, _has_sentences),
    "word_length": LabellingFunction(
        +1, lambda text: _is_plain_text(text) & (abs(text.length - 5.5) < 2)
    ),
    "long_and_varied": LabellingFunction(
        +1, lambda text: (text.words > 200) & (text.repeated_pairs < 0.1)
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) for bad and good documents, and the vote ``rates`` for each class."""

    shares: np.ndarray
    rates: np.ndarray

    def posteriors(self, vote_mask: np.ndarray) -> np.ndarray:
        """Return P(good), assuming independent labeller errors. Abstentions also count as evidence."""
        log_joint = (
            np.log(self.shares)
            + vote_mask @ np.log(self.rates.T)
            + ~vote_mask @ np.log1p(-self.rates.T)
        )
        return _sigmoid(log_joint[:, 1] - log_joint[:, 0])

    def accuracies(self, votes: np.ndarray) -> np.ndarray:
        """Return each labeller's estimated accuracy when it does not abstain."""
        p_bad, p_good = self.shares[:, None] * self.rates
        return np.where(votes > 0, p_good, p_bad) / (p_bad + p_good)


@dataclass(frozen=True)
class QualityModel:
    """The classifier ``weights`` and the estimated ``accuracies`` of the labellers."""

    weights: np.ndarray
    accuracies: dict[str, float]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of good quality) and ``kept`` (score >= 0.5).

    The score depends only on the text. Null texts and texts without words score 0. Each input row
    produces one output row, including duplicates and rows with a null id.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"])
        row_idx, feature_idx, values = _extract_features(words)
        scores = _sigmoid(np.bincount(row_idx, weights.value[feature_idx] * values)) * (
            words.counts > 0
        )
        return {"doc_id": batch["doc_id"], "score": scores, "kept": scores >= 0.5}

    return map_slices(
        select_texts(docs), score_batch, "doc_id long, score double, kept boolean"
    )


def fit_quality(
    docs: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_features: int = MAX_TRAINING_FEATURES,
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on a hash-based sample.

    The sample has at most ``max_training_rows`` whole documents, and stops after the document that
    takes the cumulative number of hashed words above ``max_training_features``.
    """
    texts = with_unique_key(select_texts(docs))
    votes = np.array([labeller.vote for labeller in labellers.values()])
    labeller_bits = 1 << np.arange(len(labellers))

    def apply_labellers(batch: pa.RecordBatch) -> dict:
        metrics = Measures.of(Words.split(batch["text"]))
        bitmasks = labeller_bits @ np.stack(
            [labeller.condition(metrics) for labeller in labellers.values()]
        )
        return {"key": batch["key"], "words": metrics.words, "voters": bitmasks}

    def decode_vote_mask(bitmasks: pa.Array) -> np.ndarray:
        return bitmasks.to_numpy()[:, None] & labeller_bits > 0

    doc_votes = materialize(
        map_slices(texts, apply_labellers, "key long, words long, voters long")
    )
    patterns = doc_votes.groupBy("voters").count().toArrow().sort_by("voters")
    label_model = fit_label_model(
        decode_vote_mask(patterns["voters"]), patterns["count"].to_numpy(), votes
    )

    def build_examples(batch: pa.RecordBatch) -> dict:
        row_idx, feature_idx, values = _extract_features(Words.split(batch["text"]))
        order = np.argsort(row_idx, kind="stable")
        bounds = ragged.lengths_to_offsets(np.bincount(row_idx))
        return {
            "key": batch["key"],
            "label": label_model.posteriors(decode_vote_mask(batch["voters"])),
            "features": ragged.to_lists(feature_idx[order].astype(np.int32), bounds),
            "values": ragged.to_lists(values[order].astype(np.float32), bounds),
        }

    sample = _sample_training_rows(doc_votes, max_training_rows, max_training_features)
    schema = "key long, label double, features array<int>, values array<float>"
    examples = map_slices(texts.join(broadcast(sample), "key"), build_examples, schema)
    weights = _fit_logistic_regression(examples.toArrow().sort_by("key"))
    return QualityModel(
        weights, dict(zip(labellers, label_model.accuracies(votes).tolist()))
    )


def fit_label_model(
    vote_mask: np.ndarray, counts: np.ndarray, votes: np.ndarray
) -> LabelModel:
    """Fit a Dawid-Skene model by expectation-maximisation, initialised from the majority vote.

    Each row of ``vote_mask`` marks which labellers cast their ``votes``, and ``counts`` holds the
    number of documents with that pattern.
    """
    p_good = _sigmoid(2.0 * (vote_mask @ votes))
    for _ in range(_EM_ITERATIONS):
        expected_counts = np.stack([1 - p_good, p_good]) * counts
        totals = expected_counts.sum(axis=1) + 2
        model = LabelModel(
            totals / totals.sum(), (expected_counts @ vote_mask + 1) / totals[:, None]
        )
        p_good = model.posteriors(vote_mask)
    return model


def _sample_training_rows(
    doc_votes: DataFrame, max_rows: int, max_features: int
) -> DataFrame:
    hash_ordered = doc_votes.filter("voters != 0").orderBy(xxhash64("key"), "key")
    word_counts = hash_ordered.limit(max_rows).toArrow()["words"].to_pylist()
    preceding_totals = accumulate(
        (min(count, DIMENSIONS) for count in word_counts[:-1]), initial=0
    )
    return hash_ordered.limit(sum(total <= max_features for total in preceding_totals))


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as row indices, hashed feature indices and values.

    The features are an L2-normalised bag of words and log-scaled text metrics. Each metric is
    interpolated between its two nearest power-of-two bins, so similar values get similar scores.
    """
    hashed_words = (words.hashes() % DIMENSIONS).astype(int)
    flat_idx = np.sort(ragged.row_indices(words.bounds) * DIMENSIONS + hashed_words)
    flat_idx, bounds = ragged.find_runs(flat_idx)
    row_idx, feature_idx = np.divmod(flat_idx, DIMENSIONS)
    parts = [(row_idx, feature_idx, np.sqrt(np.diff(bounds) / words.counts[row_idx]))]
    metrics = vars(Measures.of(words))
    for name_hash, values in zip(hash_strings(pa.array(metrics)), metrics.values()):
        fraction, exponent = np.modf(np.log2(1 + 8 * values))
        for offset, weight in enumerate((1 - fraction, fraction)):
            hashed_bins = (
                extend_hashes(exponent.astype(np.uint64) + offset, name_hash)
                % DIMENSIONS
            )
            parts.append((np.arange(len(values)), hashed_bins.astype(int), weight))
    return tuple(map(np.concatenate, zip(*parts)))


def _fit_logistic_regression(examples: pa.Table) -> np.ndarray:
    """Fit logistic regression on soft labels using gradient descent with momentum."""
    weights, velocity = np.zeros((2, DIMENSIONS))
    features, bounds = ragged.from_lists(examples["features"])
    features = features.to_numpy()
    values = ragged.from_lists(examples["values"])[0].to_numpy()
    labels = examples["label"].to_numpy()
    for _ in range(_TRAINING_ITERATIONS if len(labels) else 0):
        errors = _sigmoid(ragged.row_sums(weights[features] * values, bounds)) - labels
        gradient = np.bincount(
            features, np.repeat(errors, np.diff(bounds)) * values, DIMENSIONS
        )
        velocity = _MOMENTUM * velocity + gradient / len(labels) + _PENALTY * weights
        weights = weights - _LEARNING_RATE * velocity
    return weights.astype(np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
