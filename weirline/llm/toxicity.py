"""Detect toxic passages as maximal-scoring segments of word log-odds.

Word log-odds are estimated from labelled documents with a Dirichlet prior. A linear scan finds all
maximal segments of a text, as in local sequence alignment. The top segment scores of non-toxic
texts follow an extreme value distribution (Karlin and Altschul, 1990), which gives the E-value: the
expected number of segments scoring at least as high in a non-toxic text of the same length. A short
insult is therefore detected even in a long text, and length alone does not cause false positives.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, pmod, struct, xxhash64

from weirline.frames import materialize
from weirline.llm import ragged
from weirline.llm.lexicon import FOLDS, WORD_PATTERN, Lexicon, fit_lexicons, split
from weirline.llm.rows import with_unique_key, map_slices, select_texts
from weirline.llm.segments import Segment
from weirline.llm.words import build_shingle_sets

MAX_TRAINING_ROWS = 200_000

# Maximum E-value for a passage to be reported.
SIGNIFICANCE = 0.05

_PASSAGE_TYPE = pa.struct(
    dict(start=pa.int64(), end=pa.int64(), score=pa.float64(), e_value=pa.float64())
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with calibration parameters for scoring toxicity.

    A non-toxic text of n words is expected to have ``rate * n * exp(-decay * s)`` segments scoring
    above s. ``slope`` and ``intercept`` map a text's sum statistic to its log-odds of being toxic.
    """

    lexicon: Lexicon
    rate: float
    decay: float
    slope: float = 1.0
    intercept: float = 0.0

    def log_e_value(self, score: float, word_count: int) -> float:
        return math.log(self.rate * word_count) - self.decay * score

    def surprise(self, scores: list[float], word_count: int) -> float:
        """Return the log-scaled sum statistic of the segments with an E-value below 1."""
        return math.log1p(
            sum(max(0.0, -self.log_e_value(score, word_count)) for score in scores)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), the ``predicted`` label and ``passages`` for each row.

    Each passage has ``start`` and exclusive ``end`` offsets in code points, a ``score`` and an
    ``e_value``. Results depend only on the text. Null and empty texts get the minimum score, like
    any text without toxic terms. Duplicate rows and null ids are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        model = broadcast_model.value
        segments, word_counts = model.lexicon.segments(batch["text"])
        sum_stats = [
            model.surprise([s.score for s in doc_segments], n)
            for doc_segments, n in zip(segments, word_counts)
        ]
        scores = _sigmoid(model.slope * np.array(sum_stats) + model.intercept)
        passages = [
            _extract_passages(model, *row)
            for row in zip(batch["text"], segments, word_counts)
        ]
        return {
            "doc_id": batch["doc_id"],
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        }

    schema = (
        "doc_id long, score double, predicted int,"
        " passages array<struct<start long, end long, score double, e_value double>>"
    )
    return map_slices(select_texts(docs), score_batch, schema)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on up to ``max_training_rows`` labels (``doc_id``, ``toxic``), sampled by hash.

    Null labels are ignored, and an id is toxic if any of its labels is positive. Exact and
    near-duplicate texts share a total sample weight of 1. Without toxic examples, the model detects
    nothing. Calibration uses out-of-fold scores for every example.
    """
    sampled_labels = materialize(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    texts = with_unique_key(
        select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    )
    texts = texts.join(broadcast(_assign_weights_and_folds(texts)), "key").select(
        "text", "toxic", "fold", "weight"
    )
    lexicon, *out_of_fold_lexicons = fit_lexicons(texts)

    def score_out_of_fold(batch: pa.RecordBatch) -> dict:
        fold_results = []
        for fold, fold_lexicon in enumerate(out_of_fold_lexicons):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            segments, word_counts = fold_lexicon.segments(held_out["text"])
            scores = pa.array(
                [[s.score for s in doc_segments] for doc_segments in segments],
                pa.list_(pa.float64()),
            )
            fold_results.append(
                [held_out["toxic"], held_out["weight"], pa.array(word_counts), scores]
            )
        return dict(
            zip(
                ("toxic", "weight", "words", "scores"),
                map(pa.concat_arrays, zip(*fold_results)),
            )
        )

    schema = "toxic boolean, weight double, words long, scores array<double>"
    return _calibrate(
        lexicon, materialize(map_slices(texts, score_out_of_fold, schema))
    )


def _assign_weights_and_folds(texts: DataFrame) -> DataFrame:
    """Deduplicate by id and assign ``weight`` and ``fold``, shared by texts with equal MinHash."""

    def compute_minhash(batch: pa.RecordBatch) -> dict:
        shingles, offsets = build_shingle_sets(split(batch["text"]), 5)
        minhashes = np.where(
            np.diff(offsets) > 0, np.append(shingles.view(np.int64), 0)[offsets[:-1]], 0
        )
        return {name: batch[name] for name in ("key", "doc_id", "toxic")} | {
            "family": minhashes
        }

    signatures = map_slices(
        texts, compute_minhash, "key long, doc_id long, toxic boolean, family long"
    )
    signatures = materialize(
        signatures.groupBy("doc_id").agg(
            F.min(struct("key", "toxic", "family")).alias("first")
        )
    ).select("first.*")
    group_sizes = materialize(signatures.groupBy("family", "toxic").count())
    return materialize(
        signatures.join(group_sizes, ["family", "toxic"]).select(
            "key",
            (1 / col("count")).alias("weight"),
            pmod("family", FOLDS).alias("fold"),
        )
    )


def _calibrate(lexicon: Lexicon, scored_texts: DataFrame) -> ToxicityModel:
    """Fit the tail of non-toxic segment scores, then regress the labels on the sum statistic.

    The tail is a shifted exponential, fitted by the method of moments. Exact log-odds would give a
    decay of 1 and no score far above the log of the total word count, so such segments indicate
    label noise.
    """
    non_toxic = scored_texts.filter("not toxic")
    weight = col("weight")
    score = col("score")
    total_words = (non_toxic.agg(F.sum(weight * col("words"))).first()[0] or 0) + 1
    background_scores = non_toxic.select(
        weight, explode("scores").alias("score")
    ).filter(score < math.log(total_words))
    moments = background_scores.agg(
        *(F.sum(weight * score**power) for power in range(3))
    ).first()
    segment_count, score_sum, sum_of_squares = (moment or 0 for moment in moments)
    mean = score_sum / segment_count if segment_count else 1
    scale = math.sqrt(max(1, (sum_of_squares - mean * score_sum) / (segment_count + 1)))
    model = ToxicityModel(
        lexicon,
        (segment_count + 1) / total_words * math.exp(mean / scale - 1),
        1 / scale,
    )

    def compute_sum_stats(batch: pa.RecordBatch) -> dict:
        values = map(
            model.surprise, batch["scores"].to_pylist(), batch["words"].to_pylist()
        )
        passthrough_columns = {name: batch[name] for name in ("toxic", "weight")}
        return {"surprise": np.round(list(values), 2)} | passthrough_columns

    sum_stats = map_slices(
        scored_texts,
        compute_sum_stats,
        "surprise double, toxic boolean, weight double",
        "scores",
    )
    slope, intercept = _fit_logistic_regression(
        sorted(sum_stats.groupBy("surprise", "toxic").sum("weight").collect())
    )
    return replace(model, slope=slope, intercept=intercept)


def _fit_logistic_regression(
    examples: list[tuple[float, bool, float]],
) -> tuple[float, float]:
    """Fit a logistic regression on the sum statistic, using Newton's method with a weak prior.

    A text with a sum statistic of zero is never predicted toxic, even if most examples are toxic.
    """
    sum_stats, labels, weights = np.array(examples, float).reshape(-1, 3).T
    design_matrix = np.stack([sum_stats, np.ones(len(sum_stats))], 1)
    prior = np.array([2.0, -3.0])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (weights * (predicted - labels)) + coefficients - prior
        )
        hessian = design_matrix.T * (
            weights * predicted * (1 - predicted)
        ) @ design_matrix + np.eye(2)
        coefficients -= np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return max(float(coefficients[0]), 0.01), min(float(coefficients[1]), -0.01)


def _extract_passages(
    model: ToxicityModel, text: pa.Scalar, segments: list[Segment], word_count: int
) -> list:
    candidates = [
        (s, math.exp(model.log_e_value(s.score, word_count))) for s in segments
    ]
    candidates = [
        (segment, e_value) for segment, e_value in candidates if e_value <= SIGNIFICANCE
    ]
    spans = (
        [word.span() for word in WORD_PATTERN.finditer(text.as_py())]
        if candidates
        else []
    )
    return [
        (spans[s.start][0], spans[s.end - 1][1], s.score, e_value)
        for s, e_value in candidates
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
