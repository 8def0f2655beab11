"""Estimate the log-odds of toxic words and their stems under a Dirichlet prior.

An inflected insult may have hundreds of forms, each too rare to be significant. Word prefixes are
therefore scored as candidate stems alongside whole words, and the counts determine the stem length.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    explode,
    greatest,
    lit,
    when,
)

from weirline.frames import top_n_per_key, materialize
from weirline.llm import ragged
from weirline.llm.rows import map_slices
from weirline.llm.segments import Segment, find_maximal_segments
from weirline.llm.words import Words

MAX_TERMS = 200_000
FOLDS = 5

# Stems are marked with a trailing "*", which never occurs in a word.
_STEM_LENGTHS = range(3, 9)

# Dirichlet pseudocount per term, split between the classes in proportion to the corpus.
_PRIOR_COUNT = 1.0

# A term is kept only if its log-likelihood ratio exceeds what a large vocabulary yields by chance,
# and it occurs in toxic texts in multiple folds, so one text's jargon is never flagged as toxic.
_MIN_LOG_LIKELIHOOD_RATIO = 11.0
_MIN_FOLDS = 2
_MIN_LOG_ODDS = 2.0
_MIN_DRIFT = 0.01

# Two equivalent word definitions: a regex, and a lookup table that maps non-word bytes to spaces.
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_WORD_BYTE_TABLE = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), "u1"
)

_COUNT_COLUMNS = [
    f"{label}{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
]


@dataclass(frozen=True)
class Lexicon:
    """The ``log_odds`` of toxic ``terms``: words, and stems that match unseen inflections.

    A word's score is the highest log-odds of its matching terms, or ``-drift`` if none match.
    """

    terms: pa.Array
    log_odds: np.ndarray
    drift: float

    def segments(self, texts: pa.Array) -> tuple[list[list[Segment]], np.ndarray]:
        """Return the maximal-scoring segments and the word count of each text."""
        words = split(texts)
        max_odds = self._best_log_odds(_normalize_words(words.distinct))
        scores = np.split(
            np.where(max_odds > 0, max_odds, -self.drift)[words.index],
            words.bounds[1:-1],
        )
        match_counts = words.total(pa.array(max_odds > 0))
        return [
            find_maximal_segments(s) if count else []
            for s, count in zip(scores, match_counts)
        ], words.counts

    def _best_log_odds(self, words: pa.Array) -> np.ndarray:
        prefixes = (
            pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS
        )
        stems = (pc.binary_join_element_wise(prefix, "*", "") for prefix in prefixes)
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(-1) for terms in (words, *stems)
        )
        log_odds = np.append(self.log_odds, 0)
        return np.max(
            [log_odds[indices.to_numpy()] for indices in term_indices], axis=0
        )


def split(texts: pa.Array) -> Words:
    """Split texts into ASCII-lowercased words as defined by ``WORD_PATTERN``."""
    data, offsets = ragged.from_binary(texts)
    return Words.split(
        ragged.to_binary(_WORD_BYTE_TABLE[data], offsets).view(pa.string())
    )


def fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Fit one lexicon on all examples, followed by one with each fold held out.

    ``examples`` has the columns ``text``, ``toxic`` (the label), ``fold`` and ``weight``. Each
    lexicon keeps at most ``MAX_TERMS`` terms, ranked by frequency in toxic texts.
    """
    words_df = materialize(_count_words(examples))
    totals = _sum_counts_by_lexicon(
        np.array(
            [n or 0 for n in words_df.agg(*map(F.sum, _COUNT_COLUMNS)).first()], float
        )
    )

    def score_terms(batch: pa.RecordBatch) -> dict:
        fold_counts = np.stack([batch[name].to_numpy() for name in _COUNT_COLUMNS])
        counts = _sum_counts_by_lexicon(fold_counts)
        num_folds = _sum_counts_by_lexicon(np.sign(fold_counts))
        log_odds = np.where(num_folds[1] >= _MIN_FOLDS, _log_odds(counts, totals), 0)
        lexicon_ids, row_indices = selected = np.nonzero(log_odds)
        return {
            "lexicon": lexicon_ids,
            "term": batch["term"].take(row_indices),
            "uses": counts[1][selected],
            "evidence": _log_likelihood_ratio(counts, totals)[selected],
            "odds": log_odds[selected],
        }

    terms_df = words_df.unionByName(_count_stems(words_df)).filter(
        greatest(*_COUNT_COLUMNS[1::2]) > 0
    )
    schema = "lexicon long, term string, uses double, evidence double, odds double"
    candidates = map_slices(terms_df, score_terms, schema, "term")
    candidates = top_n_per_key(
        candidates, MAX_TERMS, ["lexicon"], desc("uses"), "term"
    ).toArrow()
    return [
        _prune_redundant_stems(
            candidates.filter(pc.field("lexicon") == lexicon_id).sort_by("place"),
            total.item(),
        )
        for lexicon_id, total in enumerate(totals[1])
    ]


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), "«»‘’‚“”„…–—¡¿\xa0")


def _count_words(examples: DataFrame) -> DataFrame:
    """Compute each word's weighted document frequency by fold and label."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = split(batch["text"])
        normalized = pc.dictionary_encode(_normalize_words(words.distinct))
        token_ids = normalized.indices.to_numpy()[words.index].astype(np.int64)
        pair_keys, _ = ragged.find_runs(
            np.sort(token_ids * len(batch) + ragged.row_indices(words.bounds))
        )
        word_ids, row_indices = np.divmod(pair_keys, len(batch))
        column_indices = 2 * batch["fold"].to_numpy() + np.asarray(batch["toxic"])
        vocab_size = len(normalized.dictionary)
        weights = batch["weight"].to_numpy()
        counts = np.bincount(
            column_indices[row_indices] * vocab_size + word_ids,
            weights[row_indices],
            len(_COUNT_COLUMNS) * vocab_size,
        )
        counts = counts.astype(float).reshape(len(_COUNT_COLUMNS), vocab_size)
        return {"term": normalized.dictionary} | dict(zip(_COUNT_COLUMNS, counts))

    schema = ", ".join(["term string", *(f"{name} double" for name in _COUNT_COLUMNS)])
    return _sum_counts_by_term(map_slices(examples, count_batch, schema))


def _count_stems(words_df: DataFrame) -> DataFrame:
    """Compute stem counts by summing over all words that share the prefix."""
    word = col("term")
    prefixes = array(
        *(when(F.length(word) >= n, word.substr(1, n)) for n in _STEM_LENGTHS)
    )
    stems_df = words_df.withColumn("term", explode(array_compact(prefixes)))
    return _sum_counts_by_term(stems_df).withColumn("term", concat("term", lit("*")))


def _sum_counts_by_term(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _sum_counts_by_lexicon(fold_counts: np.ndarray) -> np.ndarray:
    """Sum clean and toxic counts over all folds, then with each fold held out."""
    by_fold = fold_counts.reshape(FOLDS, 2, -1)
    totals = by_fold.sum(axis=0, keepdims=True)
    return np.maximum(np.concatenate([totals, totals - by_fold]), 0).swapaxes(0, 1)


def _log_lifts(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each term's posterior log lift in clean and toxic text relative to all text."""
    class_priors = (totals + 1) / (totals.sum(axis=0) + 2)
    return np.log(
        (counts / class_priors + _PRIOR_COUNT) / (counts.sum(axis=0) + _PRIOR_COUNT)
    )


def _log_likelihood_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio, rounded so that terms with equal counts stay tied."""
    return (counts * _log_lifts(counts, totals)).sum(axis=0).round(3)


def _log_odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each term's posterior toxic-to-clean log-odds, or 0 if weak or not significant."""
    clean, toxic = _log_lifts(counts, totals)
    is_significant = _log_likelihood_ratio(counts, totals) >= _MIN_LOG_LIKELIHOOD_RATIO
    return np.where(is_significant & (toxic - clean >= _MIN_LOG_ODDS), toxic - clean, 0)


def _prune_redundant_stems(candidates: pa.Table, toxic_total: float) -> Lexicon:
    """Drop stems that a longer term explains as well, since they could only add false positives."""
    llr_by_term = dict(
        zip(candidates["term"].to_pylist(), candidates["evidence"].to_pylist())
    )
    # Keep a stem that ties with a whole word, so it still matches the word's other inflections.
    retained_terms = llr_by_term.keys() - {
        stem
        for term, llr in llr_by_term.items()
        for stem in _shorter_stems(term) & llr_by_term.keys()
        if llr_by_term[stem] < llr or (llr_by_term[stem] == llr and term.endswith("*"))
    }
    candidates = candidates.filter(
        np.array([term in retained_terms for term in llr_by_term], bool)
    )
    # In toxic text, all other words lose the probability mass that the toxic terms account for.
    is_most_general = [
        retained_terms.isdisjoint(_shorter_stems(term))
        for term in candidates["term"].to_pylist()
    ]
    toxic_mass = candidates["uses"].to_numpy() @ is_most_general / (toxic_total + 1)
    drift = max(_MIN_DRIFT, -math.log1p(-toxic_mass))
    return Lexicon(
        candidates["term"].combine_chunks(), candidates["odds"].to_numpy(), drift
    )


def _shorter_stems(term: str) -> set[str]:
    return {f"{term.removesuffix('*')[:length]}*" for length in _STEM_LENGTHS} - {term}
