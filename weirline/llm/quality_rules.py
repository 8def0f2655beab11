"""Quality rules whose thresholds adapt to each language and source.

Text metrics are computed in a single pass. Per-group thresholds are derived from mergeable quantile
sketches of those metrics, then joined back to check each document. The text is never shuffled, and
everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from weirline.frames import evaluate_once, materialize, union_by_name
from weirline.llm import quantiles
from weirline.llm.rows import broadcast_if_small, let
from weirline.llm.words import WORD_PATTERN

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5

# Ratios are noisy for documents with fewer words than this, so their thresholds are widened.
MIN_WORDS_FOR_STABLE_RATIO = 50

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """An outlier check on the ratio of two metrics, on one or both sides of the group median.

    ``least_spread`` is a lower bound on the spread, so a group of nearly identical documents does
    not cause all others to be rejected.
    """

    name: str
    count: str
    per: str
    least_spread: float
    too_low: bool = False
    too_high: bool = True


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.3, too_low=True),
    Rule("letters", "n_letters", "word_chars", 0.04, too_low=True, too_high=False),
    Rule("capitals", "n_capitals", "word_chars", 0.06),
    Rule("symbols", "n_symbols", "n_words", 0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.08),
    Rule("doubled_words", "n_doubled_words", "n_words", 0.03),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    spread_multiplier: float = 6.0,
    min_group_size: int = 50,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Evaluate quality rules on documents (``doc_id``, ``text``, ``lang``, ``source``).

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules``. A
    document fails the base checks if it has fewer than ten words (including null and empty texts),
    or more than 20% of its words are in repeated n-grams. It fails a rule if its ratio is more than
    ``spread_multiplier`` spreads from the median for its language and source. Groups with fewer
    than ``min_group_size`` documents fall back to language-level, then corpus-level thresholds. A
    null language or source is treated as a regular value. Each input row produces one output row,
    including duplicates.

    ``earlier`` accepts ``sketch_ratios`` output for other documents. Those sketches contribute to
    the thresholds, so a small batch can be checked against the whole corpus without rescanning it.
    """
    metrics = materialize(compute_text_metrics(docs))
    sketches = materialize(sketch_ratios(metrics, rules))
    if earlier is not None:
        sketches = sketches.unionByName(earlier)
    thresholds = materialize(fit_thresholds(sketches, rules, min_group_size))
    row_bytes = octet_length(concat_ws("", "lang", "source")) + 64 * len(rules)
    threshold_lookup = broadcast_if_small(thresholds, row_bytes)
    join_condition = [
        metrics[name].eqNullSafe(threshold_lookup[name]) for name in GROUP_COLUMNS
    ]

    cutoff = spread_multiplier * sqrt(
        greatest(lit(1), MIN_WORDS_FOR_STABLE_RATIO / greatest("n_words", lit(1)))
    )

    def violates_rule(rule: Rule) -> Column:
        stats = col("norms")[rule.name]
        deviation = (_ratio(rule) - stats["median"]) / stats["spread"]
        return ((deviation > cutoff) & rule.too_high) | (
            (-deviation > cutoff) & rule.too_low
        )

    failed_rules = array_compact(
        array(*(when(violates_rule(rule), rule.name) for rule in rules))
    )
    return metrics.join(threshold_lookup, join_condition, "left").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules and a ``digest`` of the text for each document."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    df = docs.select("doc_id", "lang", "source", coalesce(text, lit("")).alias("text"))
    df = evaluate_once(df, "words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
    df = df.withColumn(
        "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    df = df.withColumn("ink", concat_ws("", words))
    doubled_words = F.filter(words, lambda word, i: word == get(words, i + 1))
    counts = {
        "n_words": size(words),
        "word_chars": length("ink"),
        "n_symbols": regexp_count("ink", lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_letters": length("ink") - regexp_count("ink", lit(r"\P{IsAlphabetic}")),
        "n_capitals": regexp_count("ink", lit(r"\p{Lu}")),
        "n_doubled_words": size(doubled_words),
    }
    metric_columns = (count.cast("long").alias(name) for name, count in counts.items())
    df = df.select(
        "doc_id", *GROUP_COLUMNS, xxhash64(text).alias("digest"), *metric_columns
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return df.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def sketch_ratios(metrics: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``rule`` from documents passing the base checks.

    Texts are deduplicated within each group so that duplicates cannot dominate its statistics.
    """
    distinct_metrics = metrics.filter(~col("base_failed")).drop("doc_id").distinct()
    ratios = (
        struct(lit(r.name).alias("rule"), _ratio(r).alias("ratio")) for r in rules
    )
    ratio_rows = distinct_metrics.select(*GROUP_COLUMNS, inline(array(*ratios)))
    return quantiles.build_sketches(ratio_rows, [*GROUP_COLUMNS, "rule"], col("ratio"))


def fit_thresholds(
    sketches: DataFrame, rules: tuple[Rule, ...], min_group_size: int
) -> DataFrame:
    """Compute ``norms`` (a median and spread per rule) for each ``lang`` and ``source``.

    Source-level sketches are rolled up to language and corpus level. The spread is the narrower
    half of the interquartile range, so outliers on one side of the median cannot inflate it.
    """

    def aggregate_rule_stats(rule: Rule) -> Column:
        quartiles = F.max(when(col("rule") == rule.name, col("quantiles")))
        spread = least(quartiles[1] - quartiles[0], quartiles[2] - quartiles[1])
        spread = greatest(spread, lit(rule.least_spread))
        return struct(quartiles[1].alias("median"), spread.alias("spread")).alias(
            rule.name
        )

    def roll_up(level: str, *keys: str) -> DataFrame:
        return quantiles.merge(sketches, [*keys, "rule"]).withColumn(
            "level", lit(level)
        )

    levels = union_by_name(
        roll_up("sources", *GROUP_COLUMNS),
        roll_up("languages", "lang"),
        roll_up("corpus"),
    )
    levels = materialize(
        quantiles.estimate_quantiles(
            levels, ["level", *GROUP_COLUMNS, "rule"], [0.25, 0.5, 0.75]
        )
        .groupBy("level", *GROUP_COLUMNS)
        .agg(
            F.max("count").alias("texts"),
            struct(*map(aggregate_rule_stats, rules)).alias("norms"),
        )
    )
    level_names = ("sources", "languages", "corpus")
    sources, languages, corpus = (
        levels.filter(col("level") == n).alias(n) for n in level_names
    )
    group_stats = (
        when(col(f"{n}.texts") >= min_group_size, col(f"{n}.norms"))
        for n in level_names[:2]
    )
    stats = coalesce(*group_stats, corpus.select("norms").scalar()).alias("norms")
    join_condition = col("sources.lang").eqNullSafe(col("languages.lang"))
    return sources.join(languages, join_condition).select(
        "sources.lang", "sources.source", stats
    )


def _ratio(rule: Rule) -> Column:
    return col(rule.count) / greatest(rule.per, lit(1))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW_WORDS),
        lambda start: concat_ws(
            " ", *(words[start + n] for n in range(REPEAT_WINDOW_WORDS))
        ),
    )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda pos, i: least(get(starts, i + 1) - pos, lit(REPEAT_WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        # The hash only speeds up the sort, which is skipped for most texts.
        entries = transform(
            ngrams,
            lambda ngram, pos: struct(
                F.hash(ngram), ngram.alias("window"), pos.alias("start")
            ),
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        duplicate_starts = let(sort_array(entries), find_duplicate_starts)
        return when(
            has_duplicates, let(duplicate_starts, count_covered_words)
        ).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW_WORDS, let(ngrams, count_from_ngrams)
    ).otherwise(0)
