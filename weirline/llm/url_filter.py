"""Match URLs against allow and block rules, indexed by each rule's rarest literal token.

Joining on a URL's tokens yields a few candidate rules, and only their regexes are evaluated.
The cost per URL is therefore nearly independent of the number of rules. Everything runs in the JVM.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    length,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from weirline.frames import materialize
from weirline.llm.rows import broadcast_if_small, with_unique_key

VERDICTS = ("allow", "block")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"

# A token next to a wildcard may match only part of a URL token, so it cannot be an index key.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"

# Sentinel token added to every URL. It is the index key for rules with no usable token.
_MATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (host, path, verdict). Read long lists from files."""
    rule_array = from_json(lit(json.dumps(rules)), "array<array<string>>")
    rows = spark.range(0, 1, 1, 1).select(explode(rule_array).alias("rule"))
    return rows.select(*(col("rule")[i] for i in range(3))).toDF(
        "host", "path", "verdict"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each page (``page_id``, ``url``).

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a
    prefix of the URL's path. ``*`` matches any characters within the host or the path. The longest
    matching rule wins; ties go to ``block``, then to the rule that sorts last. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    Host matching is ASCII case-insensitive; path matching is case-sensitive. A URL that is null or
    lacks ``://`` has an empty host and path. In a rule, a null host or path matches any host or
    path, respectively. Rules with an unknown verdict are ignored. Each input row produces one
    output row, including duplicates.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = coalesce("url", lit(""))
    urls = with_unique_key(pages.select("page_id", "url"), "page_id").select(
        "key",
        "page_id",
        extract_host(url).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    tokens = regexp_extract_all(concat("host", "path"), lit(_TOKEN_PATTERN), 0)
    url_tokens = urls.withColumn(
        "token", explode(array_append(array_distinct(tokens), _MATCH_ALL_TOKEN))
    )
    rule_index = materialize(index_rules(rules, url_tokens.select("token")))
    rule_index = broadcast_if_small(rule_index, 3 * octet_length("pattern"))

    is_match = regexp_like(concat("host", "path"), col("pattern"))
    priority = struct(length("rule").alias("length"), "verdict", "rule")
    return (
        url_tokens.join(rule_index, "token", "left")
        .groupBy(*urls.columns)
        .agg(F.max(when(is_match, priority)).alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, ``pattern`` and rarest ``token`` across URLs."""
    host = _ascii_lower(coalesce("host", lit("*")))
    path = regexp_replace(coalesce("path", lit("")), r"\A(?=[^/])", "/")
    pattern = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        _glob_to_regex(path, ".*"),
    )
    # A rule's path is a prefix, so it has an implicit trailing wildcard.
    rule_glob = concat(host, lit("/"), path, lit("*"))
    candidate_tokens = (
        rules.filter(col("verdict").isin(*VERDICTS))
        .select(
            concat(host, path).alias("rule"),
            "verdict",
            pattern.alias("pattern"),
            explode_outer(
                regexp_extract_all(rule_glob, lit(_WHOLE_TOKEN_PATTERN), 0)
            ).alias("token"),
        )
        .fillna({"token": _MATCH_ALL_TOKEN})
    )
    frequencies = url_tokens.groupBy("token").count()
    rarest_token = min_by("token", struct(coalesce("count", lit(0)), "token"))
    return (
        candidate_tokens.join(frequencies, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(rarest_token.alias("token"))
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and the path; empty if absent."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))
