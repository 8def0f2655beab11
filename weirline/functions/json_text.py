"""Strict parsing of JSON messages with Spark's built-in parser.

``from_json`` alone is too lenient for a message log: it ignores trailing content after the first
value, and it reformats numbers, so a longitude of ``0.00012`` would be returned as ``1.2E-4``.
The few messages that could be affected are reparsed in a stricter second pass.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    nvl,
    regexp_extract_all,
    regexp_substr,
    right,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from weirline.frames import evaluate_once
from weirline.functions.json_patterns import (
    STRING_PATTERN,
    ends_at_first_closing_brace,
    might_contain_number,
    quote_numbers,
)

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # The defaults treat a message with 1,000 nesting levels or a 1,000-digit number as malformed.
    "maxNestingDepth": "100000",
    "maxNumLen": "100000",
}

# Matches parser output for -0, numbers with a fraction or exponent, and double overflow.
_REWRITTEN_NUMBER_PATTERN = r'\A(?:0\z|-?[0-9]++\.|"?-?Infinity)'

# Maps a value's first character to its JSON type. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
}


def with_text_fields(
    messages: DataFrame, field_names: Sequence[str], numeric: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_object`` and extract the given top-level fields of ``payload`` as strings.

    The entire payload must be a single strict JSON object; otherwise every field is null.
    Numbers keep their exact text, except in ``numeric`` fields, where only the value is preserved.
    """
    payload = col("payload")
    first_pass = col("_first")
    second_pass = col("_second")
    has_valid_prefix = first_pass.isNotNull() & first_pass["_check"].isNull()
    needs_quoting = _may_be_rewritten(payload, first_pass, field_names, numeric)
    needs_reparse = has_valid_prefix & (
        needs_quoting | ~ends_at_first_closing_brace(payload)
    )
    reparse_input = when(needs_quoting, quote_numbers(payload)).otherwise(payload)
    parsed_df = messages.withColumn(
        "_first", _parse_first_value(payload, field_names)
    ).withColumn(
        "_second",
        when(
            needs_reparse,
            _parse_with_sentinel(reparse_input, _make_sentinel(payload), field_names),
        ),
    )
    has_sentinel = (size(second_pass) == 2) & (
        get(second_pass, 1)["_check"] == _make_sentinel(payload)
    )
    fields = when(has_valid_prefix & second_pass.isNull(), first_pass).when(
        has_sentinel, get(second_pass, 0)
    )
    return evaluate_once(parsed_df, "_fields", fields).select(
        *messages.columns,
        col("_fields").isNotNull().alias("is_object"),
        *(f"_fields.{name}" for name in field_names),
    )


def top_level_fields(text: Column) -> Column:
    """Return the ``field_name`` and ``json_kind`` of each top-level field of a valid JSON object.

    Tracks bracket depth directly, because Spark's parser cannot return deeply nested values.
    """
    # A token is a bracket, a string, or a field name followed by the start of its value.
    pattern = rf"{STRING_PATTERN}(?:\s*+:\s*+(?:{STRING_PATTERN}|.))?|[\[\]{{}}]"

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        fields = acc["fields"]
        last_char = right(token, lit(1))
        depth_delta = last_char.isin("{", "[").cast("int") - last_char.isin(
            "}", "]"
        ).cast("int")
        is_field = (depth == 1) & token.startswith('"')
        fields = when(is_field, array_append(fields, token)).otherwise(fields)
        return struct((depth + depth_delta).alias("depth"), fields.alias("fields"))

    def parse_field(token: Column) -> Column:
        name_json = concat(
            lit("["), regexp_substr(token, lit(STRING_PATTERN)), lit("]")
        )
        type_cases = (
            when(token.endswith(char), json_type)
            for char, json_type in _JSON_TYPE_BY_FIRST_CHAR.items()
        )
        return struct(
            from_json(name_json, "array<string>")[0].alias("field_name"),
            coalesce(*type_cases, lit("number")).alias("json_kind"),
        )

    initial = struct(
        lit(0).alias("depth"), array().cast("array<string>").alias("fields")
    )
    tokens = regexp_extract_all(text, lit(pattern), 0)
    return transform(aggregate(tokens, initial, consume_token)["fields"], parse_field)


def _may_be_rewritten(
    payload: Column, fields: Column, field_names: Sequence[str], numeric: Sequence[str]
) -> Column:
    """Check whether parsing may have changed the text or value of a number in any field."""

    def check_field(name: str) -> Column:
        text = fields[name]
        if name in numeric:
            return text.contains("Infinity")
        # Cheap byte comparisons skip the regex for names, which sort after ":", and timestamps.
        return (
            (text < ":") & ~text.contains(":") & text.rlike(_REWRITTEN_NUMBER_PATTERN)
        )

    return reduce(
        or_, map(check_field, field_names), lit(False)
    ) & might_contain_number(payload)


def _parse_first_value(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse the payload's first JSON value. ``_check`` is set unless it is a valid object."""
    options = STRICT_OPTIONS | {"columnNameOfCorruptRecord": "_check"}
    return from_json(payload, _build_struct_ddl(field_names), options)


def _parse_with_sentinel(
    payload: Column, sentinel: Column, field_names: Sequence[str]
) -> Column:
    """Parse ``[payload, sentinel]``. The sentinel is second only after one complete value."""
    wrapped = concat(lit("["), payload, lit(',{"_check":"'), sentinel, lit('"}]'))
    return nvl(
        from_json(wrapped, f"array<{_build_struct_ddl(field_names)}>", STRICT_OPTIONS),
        array(),
    )


def _make_sentinel(payload: Column) -> Column:
    """Hash the payload to get a sentinel string that it cannot itself contain."""
    return xxhash64(payload).cast("string")


def _build_struct_ddl(field_names: Sequence[str]) -> str:
    return (
        f"struct<{', '.join(f'`{name}`: string' for name in (*field_names, '_check'))}>"
    )
