"""String and regex helpers that inspect JSON without parsing it.

These only reduce parsing work. None of them rejects a message on its own.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, regexp_replace, substring

# RFC 8259 tokens. Possessive quantifiers keep matching linear in time and avoid stack growth.
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'
_VALUE_END_PATTERN = r"(?=\s*+[,\]}])"

# A string without escapes, or a number without an exponent.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
SIMPLE_VALUE_PATTERN = rf"{_SIMPLE_STRING_PATTERN}|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"


def might_contain_string(payload: Column, values: Sequence[str]) -> Column:
    """Prefilter for any of the given alphanumeric string values, with no false negatives."""
    return reduce(
        or_, map(payload.contains, [*(f'"{value}"' for value in values), "\\u"])
    )


def might_contain_number(payload: Column) -> Column:
    """Prefilter for payloads with a numeric field value, with no false negatives."""
    return payload.rlike(r":\s*+[-0-9]")


def ends_at_first_closing_brace(payload: Column) -> Column:
    """Check that the first ``}`` ends the payload, ruling out content after a leading object."""
    body = substring(payload.cast("binary"), 1, octet_length(payload) - 1).cast(
        "string"
    )
    return payload.endswith("}") & ~body.contains("}")


def is_simple_object(payload: Column, required: Mapping[str, str]) -> Column:
    """Cheaply check for a flat object of simple values. Malformed payloads never match.

    Every ``required`` field must be present, with a value that matches its pattern.
    """
    # Each required field captures an empty group; a backreference to an unset group fails.
    members = [f'"{name}": ?(?:{pattern})()' for name, pattern in required.items()]
    backrefs = "".join(rf"\{group}" for group in range(1, len(required) + 1))
    members.append(
        f'(?!"(?:{"|".join(required)})"){_SIMPLE_STRING_PATTERN}: ?(?:{SIMPLE_VALUE_PATTERN})'
    )
    return payload.rlike(
        rf'\A\{{(?:(?:{"|".join(members)})(?:, ?(?=")|(?=\}})))++\}}\z{backrefs}'
    )


def mask_values(payload: Column) -> Column:
    """Replace every string value with ``"0"`` and every number with ``0``.

    The result is valid JSON if and only if the payload is, and a log has few distinct results.
    """
    prefix = rf'(?:[^"\-0-9]++|"{_STRING_BODY_PATTERN}"\s*+:)*+'
    value = (
        rf'(?:(?<quote>"){_STRING_BODY_PATTERN}"|{_NUMBER_PATTERN}){_VALUE_END_PATTERN}'
    )
    return regexp_replace(
        payload, rf"\G(?<kept>{prefix}){value}", "${kept}${quote}0${quote}"
    )


def quote_numbers(payload: Column) -> Column:
    """Wrap every number in quotes to preserve its original text."""
    prefix = rf'(?:[^"\-0-9]++|"{_STRING_BODY_PATTERN}")*+'
    return regexp_replace(
        payload, rf"\G({prefix})({_NUMBER_PATTERN}){_VALUE_END_PATTERN}", '$1"$2"'
    )
