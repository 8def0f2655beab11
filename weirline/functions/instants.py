"""UTC timestamp helpers. All use epoch arithmetic and are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    rtrim,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from weirline.functions.numbers import floor_div

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US

# Stricter than Spark's cast, which also accepts a bare date, a zone offset or a space for the "T".
_TIME_OF_DAY_PATTERN = r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?+Z"
_INSTANT_PATTERN = rf"\A\d{{4}}-\d\d-\d\d{_TIME_OF_DAY_PATTERN}\z"

# Matches timestamps that are valid in any year. Leap days need a calendar check and are excluded.
_NON_LEAP_MONTH_DAY_PATTERN = (
    r"(?!02-29|02-30)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|30)|(?:0[13578]|1[02])-31"
)
SIMPLE_INSTANT_PATTERN = (
    rf"\d{{4}}-(?:{_NON_LEAP_MONTH_DAY_PATTERN}){_TIME_OF_DAY_PATTERN}"
)


def parse_epoch_ms(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` to floored epoch milliseconds; null if invalid."""
    return when(text.rlike(_INSTANT_PATTERN), unix_millis(text.try_cast("timestamp")))


def format_instant_ms(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ISO 8601, with three fractional digits unless all are zero."""

    def format_part(unit_ms: int, modulus: int, width: int) -> Column:
        value = pmod(floor_div(epoch_ms, unit_ms), lit(modulus))
        return lpad(value.cast("string"), width, "0")

    fraction = when(epoch_ms % 1000 != 0, concat(lit("."), format_part(1, 1000, 3)))
    return concat(
        date_from_epoch_ms(epoch_ms).cast("string"),
        lit("T"),
        concat_ws(
            ":",
            format_part(HOUR_MS, 24, 2),
            format_part(60_000, 60, 2),
            format_part(1000, 60, 2),
        ),
        coalesce(fraction, lit("")),
        lit("Z"),
    )


def format_instant_us(epoch_us: Column) -> Column:
    """Format epoch microseconds as ISO 8601, with 0, 3 or 6 fractional digits as needed."""
    micros = lpad(pmod(epoch_us, lit(SECOND_US)).cast("string"), 6, "0")
    prefix = rtrim(format_instant_ms(1000 * floor_div(epoch_us, SECOND_US)), lit("Z"))
    with_micros = concat(prefix, lit("."), micros, lit("Z"))
    return when(epoch_us % 1000 != 0, with_micros).otherwise(
        format_instant_ms(floor_div(epoch_us, 1000))
    )


def date_from_epoch_days(days_since_epoch: Column) -> Column:
    return date_from_unix_date(days_since_epoch.cast("int"))


def date_from_epoch_ms(epoch_ms: Column) -> Column:
    return date_from_epoch_days(floor_div(epoch_ms, DAY_MS))


def date_from_epoch_us(epoch_us: Column) -> Column:
    return date_from_epoch_days(floor_div(epoch_us, DAY_US))


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_epoch_us(unix_micros(timestamp))


def truncate_to_hour(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the UTC hour."""
    return timestamp_millis(epoch_ms - pmod(epoch_ms, lit(HOUR_MS)))
