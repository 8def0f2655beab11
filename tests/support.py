"""Test helpers for writing small Parquet tables and comparing query results."""

import json
import math
from collections.abc import Iterator
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from weirline import schemas

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LOG_SCHEMA = pa.schema(
    dict(
        log_offset=pa.int64(),
        record_key=pa.string(),
        payload=pa.string(),
        received_at=_TIMESTAMP_TYPE,
    )
)
TABLE_SCHEMAS = dict.fromkeys(schemas.LOGS, _LOG_SCHEMA) | {
    schemas.MEASUREMENT_HISTORY: pa.schema(
        dict(
            reading_id=pa.int64(),
            code=pa.string(),
            date_measuring=_TIMESTAMP_TYPE,
            type_measuring=pa.string(),
            measuring=pa.float64(),
        )
    ),
    schemas.READING_REVIEWS: pa.schema(
        dict(
            review_id=pa.int64(),
            reading_id=pa.int64(),
            faulty=pa.bool_(),
            reviewed_at=_TIMESTAMP_TYPE,
        )
    ),
    schemas.BROKER_RECORDS: pa.schema(
        [
            ("record_id", pa.int64()),
            ("topic", pa.string()),
            ("partition_id", pa.int32()),
            ("partition_offset", pa.int64()),
            *list(_LOG_SCHEMA)[1:],
        ]
    ),
}
NOON = "2024-04-01T12:00:00Z"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_measurement(
    offset, key, value, label="Q", date=NOON, received=NOON, **overrides
) -> tuple:
    fields = {
        "code": key,
        "date_measuring": date,
        "type_measuring": label,
        "measuring": value,
    }
    return offset, key, json.dumps(fields | overrides), parse_utc(received)


def make_registration(
    offset, code, latitude, longitude, received=NOON, **overrides
) -> tuple:
    fields = {"code": code, "latitude": latitude, "longitude": longitude}
    return offset, None, json.dumps(fields | overrides), parse_utc(received)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each given table. Any other missing tables are created empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(records, schema), data_dir / "unfinished"
            )
            (data_dir / "unfinished").rename(part_file)
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples. Floating-point columns only break ties, as they may differ slightly."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_order = sorted(
        range(table.num_columns), key=lambda n: pa.types.is_floating(table[n].type)
    )
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(row[n] is None, row[n]) for n in column_order]
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = _strip_timezones(df.toArrow())
    expected = _strip_timezones(run_sql(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nshould be\n{expected.schema}"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows of {expected.num_rows}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle exchange in the DataFrame's physical plan."""

    def walk_plan(node) -> Iterator[list[str]]:
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def _strip_timezones(table: pa.Table) -> pa.Table:
    column_types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, column_types)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-7)
    return got == wanted
