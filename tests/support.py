"""Test data builders and assertion helpers. All IDs, names and contact details here are synthetic."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from parcelhouse.sources import schemas
from parcelhouse.sources.landing import EVENT_FEED, PACKAGE_FEED
from parcelhouse.sources.tables import Table, Version
from parcelhouse.statements import PACKAGE_DIR, load_statements

SQL_STATEMENTS = load_statements(PACKAGE_DIR)

# Snapshots store weather data only as raw API responses.
INPUT_SCHEMAS = {
    name: columns for name, columns in schemas.RAW_TABLES.items() if name != "weather"
} | {
    "package_drops": PACKAGE_FEED.landed_columns,
    "event_drops": EVENT_FEED.landed_columns,
    "tracking_messages": schemas.TRACKING_MESSAGES,
}

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Rows = list[dict]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(rows: Iterable[Mapping], schema: schemas.Columns) -> pa.Table:
    """Create an Arrow table with the given schema. Missing values are null; timestamps and dates may be ISO strings."""
    parsers = {"timestamp": at, "date": date.fromisoformat}

    def parse_value(value: object, dtype: str) -> object:
        return (
            parsers[dtype](value)
            if dtype in parsers and isinstance(value, str)
            else value
        )

    records = [
        {name: parse_value(row.get(name), dtype) for name, dtype in schema.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: schemas.Columns | str
) -> DataFrame:
    """Create a DataFrame with an explicit schema or the schema of the named input table."""
    return spark.createDataFrame(
        create_arrow_table(
            rows, INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
        )
    )


def write_input_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, INPUT_SCHEMAS[table_name]), path)


class Snapshot:
    """A directory containing all input tables, also queryable with DuckDB."""

    def __init__(self, path: str | Path):
        self.path = str(path)

    @classmethod
    def write(cls, output_dir: Path, **tables: Rows) -> "Snapshot":
        for name in INPUT_SCHEMAS:
            write_input_table(
                output_dir / f"{name}.parquet", name, tables.get(name, [])
            )
        return cls(output_dir)

    def expected(self, name: str, **table_overrides: Rows) -> Rows:
        """Return the rows of the named SQL statement or input table, applying any table overrides."""
        return self.run_sql(
            SQL_STATEMENTS.get(name, f"SELECT * FROM {name}"), **table_overrides
        )

    def run_sql(self, text: str, **table_overrides: Rows) -> Rows:
        with duckdb.connect() as conn:
            conn.execute("SET TimeZone = 'UTC'")
            for name, schema in INPUT_SCHEMAS.items():
                if name in table_overrides:
                    conn.register(
                        name, create_arrow_table(table_overrides[name], schema)
                    )
                else:
                    conn.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            return conn.sql(text).to_arrow_table().to_pylist()


def collect_rows(result: DataFrame | Rows) -> Rows:
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def index_by_key(result: DataFrame | Rows, *key_cols: str) -> dict:
    """Index rows by key, using a tuple for composite keys, and assert that the keys are unique."""
    rows = collect_rows(result)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} repeats"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | Rows, expected: DataFrame | Rows, tolerance: float = 1e-9
) -> None:
    """Assert that column names, column order and rows (including duplicates) match, ignoring row order."""

    def sort_key(row: dict) -> list[str]:
        non_float_values = [
            str(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values + [
            f"{value:.6g}" for value in row.values() if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return str(left) == str(right) or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not values_match(row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"{differences} in the row that starts with {list(row.values())[:3]}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(table_name: str) -> Iterator[None]:
    """Inject a failure between writing and publishing the named table, and assert that the block raises it."""
    original_publish = Table._publish

    def publish_or_fail(table: Table, version: Version) -> Table:
        if table.path.endswith(f"/{table_name}"):
            raise SimulatedJobFailure(f"killed at {table_name}")
        return original_publish(table, version)

    with patch.object(Table, "_publish", publish_or_fail), pytest.raises(
        Exception, match=f"killed at {table_name}"
    ):
        yield


@contextmanager
def days_read(path: str) -> Iterator[set[str]]:
    """Yield a set that records the date partitions the block reads from the table at `path`."""
    original_read, partition_dates = Table.read, set()

    def read_spy(table: Table, *args: object, **kwargs: object) -> DataFrame:
        df = original_read(table, *args, **kwargs)
        if table.path == path:
            partition_dates.update(
                Path(file).parent.name.partition("=")[2] for file in df.inputFiles()
            )
        return df

    with patch.object(Table, "read", read_spy):
        yield partition_dates


def package(package_id: str | None, **changes: object) -> dict:
    return {
        "package_id": package_id,
        "tracking_number": "T1",
        "sender_customer_id": "C1",
        "recipient_customer_id": "C2",
        "origin_location_id": "L1",
        "destination_location_id": "L2",
        "weight_lbs": 5.5,
        "length_in": 10.0,
        "width_in": 8.0,
        "height_in": 6.0,
        "volume_cubic_in": 480.0,
        "service_type": "ground",
        "created_at": "2024-12-10T10:00:00",
        "estimated_delivery_date": "2024-12-15",
        "actual_delivery_date": "2024-12-14",
        "status": "delivered",
        "shipping_cost": 12.5,
        "_loaded_at": "2024-12-20T06:00:00",
    } | changes


def make_scan_event(
    event_id: str | None,
    package_id: str | None,
    event_type: str | None,
    time: str | None,
    **changes,
) -> dict:
    return {
        "event_id": event_id,
        "package_id": package_id,
        "location_id": "L1",
        "event_type": event_type,
        "event_timestamp": time,
        "_loaded_at": "2024-12-20T06:00:00",
    } | changes


def customer(customer_id: str, **changes: object) -> dict:
    return {
        "customer_id": customer_id,
        "customer_type": "business",
        "name": "Test Company",
        "address_state": "AA",
        "created_at": "2023-01-01T00:00:00",
        "tier": "gold",
        "is_active": True,
        "_loaded_at": "2024-06-01T00:00:00",
    } | changes


def location(location_id: str, **changes: object) -> dict:
    return {
        "location_id": location_id,
        "location_type": "hub",
        "city": "Testville",
        "state": "AA",
        "latitude": 35.0,
        "longitude": -90.0,
        "region": "south",
        "is_active": True,
        "_loaded_at": "2024-06-01T00:00:00",
    } | changes


def message(message_id: int, publish_time: str, payload: Mapping | str | None) -> dict:
    text = json.dumps(payload) if isinstance(payload, Mapping) else payload
    return {"message_id": message_id, "publish_time": publish_time, "payload": text}


def make_weather_response(
    location_id: str, request_date: str, daily: Mapping | None = None, **changes: object
) -> dict:
    return {
        "location_id": location_id,
        "request_date": request_date,
        "fetched_at": f"{request_date}T05:00:00",
        "http_status": 200,
        "body": json.dumps({"daily": daily}),
    } | changes
