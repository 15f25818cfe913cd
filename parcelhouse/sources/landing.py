"""Read landed files and validate their rows against the load schema."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.times import iso_date, iso_timestamp
from parcelhouse.session import configure
from parcelhouse.sources import schemas
from parcelhouse.sources.schemas import LOADED_AT, Columns, to_ddl
from parcelhouse.sources.tables import Layout

# Columns of these types arrive as ISO 8601 strings.
_PARSERS = {"timestamp": iso_timestamp, "date": iso_date}


@dataclass(frozen=True)
class Feed:
    """A landing feed's field types and required (non-null) fields."""

    name: str
    fields: Columns
    required: tuple[str, ...]

    @property
    def landed_columns(self) -> dict[str, str]:
        """The landing schema, with timestamps and dates as strings, plus the source file name."""
        columns = {
            name: "string" if data_type in _PARSERS else data_type
            for name, data_type in self.fields.items()
        }
        return columns | {"file_name": "string"}

    @property
    def rejects_layout(self) -> Layout:
        """The rejects table layout: unparsed rows and their validation errors, partitioned by load date."""
        audit_columns = {
            "problems": "array<struct<column_name:string,problem:string>>",
            LOADED_AT: "timestamp",
        }
        return Layout(
            "load_date",
            f"to_date({LOADED_AT})",
            ("file_name",),
            self.landed_columns | audit_columns,
        )


PACKAGE_FEED = Feed(
    "package_drops", schemas.PACKAGE_FIELDS, schemas.REQUIRED_PACKAGE_FIELDS
)
EVENT_FEED = Feed("event_drops", schemas.EVENT_FIELDS, schemas.REQUIRED_EVENT_FIELDS)


def has_landed_files(spark: SparkSession, landing_path: str) -> bool:
    """Return whether a directory, file or glob matches any data files, ignoring markers such as _SUCCESS."""
    try:
        return bool(spark.read.format("binaryFile").load(landing_path).inputFiles())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_landed(spark: SparkSession, landing_path: str, feed: Feed) -> DataFrame:
    """Read the Parquet files at `landing_path` without validating them."""
    return with_file_name(
        configure(spark).read.schema(to_ddl(feed.landed_columns)).parquet(landing_path)
    )


def with_file_name(landed_df: DataFrame) -> DataFrame:
    """Fill null `file_name` values from file metadata. Rows in bundled files keep their original source file name."""
    return landed_df.withColumn(
        "file_name", F.coalesce("file_name", "_metadata.file_name")
    )


def is_valid(feed: Feed) -> Column:
    """Return a predicate for rows with no missing required fields and no unparseable timestamps or dates."""
    return ~reduce(or_, _validation_error_conditions(feed).values())


def parse_valid_rows(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return valid rows with timestamps and dates parsed, keeping the source file name."""
    parsed = {
        name: _PARSERS[data_type](F.col(name))
        for name, data_type in feed.fields.items()
        if data_type in _PARSERS
    }
    return landed_df.filter(is_valid(feed)).withColumns(parsed)


def rejected_rows(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each invalid row once, unparsed, with all its validation errors in `problems`."""
    errors = [
        F.when(
            condition,
            F.struct(
                F.lit(column).alias("column_name"), F.lit(error_type).alias("problem")
            ),
        )
        for (column, error_type), condition in _validation_error_conditions(
            feed
        ).items()
    ]
    return landed_df.filter(~is_valid(feed)).withColumn(
        "problems", F.array_compact(F.array(*errors))
    )


def _validation_error_conditions(feed: Feed) -> dict[tuple[str, str], Column]:
    """Map each possible (column, error type) pair in the feed to the condition that detects it."""
    conditions = {(name, "missing"): F.col(name).isNull() for name in feed.required}
    for name, data_type in feed.fields.items():
        if data_type in _PARSERS:
            conditions[name, "unreadable"] = (
                F.col(name).isNotNull() & _PARSERS[data_type](F.col(name)).isNull()
            )
    return conditions
