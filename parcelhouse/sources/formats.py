"""Lossless export and import for Parquet, CSV and JSON."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.functions.times import EXACT_TIME_FORMAT
from parcelhouse.session import configure
from parcelhouse.sources.schemas import Columns, to_ddl

_TEXT_OPTIONS = {"timestampFormat": EXACT_TIME_FORMAT, "mode": "FAILFAST"}

# RFC 4180 CSV with whitespace preserved. Nulls are written as empty fields, and empty strings are quoted.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value (NUL), the parser would drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": _TEXT_OPTIONS | _CSV_OPTIONS,
    "json": _TEXT_OPTIONS,
}


def export(rows: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame to a new directory. Fail rather than overwrite if the path already exists."""
    rows.write.options(**get_format_options(file_format)).format(file_format).save(path)


def read_export(
    spark: SparkSession, path: str, file_format: str, columns: Columns
) -> DataFrame:
    """Read an export with an explicit schema. Malformed records raise an error instead of being read as nulls."""
    options = get_format_options(file_format)
    if file_format == "csv":
        # Spark reads any string equal to nullValue as null, even if quoted, so use a sentinel absent from the data.
        options = options | {"nullValue": uuid4().hex}
    return (
        configure(spark)
        .read.schema(to_ddl(columns))
        .options(**options)
        .format(file_format)
        .load(path)
    )


def get_format_options(file_format: str) -> dict[str, object]:
    """Return the reader and writer options for a format. Raise ValueError if it is unsupported."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"The format must be one of {', '.join(FORMAT_OPTIONS)}, not {file_format!r}."
        )
    return FORMAT_OPTIONS[file_format]
