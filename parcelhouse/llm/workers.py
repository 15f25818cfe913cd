"""Helpers for running NumPy and Arrow code on size-limited batches of text inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from parcelhouse.sources.files import Folder
from parcelhouse.sources.scratch import scratch_path

# Intermediate arrays use tens of bytes per byte of text, so this keeps a Python worker near 100 MB.
SLICE_BYTES = 2 * 2**20

# Lower Spark's 64 MB default, since the executor and its Python worker both hold off-heap copies of each batch.
_WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size unless one is already configured."""
    for key, value in _WORKER_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    sc = spark.sparkContext
    if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    staging_dir = scratch_path(spark, _PACKAGE_DIR.name)
    archive_name = f"{staging_dir.rpartition('/')[2]}.zip"
    Folder(spark, staging_dir).publish_bytes(archive_name, archive.getvalue())
    sc.addPyFile(f"{staging_dir}/{archive_name}")
    _prepared_contexts.add(sc)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so all operators read text the same way."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_text_udf(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[pa.StringArray], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF. It receives an array of complete texts and must return one value per text."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield func(texts[row_slice])
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(
        sanitize_text(text)
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `slice_bytes` bytes of `text`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], slice_bytes)
    )


def slice_by_bytes(
    texts: pa.StringArray, slice_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return consecutive row slices of at most `slice_bytes` bytes, excluding their last text. No text is split."""
    text_starts = flatten_bytes(texts)[1][:-1]
    slice_starts = np.flatnonzero(np.diff(text_starts // slice_bytes, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)])]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's concatenated bytes, along with the value offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)
