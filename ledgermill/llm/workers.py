"""Helpers for running this package's Python code on executors in chunks of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

import ledgermill
from ledgermill.session import set_defaults
from ledgermill.sources import files
from ledgermill.sources.workspace import get_checkpoint_folder

# Target bytes of text a worker processes at a time. A longer text is not split across chunks.
CHUNK_BYTES = 4 << 20
# The JVM and the Python worker each hold a full Arrow batch in memory, so cap it at just under four chunks.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}

_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to executors as a zip in the shared checkpoint folder, and set the default Arrow batch size."""
    set_defaults(spark, _ARROW_BATCH_CONF)
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    package_root = Path(ledgermill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_root.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_root.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_path = f"{get_checkpoint_folder(spark)}/ledgermill-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _shipped_to.add(sc.applicationId)


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each. The texts must be non-null."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on whitespace and return the distinct words, each word's index into them, and per-text offsets.

    Dictionary encoding lets callers do per-word work only once per distinct word.
    """
    # Arrow's allocator would otherwise retain the memory freed by earlier chunks.
    pa.default_memory_pool().release_unused()
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty string.
    empty_positions = np.flatnonzero(
        word_indices == encoded.dictionary.index("").as_py()
    )
    return (
        encoded.dictionary,
        np.delete(word_indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: Column,
) -> Column:
    """Apply a vectorized function to a non-null text column. The function is broadcast along with any model it holds."""
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                broadcast_func.value(texts[chunk_slice])
                for chunk_slice in chunk_texts(texts)
            ]
            yield pa.concat_arrays(results or [pa.array([], return_type)])

    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and run the model a second time.
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(text)
