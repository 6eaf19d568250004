"""Run vectorized text functions on the executors in chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tidemark.folders import get_shared_folder

ARROW_BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that chunks of short texts are also bounded.
ROW_BYTES = 128


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and limit the Arrow batch size."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    if not (shipped := _shipped_files(spark.sparkContext)):
        folder = get_shared_folder(spark).unique_child("code")
        folder.remove_at_exit()
        archive_uri = folder.write(
            f"{Path(folder.path).name}.zip", _zip_library()
        ).uri()
        spark.sparkContext.addPyFile(archive_uri)
        shipped.append(archive_uri)


@cache
def _shipped_files(context: SparkContext) -> list[str]:
    return []


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``function`` to each text chunk; see :func:`iter_chunks`."""
    prepare_workers(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [function(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )
        # Workers are reused and would otherwise retain their peak memory across later jobs.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(apply_in_chunks, return_type)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` each.

    Individual texts are never split, and nulls become empty strings.
    """
    texts = pc.fill_null(texts, "").cast(pa.string())
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:stop]
