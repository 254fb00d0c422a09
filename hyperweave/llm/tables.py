"""Small helpers that the corpus operators share: written tables and text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hyperweave.session import scratch_dir

#: A word is a run of characters other than ASCII white space.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    counted = F.size(F.split(inner, WHITE_SPACE))
    return F.when(F.coalesce(inner, F.lit("")) == "", 0).otherwise(counted).cast("long")


def text_slices(column: pa.Array, max_bytes: int = 1_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of rows of about ``max_bytes``.

    Yields (first row, bytes, offsets); a null counts as empty. A single longer
    text comes whole, in a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_string() if pa.types.is_string(column.type) else pa.large_binary())
    rows = len(column)
    if rows == 0:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last
