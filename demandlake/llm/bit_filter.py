"""Filters of fixed size for keys: they let every known key pass, and few others.

A filter is a row of bits, one set per key. Its size doesn't grow with the
data, so it can be sent to every task. Keys that pass by chance are told apart
later, by the join or count that the filter saves from most rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_BITS = 32768  # what Spark's bitmap functions hold in one value


def bit_filter(keys: DataFrame, bits: int = 1 << 27) -> np.ndarray:
    """The filter of a table with one column of whole numbers, gathered in pages of 4 KB, ``bits`` / 8 bytes in all."""
    at = F.pmod(F.col(keys.columns[0]), F.lit(bits))
    pages = keys.filter(F.col(keys.columns[0]).isNotNull()).groupBy(F.floor(at / PAGE_BITS).cast("int").alias("page")).agg(
        F.bitmap_construct_agg(at % PAGE_BITS).alias("set"))
    filled = np.zeros(bits // 8, dtype=np.uint8)
    for page in pages.toLocalIterator():
        filled[page["page"] * PAGE_BITS // 8:][:PAGE_BITS // 8] = np.frombuffer(page["set"], dtype=np.uint8)
    return filled


def may_hold(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key (64-bit, signed), whether it may be one of the filter's."""
    at = keys.astype(np.int64, copy=False) % (len(filled) * 8)
    return (filled[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def known_rows(batches: Iterator[pa.RecordBatch], column: str, filled: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Only rows whose key may be one of the filter's."""
    for batch in batches:
        yield batch.filter(pa.array(may_hold(filled, batch.column(column).to_numpy(zero_copy_only=False))))
