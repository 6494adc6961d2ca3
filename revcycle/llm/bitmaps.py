"""Set membership in a bitmap of bounded size, small enough to send to every task.

A bitmap may take a stranger for a member but never misses one, so it spares
most rows an exact join without replacing it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def slot(*columns: Column) -> Column:
    """The place of a key in the bitmap."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - BITS)


def collect_bitmap(slots: DataFrame, bits: int = BITS) -> np.ndarray:
    """Mark the places in the frame's only column; the result has 2^bits places (2 MB by default) whatever the rows."""
    place = F.col(slots.columns[0]) + 1  # Spark numbers the pieces of a bitmap from 1
    pieces = (slots.groupBy(F.bitmap_bucket_number(place).alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks")).collect())
    bitmap = np.zeros(1 << bits - 3, dtype=np.uint8)
    for piece in pieces:
        marks = np.frombuffer(piece["marks"], np.uint8)
        bitmap[(piece["piece"] - 1) * len(marks):][:len(marks)] = marks
    return bitmap


def contains(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each place is marked."""
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def likely_members(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose key is among `keys` (one column), and a few others."""
    bitmap = rows.sparkSession.sparkContext.broadcast(collect_bitmap(keys.select(slot(F.col(keys.columns[0])))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("_slot").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(contains(bitmap.value, slots))).drop_columns(["_slot"])
    return rows.withColumn("_slot", slot(F.col(key))).mapInArrow(run, rows.schema)
