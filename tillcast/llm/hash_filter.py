"""A set of hashes in a bounded number of bits, small enough to go to every task."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_EACH = 16
SMALLEST, LARGEST = 16, 27  # powers of two; the largest filter takes 16 MB
_CHUNK = 15


def _pack(bits: pa.Table) -> pa.Table:
    chunk = np.zeros(1 << _CHUNK, np.uint8)
    chunk[bits["bit"].to_numpy() & ((1 << _CHUNK) - 1)] = 1
    return pa.table({"chunk": bits["chunk"].slice(0, 1), "bits": pa.array([np.packbits(chunk).tobytes()])})


class HashFilter:
    """Tells for sure which hashes are not in the set; a few others may pass as well.

    It grows with the set, but only up to ``LARGEST``. From then on ever more others pass, so
    use it only to spare work, where what passes is examined again.
    """

    def __init__(self, power: int = SMALLEST):
        self.power, self.bits = power, np.zeros(1 << power - 3, np.uint8)

    def add(self, hashes: DataFrame, column: str) -> HashFilter:
        """A new filter that also holds the 64-bit hashes of a stored table. Spark packs the bits."""
        power = min(max(self.power, (hashes.count() * BITS_EACH).bit_length()), LARGEST)
        out, wider = HashFilter(power), np.unpackbits(self.bits)
        out.bits[:] = np.packbits(np.repeat(wider, 1 << power - self.power))
        bit = F.shiftrightunsigned(column, 64 - power).alias("bit")
        chunks = hashes.select(bit).distinct().withColumn("chunk", F.shiftright("bit", _CHUNK))
        width = 1 << _CHUNK - 3
        for r in chunks.groupBy("chunk").applyInArrow(_pack, "chunk long, bits binary").toLocalIterator():
            out.bits[r["chunk"] * width : (r["chunk"] + 1) * width] |= np.frombuffer(r["bits"], np.uint8)
        return out

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash, whether it may be in the set."""
        bit = (hashes >> np.uint64(64 - self.power)).astype(np.int64)
        return (self.bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 > 0


@contextmanager
def shipped(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value for the jobs that run inside the block, then free it everywhere."""
    sent = spark.sparkContext.broadcast(value)
    try:
        yield sent
    finally:
        sent.destroy()
