"""Helpers shared by the corpus operators: row keys and bounded key filters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicsift.session import stored

FILTER_BITS = 1 << 26  # size of a key filter: 8 MB, whatever the number of keys
_PROBES = (0, 19, 38)  # a key has three bits, found from the key shifted by so many
_BLOCK_BITS = 1 << 15  # bits in one value of Spark's bitmap functions


ROW_KEY = "_row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number of its own for every row, as ids may be missing or repeated."""
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "numbered-rows")


def key_filter(keys: DataFrame, column: str = "key") -> np.ndarray:
    """A Bloom filter of fixed size with the values of a bigint column.

    Tasks use it to leave out rows whose key is certainly not among ``keys``; a
    join afterwards removes those let through by chance.  The driver receives at
    most FILTER_BITS / 8 bytes.
    """
    bits = F.array(*[F.shiftrightunsigned(column, n).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1 for n in _PROBES])
    place = F.col("place")
    rows = (
        keys.select(F.explode(bits).alias("place"))
        .select(F.bitmap_bucket_number(place).alias("block"), F.bitmap_bit_position(place).alias("bit"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    size = _BLOCK_BITS // 8
    for row in rows:
        out[(row.block - 1) * size : row.block * size] = np.frombuffer(row.bits, dtype=np.uint8)
    return out


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each uint64 key, whether ``bitmap`` (of :func:`key_filter`) has its bits."""
    found = np.ones(len(keys), dtype=np.uint8)
    for n in _PROBES:
        bit = (keys >> np.uint64(n)) & np.uint64(FILTER_BITS - 1)
        found &= bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)
    return found > 0


def maybe_among(keys: DataFrame, column: str) -> Column:
    """Whether ``column`` of some other table may have one of its values in ``keys``; false is certain.

    Rows left out by it before a join needn't be shuffled.
    """
    bitmap = key_filter(keys.select(F.xxhash64(column).alias("key")))

    def test(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(bitmap, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return F.arrow_udf(test, T.BooleanType())(F.xxhash64(column))
