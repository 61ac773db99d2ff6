"""Find the rows of a large table that hold one of a batch's keys, without
shuffling the table.

The keys set bits in bitmaps, which are broadcast at two bytes a key and 8 MB at
most; a row whose bit isn't set holds none of the keys and is dropped where it is
read. About one row in sixteen passes by chance, more of them beyond four million
keys, so those that are left meet the keys themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.sources.intermediate import stored

BITMAP_BITS = 1 << 15
BITS_PER_KEY = 16
MOST_BITMAPS = 2048


def _bit_is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.call_function("getbit", byte, (position % 8).cast("int")) == 1


def rows_with_keys(table: DataFrame, keys: DataFrame, column: str, exact: bool = True) -> DataFrame:
    """The rows of ``table`` whose ``column`` is among the values of ``keys``. Null
    is no key; repeated keys make no difference.

    If the result meets the keys in a join anyway, ``exact=False`` spares one here:
    the rows that pass by chance stay, and ``keys`` are read twice as they are."""
    keys = keys.select(column).where(F.col(column).isNotNull())
    keys = stored(keys.distinct(), "keys") if exact else keys
    bitmaps = min(keys.count() * BITS_PER_KEY // BITMAP_BITS + 1, MOST_BITMAPS)
    slot = F.pmod(F.xxhash64(column), F.lit(bitmaps * BITMAP_BITS))
    held = keys.select(F.floor(slot / BITMAP_BITS).alias("_bitmap"), (slot % BITMAP_BITS).alias("_at"))
    filters = held.groupBy("_bitmap").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    near = table.withColumn("_bitmap", F.floor(slot / BITMAP_BITS)).join(F.broadcast(filters), "_bitmap")
    near = near.where(_bit_is_set(F.col("_bits"), slot % BITMAP_BITS)).select(*table.columns)
    if not exact:
        return near
    # Keys are distinct, so this is a semi-join; one named so would be moved before the filter.
    return near.join(keys, column).select(*table.columns)
