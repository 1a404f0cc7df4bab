"""Finding the few rows of a large table that can have a partner in a smaller one, without shuffling the large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits for each key, and the most in all (32 MB); with more keys than that more rows are marked in vain, but none is missed.
BITS_A_KEY = 32
MOST_BITS = 1 << 28
_BITMAP = 1 << 15


def mark_known(rows: DataFrame, known: DataFrame, keys: Sequence[str], name: str = "_known") -> DataFrame:
    """``rows`` with a column that is true wherever ``known`` has the same ``keys``, and for about 3 % of the others.

    Every task gets a bitmap of the hashed keys, whose size is limited.  What is
    marked then goes through the exact join, and all other rows need not move.
    ``known`` is read twice, so pass one that is written.
    """
    bits = min(max(BITS_A_KEY * known.count(), _BITMAP), MOST_BITS)
    at = F.pmod(F.xxhash64(*keys), F.lit(bits)) + 1
    bitmaps = known.groupBy(F.bitmap_bucket_number(at).alias("_bitmap")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_bits")
    )
    place = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bitmap", F.bitmap_bucket_number(at)).join(F.broadcast(bitmaps), "_bitmap", "left")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return marked.withColumn(name, F.coalesce(is_set, F.lit(False))).select(*rows.columns, name)
