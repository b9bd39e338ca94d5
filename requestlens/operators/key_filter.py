"""Drop most rows without a join partner before they are shuffled.

The keys to keep are marked in a bitmap of fixed size, which is broadcast: 8 MB
whatever the number of keys. Rows whose key is not marked have no partner.
With very many keys most rows pass, and the join that follows does the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def keep_possible(rows: DataFrame, column: str, keys: DataFrame, key_column: str) -> DataFrame:
    """The rows whose value may be among the keys: all that are, and a few others."""

    def spot(name: str):
        return F.pmod(F.xxhash64(name), F.lit(BITS)) + 1

    marked = keys.select(spot(key_column).alias("_spot"))
    marked = marked.groupBy(F.bitmap_bucket_number("_spot").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_spot")).alias("_marks")
    )
    at = F.bitmap_bit_position(spot(column))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.join(F.broadcast(marked), (F.bitmap_bucket_number(spot(column)) == F.col("_part")) & found, "left_semi")
