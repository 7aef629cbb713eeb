"""Joins: the stats-to-deals match, a guarded many-to-one join and a small lookup.

Neither side of the stats-to-deals join is broadcast by hand: both grow with
the data. Spark picks the strategy, and adaptive execution switches to a
broadcast only when a side's measured runtime size is under its threshold,
and splits skewed partitions (a hot name) when skew-join handling is on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast without a shuffle; larger tables use a normal join.
BROADCAST_MAX_ROWS = 100_000
# Bits in one value of Spark's bitmap functions, in the pieces it is cut into, and the most that are broadcast (32 MB).
BITMAP_BITS = 1 << 15
PIECE_BITS = 1 << 11
MATCH_BITS = 1 << 28


def join_stats_deals(left: DataFrame, right: DataFrame, left_on: Sequence[str],
                     right_on: Sequence[str], drop_right: Sequence[str] = ()) -> DataFrame:
    """Inner equi-join; every matching pair is a row and NULL keys never match.

    Names compare exactly (case, spaces and Unicode form all matter).
    ``drop_right`` removes right-hand columns that duplicate left keys.
    """
    of = lambda side, c: F.col(f"{side}.`{c}`")
    cond = [of("l", a) == of("r", b) for a, b in zip(left_on, right_on)]
    joined = left.alias("l").join(right.alias("r"), cond, "inner")
    return joined.select(*[of("l", c) for c in left.columns], *[of("r", c) for c in right.columns if c not in drop_right])


def possible_matches(df: DataFrame, on: Sequence[str], keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``on`` columns may equal a row of ``keys`` (same types, in the same order).

    Every row with an equal is kept, and a few others by chance: the join that
    follows decides. The keys are broadcast as a bitmap of their hashes, so rows
    without a match are dropped before they are shuffled. The bitmap grows with
    the keys up to ``MATCH_BITS``; more keys than that only let more rows through.
    """
    bits = max(BITMAP_BITS, min(MATCH_BITS, 1 << (16 * keys.count()).bit_length()))
    hashed = lambda cols: F.xxhash64(*cols).bitwiseAND(F.lit(bits - 1))
    split = lambda h, size: (F.shiftright(h, size.bit_length() - 1), h.bitwiseAND(F.lit(size - 1)))
    bitmap, place = split(hashed(keys.columns), BITMAP_BITS)
    maps = (keys.select(bitmap.alias("_map"), place.alias("_place")).repartition("_map")
            .groupBy("_map").agg(F.bitmap_construct_agg("_place").alias("_all")))
    # Every look-up copies the bits it looks into, so whole bitmaps would be slow.
    pieces = BITMAP_BITS // PIECE_BITS
    cut = (maps.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
           .select((F.col("_map") * pieces + F.col("_i")).alias("_piece"),
                   F.substring("_all", F.col("_i") * (PIECE_BITS // 8) + 1, F.lit(PIECE_BITS // 8)).alias("_bits")))
    piece, bit = split(hashed(on), PIECE_BITS)
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return df.join(F.broadcast(cut), (piece == F.col("_piece")) & is_set, "left_semi")


def join_many_to_one(left: DataFrame, right: DataFrame, on: Sequence[str],
                     how: str = "left") -> DataFrame:
    """Left join that fails the job when a right-hand key appears twice.

    The duplicate check is a filter with ``raise_error`` on the right side's
    key counts, so it cannot be optimised away and costs one aggregation of the
    right side only.
    """
    on = list(on)
    counted = right.groupBy(*on).agg(F.count("*").alias("_dups"))
    guard = counted.where(F.when(F.col("_dups") > 1, F.raise_error(
        F.lit(f"join_many_to_one: duplicate right-hand key on {on}"))).otherwise(F.lit(True)))
    checked = right.join(guard.select(*on), on, "left_semi")
    return left.join(checked, on, how)


def lookup_by_key(df: DataFrame, key: str, table: DataFrame, table_key: str,
                  out: Sequence[str], max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach ``out`` columns of a lookup table; an unknown key gives NULL.

    The table is broadcast only after its row count is checked against
    ``max_rows``; a larger table goes through a normal (adaptive) join.
    """
    small = table.select(F.col(table_key).alias("_lk"), *out)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return df.join(small, F.col(key) == F.col("_lk"), "left").drop("_lk")
