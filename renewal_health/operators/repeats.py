"""Rows whose key may occur more than once, told apart without moving the other rows.

Few lines of an extract share their customer and snapshot date. Only these have to be brought
together, which is far less to shuffle and sort than all lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewal_health.session import written

# Bits per repeated key: one in so many of the other rows is taken for a repeated one.
BITS_PER_KEY = 32
# Words of 64 bits in one row of the lookup table.
WORDS = 64


@dataclass(frozen=True)
class SplitRows:
    """single: rows whose key no other row has. shared: all others, and a few single ones.

    values: the value columns of every row whose key's hash is its own, in `single` or not.
    repeated: the hashes that several rows have.
    """

    single: DataFrame
    shared: DataFrame
    values: DataFrame
    repeated: DataFrame


def split_repeats(rows: DataFrame, key: Sequence[Column | str],
                  values: dict[str, Column] | None = None) -> SplitRows:
    """Split rows by whether another row may have the same key; see SplitRows.

    A hash of each key is counted. Hashes found twice or more set one bit each in a table that
    every task gets, four bytes per repeated key, and looks its rows up in. Rows without a double
    may meet a bit that is set, but no row of a repeated key gets into `single`.
    """
    values = values or {}
    row_hash = F.xxhash64(*key)
    counts = rows.select(row_hash.alias("_hash"), *[v.alias(n) for n, v in values.items()]).groupBy(
        "_hash").agg((F.count("*") > 1).alias("_several"), *[F.max(n).alias(n) for n in values])
    wanted = counts if values else counts.filter("_several")
    counted = written(wanted.select(
        F.when(F.col("_several"), F.col("_hash")).alias("_hash"), *values), "counted-keys")
    repeated = counted.filter("_hash IS NOT NULL").select("_hash")
    blocks = 1 + repeated.count() * BITS_PER_KEY // (64 * WORDS)
    slot = F.pmod("_hash", F.lit(blocks * 64 * WORDS))
    block = F.floor(slot / (64 * WORDS)).alias("_block")
    word = F.pmod(F.shiftright(slot, 6), F.lit(WORDS)).cast("int")
    bit = F.pmod(slot, F.lit(64)).cast("int")
    words = repeated.groupBy(block, word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    table = written(words.groupBy("_block").agg(
        F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_found")).select(
        "_block", F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda i: F.coalesce(
            F.col("_found")[i], F.lit(0).cast("long"))).alias("_words")), "repeated-keys")
    marked = rows.withColumn("_hash", row_hash).withColumn("_block", block).join(
        F.broadcast(table), "_block", "left")
    found = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    return SplitRows(marked.filter(~found).select(*rows.columns),
                     marked.filter(found).select(*rows.columns),
                     counted.filter("_hash IS NULL").select(*values), repeated)
