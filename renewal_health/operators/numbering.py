"""Places of single lines in the order of a whole extract, without sorting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_health.functions.cleaning import customer_key
from renewal_health.session import written

# Line numbers per bitmap, which is the size of Spark's bitmaps.
BLOCK = 4096 * 8


def line_blocks(lines: DataFrame) -> DataFrame:
    """(source, block, present, before): which numbers of each block of line numbers occur,
    and how many lines come before the block.

    `lines` has a column position, a struct of source and number, unique and in input order.
    Bitmaps are merged before the shuffle, and an extract is stored nearly in order, so each
    task passes on one bit for a line. Only one row per block goes through the window.
    """
    number = F.col("position.number")
    blocks = written(lines.groupBy(
        F.col("position.source").alias("source"), F.floor(number / BLOCK).alias("block")).agg(
        F.bitmap_construct_agg(F.pmod(number, F.lit(BLOCK))).alias("present")), "line-blocks")
    earlier = Window.orderBy("source", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("source", "block", F.coalesce(
        F.sum(F.bitmap_count("present")).over(earlier), F.lit(0)).alias("before"))
    return blocks.join(before, ["source", "block"])


def _place_in_block(present: Column, bit: Column) -> Column:
    """How many numbers of a block occur up to and including the one of `bit`."""
    whole = F.floor(bit / 8).cast("int")
    byte = F.conv(F.hex(F.substring(present, whole + 1, F.lit(1))), 16, 10).cast("int")
    up_to = F.call_function("shiftleft", F.lit(2), (bit % 8).cast("int")) - 1
    return F.bitmap_count(F.substring(present, F.lit(1), whole)) + F.bit_count(byte.bitwiseAND(up_to))


def with_invented_ids(lines: DataFrame) -> DataFrame:
    """Lines without a customer_id get one from their place, from 1, among all lines.

    Only these lines look up their place; all others stay where they are.
    """
    missing = F.col("customer_id").isNull() | (F.col("customer_id") == "")
    number = F.col("position.number")
    unnamed = lines.filter(missing).withColumns({
        "source": F.col("position.source"), "block": F.floor(number / BLOCK)})
    place = F.col("before") + _place_in_block(F.col("present"), F.pmod(number, F.lit(BLOCK)))
    named = unnamed.join(line_blocks(lines.select("position")), ["source", "block"]).withColumn(
        "customer_id", customer_key("customer_id", place))
    return lines.filter(~missing).unionByName(named.select(*lines.columns))
