"""When each edit of the log arrived, from the list of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from franchise.functions.timestamps import parse_ts14
from franchise.session import broadcast_if_small, reliable_checkpoint

# Blocks that the range of ids is cut into, at most twice as many.
BLOCKS = 1 << 16


def arrival_ranges(files: DataFrame) -> DataFrame:
    """``first, last, arrived``: disjoint ranges of edit ids with the earliest
    delivery of a file that holds them.

    ``files`` has ``lf_delivered, lf_first_rev, lf_last_rev``, both ends included.
    The files' ends cut the ids into ranges, two for each file at most; the list of
    files is short next to the log, so one task numbers the ends.
    """
    files = files.where("lf_first_rev <= lf_last_rev").select(
        F.col("lf_first_rev").alias("first"), (F.col("lf_last_rev") + 1).alias("end"), parse_ts14("lf_delivered").alias("arrived"))
    ends = files.select("first").union(files.select("end")).distinct()
    by_id = Window.orderBy("first")
    cuts = reliable_checkpoint(ends.select("first", F.row_number().over(by_id).alias("n"), (F.lead("first").over(by_id) - 1).alias("last")))
    covered = (files.join(cuts.select("first", F.col("n").alias("start")), "first")
               .join(cuts.select(F.col("first").alias("end"), F.col("n").alias("stop")), "end")
               .select("arrived", F.explode(F.sequence("start", F.col("stop") - 1)).alias("n")))
    return covered.groupBy("n").agg(F.min("arrived").alias("arrived")).join(cuts, "n").select("first", "last", "arrived")


def with_arrival(edits: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``arrived`` to edits with a ``rev_id``; those in no range are left out.

    Ranges are looked up by blocks of ids, so that the join is one on equal keys.
    """
    low, high = ranges.agg(F.min("first"), F.max("last")).first()
    bits = max(((high or 0) - (low or 0)) // BLOCKS, 0).bit_length()
    blocks = ranges.withColumn("block", F.explode(F.sequence(F.shiftright("first", bits), F.shiftright("last", bits))))
    found = edits.where(F.col("rev_id").between(low, high)).withColumn("block", F.shiftright("rev_id", bits)).join(
        broadcast_if_small(blocks), "block")
    return found.where(F.col("rev_id").between(F.col("first"), F.col("last"))).drop("block", "first", "last")
