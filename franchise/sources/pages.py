"""Published text pages: chart data as ``key,cnt,"series"`` lines.

A page is a folder of text files whose numbers give their order.  Short pages have
one file; a long one is sorted in ranges and written by many tasks.  Writing
replaces the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from franchise.session import reliable_checkpoint


def chart_lines(chart: DataFrame, key: str, header: str) -> DataFrame:
    """``pos, line``: the header, then ``<key>,<cnt>,"<series>"`` in key order."""
    body = chart.select(
        F.col(key).cast("long").alias("pos"),
        F.format_string('%d,%d,"%s"', F.col(key), F.col("cnt"), F.col("series")).alias("line"),
    )
    head = chart.sparkSession.createDataFrame([(None, header)], "pos bigint, line string")
    return head.unionByName(body)


def write_page(lines: DataFrame, folder: str, order: Column | str = "pos", files: int | None = None) -> str:
    """Write ``lines`` ordered by ``order``, nulls first, into ``files`` text files
    or, by default, as many as their size asks for."""
    by = F.col(order).asc_nulls_first() if isinstance(order, str) else order
    ranges = lines.repartitionByRange(by) if files is None else lines.repartitionByRange(files, by)
    ranges.sortWithinPartitions(by).select("line").write.mode("overwrite").text(folder)
    return folder


def read_page(spark: SparkSession, folder: str) -> DataFrame:
    """``line_no, line`` with line numbers from 1, in file order.

    Lines are numbered within each piece of a file that one task reads; the pieces'
    sizes, a short list, then give the number of each one's first line."""
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    # Ids rise by one from line to line of a piece.
    lines = reliable_checkpoint(spark.read.text(folder).select(
        F.col("value").alias("line"), number.alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("id")))
    before = Window.orderBy("file", "piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("file", "piece").agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        "file", "piece", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(F.broadcast(pieces), ["file", "piece"]).select((F.col("id") + F.col("shift")).alias("line_no"), "line")
