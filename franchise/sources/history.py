"""The published daily series as raw page lines.

A valid line is, after trimming surrounding spaces, exactly
``yyyy/MM/dd,N,"grtv"``: a real calendar date, one or more ASCII digits and
the series name in double quotes.  Blank lines and the header
``date,cnt,series`` are layout; every other line is a reject kept for repair.
A day with several valid lines (a rerun) keeps the line furthest down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = "grtv"
HEADER = "date,cnt,series"
_LINE = r'^([0-9]{4}/[0-9]{2}/[0-9]{2}),([0-9]+),"([^"]*)"\z'

VALID, REJECT, LAYOUT = "valid", "reject", "layout"


def classify_history_lines(lines: DataFrame, series: str = SERIES) -> DataFrame:
    """``line_no, line, status, as_of_date, cnt`` for every line."""
    text = F.trim(F.col("line"))
    shaped = text.rlike(_LINE)
    day_text = F.regexp_extract(text, _LINE, 1)
    day = F.to_date(F.try_to_timestamp(day_text, F.lit("yyyy/MM/dd")))
    real_day = day.isNotNull() & (F.date_format(day, "yyyy/MM/dd") == day_text)
    cnt = F.regexp_extract(text, _LINE, 2).try_cast("bigint")
    valid = shaped & real_day & cnt.isNotNull() & (F.regexp_extract(text, _LINE, 3) == series)
    layout = (text == "") | (text == HEADER)
    status = F.when(valid, F.lit(VALID)).when(layout, F.lit(LAYOUT)).otherwise(F.lit(REJECT))
    return lines.select(
        "line_no", "line", status.alias("status"),
        F.when(valid, day).alias("as_of_date"), F.when(valid, cnt).alias("cnt"),
    )


def history_points(classified: DataFrame, series: str = SERIES) -> DataFrame:
    """``as_of_date, cnt, series``: per day, the valid line with the highest line_no."""
    valid = classified.where(F.col("status") == VALID)
    latest = valid.groupBy("as_of_date").agg(F.max_by("cnt", "line_no").alias("cnt"))
    return latest.select("as_of_date", "cnt", F.lit(series).alias("series"))


def history_rejects(classified: DataFrame) -> DataFrame:
    """``line_no, line`` of the lines that are neither valid nor layout."""
    return classified.where(F.col("status") == REJECT).select("line_no", "line")


def parse_history(lines: DataFrame, series: str = SERIES) -> DataFrame:
    return history_points(classify_history_lines(lines, series), series)


def history_gaps(points: DataFrame) -> DataFrame:
    """``gap_date``: days strictly between the first and last point with no point.
    The calendar between the two is one row per day, bounded by the date span."""
    span = points.agg(F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi"))
    days = span.where(F.datediff("hi", "lo") >= 2).select(
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("gap_date")
    )
    return days.join(points.select(F.col("as_of_date").alias("gap_date")), "gap_date", "left_anti")
