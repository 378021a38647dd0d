"""Headline numbers of the report and the daily point of the published series."""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from franchise.functions.timestamps import history_date, run_label, ts_literal
from franchise.rules import whole_seconds

SERIES = "grtv"


def epoch_of(as_of: datetime) -> int:
    return calendar.timegm(whole_seconds(as_of).timetuple())


def report_summary(cohort: DataFrame, as_of: datetime, report_year: int) -> DataFrame:
    """One row: ``cnt, epoch, label, registration_unknown, registration_in_year``.
    Registration here is the stored one, not the first-edit fallback."""
    at = ts_literal(as_of)
    return cohort.agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("registration").isNull()).alias("registration_unknown"),
        F.count_if(F.year("registration") == report_year).alias("registration_in_year"),
    ).select(
        "cnt", F.lit(epoch_of(as_of)).cast("bigint").alias("epoch"), run_label(at).alias("label"),
        "registration_unknown", "registration_in_year",
    )


def point_line(as_of_date, cnt, series) -> F.Column:
    """``yyyy/MM/dd,cnt,"series"``, the text form of a history point."""
    return F.format_string('%s,%d,"%s"', history_date(as_of_date), cnt, series)


def daily_point(cohort: DataFrame, as_of: datetime) -> DataFrame:
    """``as_of_date, cnt, series, line``: the point a run adds to the series."""
    day = F.to_date(ts_literal(as_of))
    counted = cohort.agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(
        day.alias("as_of_date"), "cnt", F.lit(SERIES).alias("series"),
        point_line(day, F.col("cnt"), F.lit(SERIES)).alias("line"),
    )
