from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from franchise.functions.timestamps import parse_optional_ts14, recent_cutoff, tenure_cutoff, ts_literal
from franchise.rules import CALENDAR, DEFAULT_RULES, Rules


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_fixed_cutoffs(spark):
    at = ts_literal(datetime(2024, 4, 30, 5, 42))
    assert one(spark, recent_cutoff(at, DEFAULT_RULES)) == datetime(2023, 5, 1, 5, 42)
    assert one(spark, tenure_cutoff(at, DEFAULT_RULES)) == datetime(2024, 3, 1, 5, 42)


@pytest.mark.parametrize("as_of,recent,tenure", [
    (datetime(2023, 4, 30, 5, 42), datetime(2022, 4, 30, 5, 42), datetime(2023, 2, 28, 23, 59, 59)),
    (datetime(2024, 2, 29, 5, 42), datetime(2023, 2, 28, 23, 59, 59), datetime(2023, 12, 29, 5, 42)),
    (datetime(2024, 3, 31, 5, 42), datetime(2023, 3, 31, 5, 42), datetime(2024, 1, 31, 5, 42)),
    (datetime(2024, 1, 15, 0, 0), datetime(2023, 1, 15, 0, 0), datetime(2023, 11, 15, 0, 0)),
])
def test_calendar_cutoffs(spark, as_of, recent, tenure):
    rules = DEFAULT_RULES.with_(cutoff_mode=CALENDAR)
    at = ts_literal(as_of)
    assert one(spark, recent_cutoff(at, rules)) == recent
    assert one(spark, tenure_cutoff(at, rules)) == tenure


def test_calendar_cutoff_agrees_with_digit_comparison(spark):
    """The literal rule splices digits (30 April minus two months gives
    "30 February"); compared as numbers, that lies after all of February.
    For every day of 2023 and 2024, seconds around the cutoff compare the
    same way against the spliced number and the cutoff instant."""
    rules = DEFAULT_RULES.with_(cutoff_mode=CALENDAR)
    days = spark.sql("SELECT explode(sequence(DATE'2023-01-01', DATE'2024-12-31')) AS d").select(
        F.make_timestamp_ntz(F.year("d"), F.month("d"), F.dayofmonth("d"), F.lit(5), F.lit(42), F.lit(0)).alias("t")
    )
    one_second = timedelta(seconds=1)
    for r in days.select("t", tenure_cutoff(F.col("t"), rules).alias("c")).collect():
        y, m = r.t.year, r.t.month - 2
        if m < 1:
            m, y = m + 12, y - 1
        spliced = int(f"{y:04d}{m:02d}{r.t:%d%H%M%S}")
        start_of_day = r.c.replace(hour=0, minute=0, second=0)
        probes = [r.c - one_second, r.c, r.c + one_second, start_of_day, start_of_day + timedelta(days=1),
                  r.c.replace(hour=5, minute=42, second=0), r.c.replace(hour=23, minute=59, second=59)]
        for probe in probes:
            assert (int(f"{probe:%Y%m%d%H%M%S}") <= spliced) == (probe <= r.c), (r.t, probe)


def test_parse_missing_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("20230131120000",)], "s string")
    got = [r.v for r in df.select(parse_optional_ts14("s").alias("v")).collect()]
    assert got == [None, None, datetime(2023, 1, 31, 12)]


@pytest.mark.parametrize("bad", ["20230230120000", "2023013112000", "2023-01-31 12:00"])
def test_parse_invalid_raises(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string")
    with pytest.raises(Exception):
        df.select(parse_optional_ts14("s")).collect()


def test_rules_reject_zero_thresholds():
    with pytest.raises(ValueError):
        Rules(min_total=0)
