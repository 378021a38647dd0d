import os
from datetime import date, datetime
from pathlib import Path

import pytest

from fixtures import boundary_tables
from franchise.operators import eligibility as elig
from franchise.operators import timeline as tl
from franchise.rules import CALENDAR, DEFAULT_RULES
from franchise.sources.tables import WikiTables

RUN = datetime(2026, 12, 1, 5, 42).time()
SMALL = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def point_in_time_size(tables, rules, day):
    t = datetime.combine(day, RUN)
    return elig.eligible_accounts(tables, rules, t, until=t).count()


@pytest.mark.parametrize("rules", [DEFAULT_RULES, DEFAULT_RULES.with_(cutoff_mode=CALENDAR)], ids=["fixed", "calendar"])
def test_series_equals_point_in_time_cohorts(spark, rules):
    tables = WikiTables.read(spark, SMALL)
    instants = tl.daily_instants(spark, date(2025, 12, 1), date(2026, 12, 1), RUN)
    sizes = {r.as_of_date: r.cnt for r in tl.cohort_size_series(tables, rules, instants, RUN).collect()}
    assert len(sizes) == 366
    for day in (date(2025, 12, 1), date(2026, 2, 28), date(2026, 4, 30), date(2026, 10, 2), date(2026, 12, 1)):
        assert sizes[day] == point_in_time_size(tables, rules, day), day


def test_boundary_accounts_over_time(spark):
    tables, _ = boundary_tables(spark)
    instants = tl.daily_instants(spark, date(2024, 2, 25), date(2024, 5, 5), RUN)
    got = {r.as_of_date: r.cnt for r in tl.cohort_size_series(tables, DEFAULT_RULES, instants, RUN).collect()}
    for day in (date(2024, 2, 25), date(2024, 3, 31), date(2024, 4, 1), date(2024, 4, 30), date(2024, 5, 5)):
        assert got[day] == point_in_time_size(tables, DEFAULT_RULES, day), day


def test_spans_sum_to_series_and_changes_balance(spark):
    tables = WikiTables.read(spark, SMALL)
    instants = tl.daily_instants(spark, date(2025, 12, 1), date(2026, 12, 1), RUN)
    series = tl.cohort_size_series(tables, DEFAULT_RULES, instants, RUN)
    spans = tl.eligibility_spans(tables, DEFAULT_RULES, instants, RUN)
    assert spans.agg({"days": "sum"}).first()[0] == series.agg({"cnt": "sum"}).first()[0]
    before, after = datetime(2026, 11, 1, 5, 42), datetime(2026, 12, 1, 5, 42)
    changes = {r.direction: r["count"] for r in tl.cohort_changes(tables, DEFAULT_RULES, before, after)
               .groupBy("direction").count().collect()}
    a = point_in_time_size(tables, DEFAULT_RULES, before.date())
    b = point_in_time_size(tables, DEFAULT_RULES, after.date())
    assert b == a + changes.get("joined", 0) - changes.get("left", 0)


def test_sparse_instants(spark):
    tables = WikiTables.read(spark, SMALL)
    days = [date(2020, 1, 1), date(2023, 7, 15), date(2026, 12, 1)]
    dates = spark.createDataFrame([(d,) for d in days], "as_of_date date")
    instants = tl.instants_for_dates(dates, RUN)
    got = {r.as_of_date: r.cnt for r in tl.cohort_size_series(tables, DEFAULT_RULES, instants, RUN).collect()}
    assert got == {d: point_in_time_size(tables, DEFAULT_RULES, d) for d in days}


def test_turnover_balances_and_matches_changes(spark):
    tables = WikiTables.read(spark, SMALL)
    days = [date(2026, 10, 1), date(2026, 11, 1), date(2026, 12, 1)]
    instants = tl.instants_for_dates(spark.createDataFrame([(d,) for d in days], "as_of_date date"), RUN)
    rows = sorted(tl.cohort_turnover(tables, DEFAULT_RULES, instants, RUN).collect())
    assert [r.cnt for r in rows] == [point_in_time_size(tables, DEFAULT_RULES, d) for d in days]
    for prev, cur in zip(rows, rows[1:]):
        assert cur.cnt == prev.cnt + cur.joined - cur.left
    changes = {r.direction: r["count"] for r in tl.cohort_changes(
        tables, DEFAULT_RULES, datetime.combine(days[1], RUN), datetime.combine(days[2], RUN)
    ).groupBy("direction").count().collect()}
    assert (rows[2].joined, rows[2].left) == (changes.get("joined", 0), changes.get("left", 0))


def test_rule_cutoffs_for_a_short_month(spark):
    instants = tl.instants_for_dates(spark.createDataFrame([(date(2026, 4, 30),)], "as_of_date date"), RUN)
    r = tl.rule_cutoffs(instants).first()
    assert r.tenure_calendar_digits == "20260228235959" and r.recent_calendar_digits == "20250430054200"
    assert r.recent_fixed_digits == "20250430054200" and r.tenure_fixed_digits == "20260301054200"
