"""Runs on files as they arrive, and the series restated with past counters."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from franchise.operators import timeline as tl
from franchise.plans import jobs
from franchise.rules import DEFAULT_RULES
from franchise.sources.deliveries import arrival_ranges, with_arrival
from franchise.sources.tables import WikiTables, read_table
from franchise.streaming.nightly import nightly_runs
from support import normalize, run_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [("nightly_runs", "streaming/nightly_runs.sql"),
                                      ("history_restatement", "operators/history_restatement.sql")])
def test_matches_reference_sql(spark, data_root, name, sql, folder):
    got = getattr(jobs, name)(spark, str(data_root / folder)).collect()
    assert normalize(map(tuple, got)) == normalize(run_sql(sql, str(data_root / folder)))


def test_resumed_runs_equal_one_pass(spark, data_root, tmp_path):
    small, run = str(data_root / "sf0.001"), jobs.AS_OF.time()
    tables, files = WikiTables.read(spark, small), read_table(spark, small, "log_files")
    for last in (date(2026, 3, 10), date(2026, 3, 11), date(2026, 12, 1)):
        arrived = files.where(F.col("lf_delivered") <= f"{last:%Y%m%d}054200")
        days = tl.daily_instants(spark, date(2025, 12, 1), last, run)
        resumed = nightly_runs(spark, tables, arrived, DEFAULT_RULES, days, run, str(tmp_path / "state"))
        afresh = nightly_runs(spark, tables, arrived, DEFAULT_RULES, days, run, str(tmp_path / f"{last}"))
        assert normalize(map(tuple, resumed.collect())) == normalize(map(tuple, afresh.collect()))


def test_edits_arrive_with_the_earliest_file_that_holds_them(spark):
    files = [(1, "20260101000000", 10, 30), (2, "20260103000000", 5, 12), (3, "20260102000000", 28, 40), (4, "20260104000000", 50, 50),
             (5, "20251231000000", 9, 8)]
    ranges = arrival_ranges(spark.createDataFrame(files, "lf_id long, lf_delivered string, lf_first_rev long, lf_last_rev long"))
    found = {r.rev_id: r.arrived for r in with_arrival(spark.range(60).toDF("rev_id"), ranges).collect()}
    day = lambda n: datetime(2026, 1, n)
    assert found == {i: day(3) for i in range(5, 10)} | {i: day(1) for i in range(10, 31)} | {i: day(2) for i in range(31, 41)} | {50: day(4)}
