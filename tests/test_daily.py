import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from franchise.plans import daily
from franchise.plans.jobs import AS_OF, REPORT_YEAR
from franchise.rules import DEFAULT_RULES
from franchise.sources import history as hist
from franchise.sources.tables import WikiTables, read_table

SMALL = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_backfill_resumes_after_a_stop(spark):
    tables = WikiTables.read(spark, SMALL)
    lines = read_table(spark, SMALL, "history_lines")
    full_root = tempfile.mkdtemp(prefix="run-")
    full = rows(daily.backfill_history(spark, tables, DEFAULT_RULES, lines, full_root + "/h", full_root + "/q",
                                       AS_OF.time()))
    # A stopped run: the published points and the first few gap days are stored.
    root = tempfile.mkdtemp(prefix="run-")
    points = daily.seed_history(spark, lines, root + "/h", root + "/q")
    gaps = hist.history_gaps(points).orderBy("gap_date").limit(5).collect()
    done = [r for r in full if r[0] in {g.gap_date for g in gaps}]
    daily.write_history_days(spark.createDataFrame(done, "as_of_date date, cnt bigint, series string"), root + "/h")
    resumed = rows(daily.backfill_history(spark, tables, DEFAULT_RULES, lines, root + "/h", root + "/q", AS_OF.time()))
    assert resumed == full
    again = rows(daily.backfill_history(spark, tables, DEFAULT_RULES, lines, root + "/h", root + "/q", AS_OF.time()))
    assert again == full
    published = {r.as_of_date: r.cnt for r in hist.parse_history(lines).collect()}
    assert all(published[d] == c for d, c, _ in full if d in published)


def test_daily_refresh_rerun_leaves_the_same_outputs(spark):
    tables = WikiTables.read(spark, SMALL)
    lines = read_table(spark, SMALL, "history_lines")
    root = tempfile.mkdtemp(prefix="run-")
    first = rows(daily.daily_refresh(spark, tables, DEFAULT_RULES, lines, AS_OF, REPORT_YEAR, root))

    def outputs():
        snap = spark.read.option("header", "true").option("sep", "\t").csv(daily.snapshot_folder(root + "/snapshots", AS_OF))
        return (rows(snap), rows(spark.read.parquet(root + "/statistics")), rows(daily.read_history(spark, root + "/history")),
                spark.read.text(root + "/accounts_by_year", wholetext=True).first().value)

    before = outputs()
    second = rows(daily.daily_refresh(spark, tables, DEFAULT_RULES, lines, AS_OF, REPORT_YEAR, root))
    assert first == second and outputs() == before
    history = daily.read_history(spark, root + "/history")
    assert history.where(F.col("as_of_date") == AS_OF.date()).count() == 1
