"""What happens when inputs come in parts, again, or without valid rows."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from franchise.operators.profile import QUARTILES, count_quartiles
from franchise.plans import daily, jobs
from franchise.sources import history
from franchise.sources.tables import WikiTables, read_table
from franchise.streaming import edit_stream as es
from franchise.rules import DEFAULT_RULES


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_streams_read_a_log_of_several_part_files(spark, data_root, tmp_path):
    small = data_root / "sf0.001"
    for table in small.iterdir():
        if table.name != "revision.parquet":
            (tmp_path / table.name).symlink_to(table)
    spark.read.parquet(f"{small}/revision.parquet").repartition(3).write.parquet(f"{tmp_path}/revision.parquet")
    assert rows(jobs.streaming_account_activity(spark, str(tmp_path))) == rows(jobs.account_activity(spark, str(small)))
    assert rows(jobs.streaming_eligibility(spark, str(tmp_path))) == rows(jobs.eligible_accounts(spark, str(small)))


def test_a_replayed_stream_batch_keeps_the_state(spark, data_root, tmp_path):
    """A batch may run again after it was stored, if the stream stopped before noting it."""
    small = str(data_root / "sf0.001")
    tables, log = WikiTables.read(spark, small), read_table(spark, small, "revision")
    for batch_id in (0, 1, 1):
        es.apply_edits(log.where(F.col("rev_id") % 2 == batch_id), batch_id, tables, DEFAULT_RULES, jobs.AS_OF.time(), str(tmp_path))
    assert rows(es.activity_at(spark, tables, DEFAULT_RULES, jobs.AS_OF, str(tmp_path))) == rows(jobs.account_activity(spark, small))


def test_merging_an_older_batch_again_changes_nothing(spark, data_root, tmp_path):
    small = str(data_root / "sf0.001")
    tables, log = WikiTables.read(spark, small), read_table(spark, small, "revision")
    parts = [log.where(F.col("rev_id") % 3 == i) for i in range(3)]
    for batch_id in (1, 2, 3, 1):
        merged = es.merge_activity_batch(spark, parts[batch_id - 1], tables, DEFAULT_RULES, jobs.AS_OF, str(tmp_path / "t"), batch_id)
    assert rows(merged) == rows(jobs.account_activity(spark, small))


def test_a_history_page_without_points_takes_its_first(spark, tmp_path):
    lines = spark.createDataFrame([(1, history.HEADER), (2, '2026/01/01,5,"grtv"\r')], "line_no long, line string")
    assert rows(history.history_rejects(history.classify_history_lines(lines))) == [(2, '2026/01/01,5,"grtv"\r')]
    point = spark.createDataFrame([(date(2026, 1, 2), 7, "grtv")], daily.HISTORY_SCHEMA)
    assert rows(daily.upsert_history(spark, lines, point, f"{tmp_path}/h", f"{tmp_path}/r")) == rows(point)


@pytest.mark.parametrize("n", [50, 53, 67, 80])
def test_approximate_quartiles_are_within_a_hundredth_of_the_rank(spark, n):
    found = count_quartiles(spark.range(1, n + 1).toDF("v"), ["v"], exact=False)["v"]
    for p in QUARTILES:
        assert abs(found[f"p{int(p * 100)}"] - p * n) <= max(0.01 * n, 0.5) and math.isfinite(p)
