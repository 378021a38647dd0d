import os
import tempfile
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from franchise.operators import timeline as tl
from franchise.operators.activity import account_activity
from franchise.operators.eligibility import eligible_accounts
from franchise.plans.jobs import AS_OF
from franchise.rules import DEFAULT_RULES
from franchise.sources.tables import WikiTables, read_table
from franchise.streaming import edit_stream as es

SMALL = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_stream_in_batches_with_restart_equals_batch(spark):
    """The log arrives as three files; the middle one repeats rows of the
    first.  The query stops after two files and resumes for the third."""
    tables = WikiTables.read(spark, SMALL)
    revision = read_table(spark, SMALL, "revision").select("*", "_metadata.row_index")
    n = revision.count()
    cols = [c for c in revision.columns if c != "row_index"]
    src = tempfile.mkdtemp(prefix="run-")
    parts = [
        revision.where(F.col("row_index") < n // 3),
        revision.where((F.col("row_index") >= n // 3) & (F.col("row_index") < 2 * n // 3))
        .unionByName(revision.where(F.col("row_index") < 50)),
        revision.where(F.col("row_index") >= 2 * n // 3),
    ]
    work = tempfile.mkdtemp(prefix="run-")
    for i, part in enumerate(parts[:2]):
        part.select(*cols).coalesce(1).write.parquet(f"{work}/tmp{i}")
        (Path(f"{work}/tmp{i}").glob("part-*.parquet").__next__()).rename(f"{src}/revision-{i}.parquet")
    stream = es.revision_stream(spark, src, files_per_trigger=1)
    es.stream_account_activity(spark, stream, tables, DEFAULT_RULES, AS_OF, work + "/table", work + "/ckpt")
    parts[2].select(*cols).coalesce(1).write.parquet(f"{work}/tmp2")
    next(Path(f"{work}/tmp2").glob("part-*.parquet")).rename(f"{src}/revision-2.parquet")
    stream = es.revision_stream(spark, src, files_per_trigger=1)
    got = es.stream_account_activity(spark, stream, tables, DEFAULT_RULES, AS_OF, work + "/table", work + "/ckpt")
    assert rows(got) == rows(account_activity(tables, DEFAULT_RULES, AS_OF))


def test_stream_of_daily_sizes_with_late_edits_equals_batch(spark):
    """Late edits (old timestamps) arrive in the second file and must update
    the sizes of days already reported."""
    tables = WikiTables.read(spark, SMALL)
    revision = read_table(spark, SMALL, "revision")
    late = F.col("rev_timestamp") < "20260601000000"
    src = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    for i, part in enumerate([revision.where(~late), revision.where(late)]):
        part.coalesce(1).write.parquet(f"{work}/tmp{i}")
        next(Path(f"{work}/tmp{i}").glob("part-*.parquet")).rename(f"{src}/revision-{i}.parquet")
    run = AS_OF.time()
    instants = tl.daily_instants(spark, date(2026, 5, 1), date(2026, 12, 1), run)
    got = es.stream_cohort_size(spark, es.revision_stream(spark, src, files_per_trigger=1), tables, DEFAULT_RULES, instants, run,
                                work + "/table", work + "/ckpt")
    want = tl.cohort_size_series(tables, DEFAULT_RULES, instants, run)
    assert rows(got) == rows(want)


def test_merges_in_three_batches_equal_batch(spark, tmp_path):
    tables = WikiTables.read(spark, SMALL)
    revision = read_table(spark, SMALL, "revision").select("*", "_metadata.row_index")
    n = revision.count()
    cols = [c for c in revision.columns if c != "row_index"]
    thirds = [revision.where((F.col("row_index") >= k * n // 3) & (F.col("row_index") < (k + 1) * n // 3)).select(*cols)
              for k in range(3)]
    table = str(tmp_path)
    for k, part in enumerate(thirds, start=1):
        # The second third repeats edits of the first.
        batch = part.unionByName(thirds[0].limit(40)) if k == 2 else part
        got = es.merge_activity_batch(spark, batch, tables, DEFAULT_RULES, AS_OF, table, k)
    assert rows(got) == rows(account_activity(tables, DEFAULT_RULES, AS_OF))
    again = es.merge_activity_batch(spark, thirds[2], tables, DEFAULT_RULES, AS_OF, table, 3)
    assert rows(again) == rows(got)


def deliver(spark, log, folder, work, number):
    """Put a part of the log into the stream's folder as one file."""
    log.coalesce(1).write.parquet(f"{work}/delivery-{number}")
    next(Path(f"{work}/delivery-{number}").glob("part-*.parquet")).rename(f"{folder}/revision-{number}.parquet")


@pytest.fixture
def deliveries(spark, tmp_path):
    """A log in two files: the second holds the edits of the last months, late and
    repeated ones."""
    log = read_table(spark, SMALL, "revision")
    later = (F.col("rev_timestamp") > "20260601054200") | (F.col("rev_id") % 10 == 0)
    (tmp_path / "log").mkdir()
    parts = [log.where(~later), log.where(later | (F.col("rev_id") % 7 == 0))]
    return parts, lambda i: deliver(spark, parts[i], tmp_path / "log", tmp_path, i), str(tmp_path)


def test_a_later_run_applies_its_own_cutoffs(spark, deliveries):
    parts, arrive, work = deliveries
    tables = WikiTables.read(spark, SMALL)
    for i, as_of in enumerate([datetime(2026, 6, 1, 5, 42), AS_OF]):
        arrive(i)
        stream = es.revision_stream(spark, f"{work}/log")
        cohort = es.stream_eligibility(spark, stream, tables, DEFAULT_RULES, as_of, f"{work}/state", f"{work}/checkpoint")
        merged = es.merge_activity_batch(spark, parts[i], tables, DEFAULT_RULES, as_of, f"{work}/merged", i)
        arrived = tables.with_revision(parts[0] if i == 0 else parts[0].unionByName(parts[1]))
        assert rows(cohort) == rows(eligible_accounts(arrived, DEFAULT_RULES, as_of))
        assert rows(merged) == rows(account_activity(arrived, DEFAULT_RULES, as_of))
    assert rows(es.activity_at(spark, tables, DEFAULT_RULES, AS_OF, f"{work}/state")) == rows(merged)
    with pytest.raises(ValueError, match="belongs to runs at 054200"):
        es.activity_at(spark, tables, DEFAULT_RULES, AS_OF.replace(hour=6), f"{work}/state")


def test_a_later_run_adds_days_and_corrects_old_ones(spark, deliveries):
    parts, arrive, work = deliveries
    tables = WikiTables.read(spark, SMALL)
    run = AS_OF.time()
    for i, last in enumerate([date(2026, 8, 1), date(2026, 12, 1)]):
        arrive(i)
        days = tl.daily_instants(spark, date(2026, 3, 1), last, run)
        sizes = es.stream_cohort_size(spark, es.revision_stream(spark, f"{work}/log"), tables, DEFAULT_RULES, days, run,
                                      f"{work}/state", f"{work}/checkpoint")
        arrived = tables.with_revision(parts[0] if i == 0 else parts[0].unionByName(parts[1]))
        assert rows(sizes) == rows(tl.cohort_size_series(arrived, DEFAULT_RULES, days, run))
    # Fewer accounts qualify now, so sizes already stored must not be reused.
    fewer = replace(tables, account=tables.account.where("user_id % 3 != 0"))
    sizes = es.stream_cohort_size(spark, es.revision_stream(spark, f"{work}/log"), fewer, DEFAULT_RULES, days, run,
                                  f"{work}/state", f"{work}/checkpoint")
    assert rows(sizes) == rows(tl.cohort_size_series(fewer, DEFAULT_RULES, days, run))
