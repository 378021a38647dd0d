"""Publishing jobs leave one output however often they run."""

import random
from datetime import date

import pytest

from franchise.operators import activity as act
from franchise.operators import timeline as tl
from franchise.plans import jobs
from franchise.rules import DEFAULT_RULES
from franchise.session import job_folder
from franchise.sources.tables import WikiTables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["cohort_snapshot_write", "statistics_table", "year_series_publish", "editcount_series_publish",
                                  "streaming_account_activity", "streaming_cohort_size", "history_backfill"])
def test_a_rerun_gives_the_same_rows(spark, data_root, name):
    job, small = getattr(jobs, name), str(data_root / "sf0.001")
    assert rows(job(spark, small)) == rows(job(spark, small))


def test_inputs_have_folders_of_their_own(spark):
    assert job_folder(spark, "daily_refresh", "/data/a/") == job_folder(spark, "daily_refresh", "/data/a")
    assert job_folder(spark, "daily_refresh", "/data/a") != job_folder(spark, "daily_refresh", "/data/b")


def test_count_pages_hold_the_distributions(spark, data_root):
    small = str(data_root / "sf0.001")
    pages = jobs.editcount_series_publish(spark, small).collect()
    charts = {"user_editcount": jobs.accounts_by_editcount, "user_editcount_ns0_all_time": jobs.accounts_by_lifetime_edits,
              "user_editcount_ns0_last_year": jobs.accounts_by_recent_edits}
    for series, chart in charts.items():
        lines = [r.line for r in sorted(pages, key=lambda r: r.line_no) if r.series == series]
        assert lines == ["editcount,cnt,series"] + [f'{r.editcount},{r.cnt},"{series}"' for r in sorted(chart(spark, small).collect())]


def test_audit_compares_published_points_with_the_log(spark, data_root):
    small = str(data_root / "sf0.001")
    sizes = {r.as_of_date: r.cnt for r in jobs.cohort_size_series(spark, small).collect()}
    published = {r.as_of_date: r.cnt for r in jobs.history_parse(spark, small).collect() if r.as_of_date in sizes}
    audit = jobs.history_audit(spark, small).collect()
    assert {r.as_of_date: (r.published, r.recomputed, r["diff"]) for r in audit} == {
        d: (n, sizes[d], sizes[d] - n) for d, n in published.items()}


def test_series_from_days_equals_series_from_the_log(spark, data_root):
    tables = WikiTables.read(spark, str(data_root / "sf0.01"))
    run = jobs.AS_OF.time()
    days = act.daily_activity(tables, DEFAULT_RULES, run)
    instants = tl.daily_instants(spark, date(2026, 1, 1), date(2026, 12, 1), run)
    assert rows(tl.cohort_size_series(tables, DEFAULT_RULES, instants, run, daily=days)) == rows(
        tl.cohort_size_series(tables, DEFAULT_RULES, instants, run))


def test_approximate_registration_quartiles_are_near_the_exact_rank(spark, data_root):
    folder = str(data_root / "sf0.01")
    days = sorted(r.pseudo_registration.date() for r in jobs.eligible_cohort(spark, folder).collect())
    found = jobs.approx_registration_profile(spark, folder).first()
    assert found.cnt == len(days) and (found.min, found.max) == (days[0], days[-1])
    for p, value in ((0.25, found.p25), (0.5, found.p50), (0.75, found.p75)):
        ranks = [i for i, d in enumerate(days, 1) if d == value]
        assert min(abs(r - p * len(days)) for r in ranks) <= max(0.01 * len(days), 0.5)


def test_late_edits_with_sparse_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(act, "BLOCK_BITS", 3)
    rng = random.Random(5)
    ids = [rng.choice([rng.randrange(60), rng.randrange(2000), 2 ** 62 + rng.randrange(9)]) for _ in range(300)]
    edits = [(i, random.Random(i).randrange(500)) for i in ids]
    late = {i for i, t in edits if any(j < i and u > t for j, u in edits)}
    frame = spark.createDataFrame(edits, "rev_id long, n long").selectExpr("rev_id", "timestamp_seconds(n)::timestamp_ntz AS ts")
    assert {r.rev_id for r in act.late_edits(frame).collect()} == late
