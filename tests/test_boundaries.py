from datetime import date, datetime

from fixtures import AS_OF, boundary_tables
from franchise.operators import eligibility as elig
from franchise.operators import profile as prof
from franchise.operators import distributions as dist
from franchise.operators import report as rep
from franchise.rules import DEFAULT_RULES


def test_cohort_at_every_boundary(spark):
    tables, expected = boundary_tables(spark)
    rows = elig.eligible_accounts(tables, DEFAULT_RULES, AS_OF).collect()
    assert {r.user_id for r in rows} == expected
    counts = {r.user_id: (r.user_editcount_ns0_all_time, r.user_editcount_ns0_last_year) for r in rows}
    assert counts[1] == (200, 50) and counts[5] == (200, 50) and counts[6] == (200, 200)
    assert counts[10] == (360, 60) and counts[13] == (200, 50)


def test_stage_counts(spark):
    tables, _ = boundary_tables(spark)
    got = {r.stage: r.cnt for r in elig.stage_counts(tables, DEFAULT_RULES, AS_OF).collect()}
    assert got["recently_active"] == 10 and got["bots"] == 1 and got["tenured"] == 11
    assert got["lifetime_active"] == 12 and got["eligible"] == 7


def test_rule_outcomes_explain_the_cohort(spark):
    tables, expected = boundary_tables(spark)
    out = {r.user_id: r for r in elig.rule_outcomes(tables, DEFAULT_RULES, AS_OF).collect()}
    assert {u for u, r in out.items() if r.eligible} == expected
    assert not out[11].pass_counter and not out[9].pass_not_bot and not out[7].pass_tenure
    assert not out[4].pass_recent and not out[2].pass_lifetime and not out[14].pass_lifetime


def test_raising_a_threshold_never_adds_accounts(spark):
    tables, expected = boundary_tables(spark)
    for change in ({"min_total": 250}, {"min_recent": 60}, {"tenure_days": 90}, {"recent_days": 30}):
        got = {r.user_id for r in elig.eligible_accounts(tables, DEFAULT_RULES.with_(**change), AS_OF).collect()}
        assert got <= expected


def test_registration_and_report(spark):
    tables, _ = boundary_tables(spark)
    cohort = elig.eligible_cohort(tables, DEFAULT_RULES, AS_OF)
    reg = {r.user_id: r.pseudo_registration for r in cohort.collect()}
    assert reg[10] == datetime(2003, 3, 3, 3, 3, 3) and reg[6] == datetime(2024, 2, 1)
    years = {r.year: r.cnt for r in dist.accounts_by_registration_year(cohort).collect()}
    assert years == {2003: 1, 2005: 1, 2008: 2, 2010: 2, 2024: 1}
    summary = rep.report_summary(cohort, AS_OF, 2005).first()
    assert (summary.cnt, summary.registration_unknown, summary.registration_in_year) == (7, 1, 1)
    assert summary.label == "30. April 2024, 5:42:00 (UTC)"


def test_profile_matches_pandas_describe(spark):
    tables, _ = boundary_tables(spark)
    cohort = elig.eligible_cohort(tables, DEFAULT_RULES, AS_OF)
    pdf = cohort.toPandas()
    got = {r.metric: r for r in prof.numeric_profile(cohort).collect()}
    for column in prof.COUNT_COLUMNS:
        d = pdf[column].describe()
        r = got[column]
        assert (r.cnt, r.min, r.max) == (d["count"], d["min"], d["max"])
        assert (r.p25, r.p50, r.p75) == (int(d["25%"]), int(d["50%"]), int(d["75%"]))
        assert abs(r.mean - d["mean"]) < 1e-9 and abs(r.std - d["std"]) < 1e-9
    reg = prof.registration_profile(cohort).first()
    d = pdf["pseudo_registration"].describe()
    assert reg.p25 == d["25%"].date() and reg.p50 == d["50%"].date() and reg.mean == d["mean"].date()
    assert reg.min == date(2003, 3, 3) and reg.max == date(2024, 2, 1)
