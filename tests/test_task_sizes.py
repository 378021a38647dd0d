"""Tasks hold about as many rows at any size of the log, and results stay the same."""

from datetime import date, time

import pytest

import franchise.session as session
from fixtures import boundary_tables
from franchise.operators import timeline as tl
from franchise.operators.electoral_roll import check_votes, electoral_roll
from franchise.rules import DEFAULT_RULES


def intervals(tables):
    instants = tl.daily_instants(tables.account.sparkSession, date(2023, 1, 1), date(2024, 5, 5), time(5, 42))
    return tl.eligibility_intervals(tables, DEFAULT_RULES, instants, time(5, 42))[0]


def roll(tables):
    return electoral_roll(tables, DEFAULT_RULES)


@pytest.mark.parametrize("periods", [intervals, roll])
def test_parts_grow_in_number_not_in_size(spark, monkeypatch, periods):
    tables, _ = boundary_tables(spark)
    whole = sorted(periods(tables).collect())
    monkeypatch.setattr(session, "TASK_ROWS", 200)
    dealt = periods(tables)
    assert whole and sorted(dealt.collect()) == whole
    assert dealt.rdd.getNumPartitions() >= tables.revision.count() / 200 > 8


def test_votes_against_a_roll_in_many_parts(spark, monkeypatch):
    tables, eligible = boundary_tables(spark)
    votes = lambda: sorted(check_votes(tables, tables.page.select("page_id"), roll(tables)).collect())
    whole = votes()
    monkeypatch.setattr(session, "TASK_ROWS", 200)
    assert votes() == whole and {v.user_id for v in whole} > eligible
