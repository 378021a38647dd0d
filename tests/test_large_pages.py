"""The plans for page lists too large to broadcast give the same results."""

import os
from pathlib import Path

import pytest

import franchise.session as session
from franchise.functions.id_sets import contains, id_set, word_of
from franchise.operators.activity import counted_page_ids
from franchise.plans import jobs
from franchise.sources.tables import WikiTables
from support import normalize, run_sql

SMALL = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_BYTES", 0)


@pytest.mark.parametrize("name", ["eligible_accounts", "account_activity", "cohort_size_series", "rule_outcomes", "electoral_roll"])
def test_without_broadcasts(spark, no_broadcast, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, SMALL).collect()]
    assert normalize(got) == normalize(run_sql(f"operators/{name}.sql", SMALL))


@pytest.mark.parametrize("name", ["eligible_accounts", "account_activity", "cohort_size_series"])
def test_with_pages_as_bits(spark, monkeypatch, name):
    """Some 26 bytes a page are too many, but not a bit of each."""
    pages = counted_page_ids(WikiTables.read(spark, SMALL).page, (0,))
    monkeypatch.setattr(session, "BROADCAST_BYTES", 4000)
    assert not session.fits_broadcast(pages) and session.fits_broadcast(id_set(pages, "counted_page_id"))
    got = [tuple(r) for r in getattr(jobs, name)(spark, SMALL).collect()]
    assert normalize(got) == normalize(run_sql(f"operators/{name}.sql", SMALL))


def test_id_sets(spark):
    ids = [0, 1, 63, 64, 65, 65, -1, -64, -65, 2 ** 62, None]
    words = id_set(spark.createDataFrame([(i,) for i in ids], "id long"), "id")
    asked = spark.createDataFrame([(i,) for i in (*ids, 2, -2, 62, 66, 2 ** 62 + 1)], "id long").withColumn("word", word_of("id"))
    found = asked.join(words, "word", "left").select("id", contains("bits", "id").alias("known")).collect()
    assert {r.id for r in found if r.known} == set(ids) - {None} and words.count() == 5
