"""All outputs of a daily run become visible together."""

from datetime import timedelta

import pytest

from franchise.plans import jobs
from franchise.plans.run_set import OUTPUTS, publish_run, read_run, write_outputs
from franchise.rules import DEFAULT_RULES
from franchise.sources.tables import WikiTables, read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("written", [1, 3])
def test_a_stopped_run_leaves_the_last_complete_set(spark, data_root, tmp_path, written):
    small, root = str(data_root / "sf0.001"), str(tmp_path)
    tables, lines = WikiTables.read(spark, small), read_table(spark, small, "history_lines")
    before = jobs.AS_OF - timedelta(days=1)
    assert read_run(spark, root) is None
    publish_run(spark, tables, DEFAULT_RULES, lines, before, root)
    first = {name: rows(df) for name, df in read_run(spark, root)[1].items()}
    write_outputs(spark, tables, DEFAULT_RULES, lines, jobs.AS_OF, root, OUTPUTS[:written])
    as_of, outputs = read_run(spark, root)
    assert as_of == before and {name: rows(df) for name, df in outputs.items()} == first

    publish_run(spark, tables, DEFAULT_RULES, lines, jobs.AS_OF, root)
    as_of, outputs = read_run(spark, root)
    assert as_of == jobs.AS_OF
    assert rows(outputs["snapshot"].drop("registration")) == rows(jobs.cohort_snapshot_write(spark, small))
    assert rows(outputs["statistics"]) == rows(jobs.statistics_table(spark, small))
    assert rows(outputs["year_series"]) == rows(jobs.year_series_publish(spark, small))
    own = {r for r in first["history"] if r[0] == before.date()}
    assert rows(outputs["history"]) == sorted(
        {r for r in rows(jobs.daily_history_upsert(spark, small)) if r[0] != before.date()} | own, key=repr)
