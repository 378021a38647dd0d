from datetime import timedelta
from math import ceil, floor

import pytest

from franchise.operators.eligibility import eligible_detail, with_registration
from franchise.operators.statistics_series import statistics_series
from franchise.operators.timeline import instants_for_dates
from franchise.plans import jobs
from franchise.rules import DEFAULT_RULES
from franchise.sources.tables import WikiTables

COLUMNS = ["user_editcount", "user_editcount_ns0_all_time", "user_editcount_ns0_last_year"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_day_describes_its_cohort(spark, data_root, folder):
    tables = WikiTables.read(spark, str(data_root / folder))
    series = {}
    for r in jobs.statistics_series(spark, str(data_root / folder)).collect():
        series.setdefault(r.as_of_date, {})[r.measure] = r
    assert len(series) == 366 and all(set(v) == {"min", "25%", "50%", "75%", "max", "mean"} for v in series.values())
    for back in (0, 100, 365):
        t = jobs.AS_OF - timedelta(days=back)
        cohort = with_registration(eligible_detail(tables, DEFAULT_RULES, t, until=t)).collect()
        found, n = series[t.date()], len(cohort)
        assert n > 1
        for c in [*COLUMNS, "pseudo_registration"]:
            values = sorted(r[c].date() if c == "pseudo_registration" else r[c] for r in cohort)
            assert (found["min"][c], found["max"][c]) == (values[0], values[-1])
            for p in (0.25, 0.5, 0.75):
                rank, near = 1 + (n - 1) * p, 0.01 * n
                low, high = max(floor(rank - near), 1), min(ceil(rank + near), n)
                assert values[low - 1] <= found[f"{p:.0%}"][c] <= values[high - 1]
        assert [found["mean"][c] for c in COLUMNS] == [round(sum(r[c] for r in cohort) / n) for c in COLUMNS]
        assert found["mean"].pseudo_registration is None


def test_an_empty_cohort_has_nulls(spark, data_root):
    tables = WikiTables.read(spark, str(data_root / "sf0.001"))
    days = instants_for_dates(spark.createDataFrame([(jobs.AS_OF.date(),)], "as_of_date date"), jobs.AS_OF.time())
    rows = statistics_series(tables, DEFAULT_RULES.with_(min_total=10 ** 9), days, jobs.AS_OF.time()).collect()
    assert len(rows) == 6 and all(r[2:] == (None,) * 4 for r in rows)
