import random

import numpy as np
import pytest

from franchise.operators import profile as prof


def test_quartiles_are_interpolated_then_truncated(spark):
    df = spark.createDataFrame([(v, v, v) for v in (1, 2, 3, 10)], ", ".join(f"{c} long" for c in prof.COUNT_COLUMNS))
    row = {r.metric: r for r in prof.numeric_profile(df).collect()}["user_editcount"]
    assert (row.p25, row.p50, row.p75) == (1, 2, 4)


def test_statistics_table_rounds_means_half_to_even(spark):
    from datetime import datetime
    rows = [(datetime(2020, 1, 1), 2, 3, 1), (datetime(2020, 1, 2), 3, 4, 2)]
    df = spark.createDataFrame(rows, "pseudo_registration timestamp_ntz, user_editcount long, "
                                     "user_editcount_ns0_all_time long, user_editcount_ns0_last_year long")
    mean = {r.measure: r for r in prof.statistics_table(df).collect()}["mean"]
    assert (mean.user_editcount, mean.user_editcount_ns0_all_time) == (2, 4)
    assert mean.pseudo_registration is None


def test_empty_cohort_gives_counts_of_zero_and_nulls(spark):
    df = spark.createDataFrame([], ", ".join(f"{c} long" for c in prof.COUNT_COLUMNS))
    rows = prof.numeric_profile(df).collect()
    assert all(r.cnt == 0 and r.p50 is None and r.mean is None for r in rows)


@pytest.mark.parametrize("seed", range(4))
def test_order_statistics_match_sorting(spark, seed):
    rnd = random.Random(seed)
    # Skewed values: one value holds a third of the rows.
    values = [rnd.choice([7, rnd.randint(-10**9, 10**12)]) for _ in range(3000)]
    df = spark.createDataFrame([("k", v) for v in values], "key string, v long")
    ranks = [0, 1, 999, 1500, 2998, 2999]
    got = prof.order_statistics(df, {"k": ranks})
    ordered = sorted(values)
    assert {r: got[("k", r)] for r in ranks} == {r: ordered[r] for r in ranks}


def test_approx_quartiles_lie_within_one_percent_of_rank(spark):
    rnd = random.Random(1)
    values = [rnd.randint(0, 5000) for _ in range(5000)]
    df = spark.createDataFrame([(v, v, v) for v in values], ", ".join(f"{c} long" for c in prof.COUNT_COLUMNS))
    row = prof.numeric_profile(df, exact=False).collect()[0]
    ordered = np.sort(values)
    n = len(values)
    for p, q in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        lo, hi = np.searchsorted(ordered, q, "left") + 1, np.searchsorted(ordered, q, "right")
        assert lo <= hi and min(abs(r - p * n) for r in range(lo, hi + 1)) <= 0.01 * n
