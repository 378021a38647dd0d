"""Describing the cohort: counts, means, deviations and quartiles.

Quartiles are interpolated like the report computes them: the p-quartile of n
ascending values is the value at position ``(n-1)p`` counted from 0, linearly
interpolated between neighbours; counts are then truncated toward zero and
timestamps cut to their date.

Exact quartiles need values at a few ranks.  They are found by radix
refinement: a histogram over the top bits of the (offset) values locates the
bucket holding each wanted rank, the next pass refines inside those buckets
only, and so on down to single values.  Each pass is a distributed aggregate
whose result has at most ``2**RADIX_BITS`` rows per wanted bucket, so neither
a task nor the driver ever holds all values, however large the cohort and
however skewed its values.  The approximate variants use ``percentile_approx``
in one pass instead.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from franchise.functions.timestamps import epoch_seconds
from franchise.session import reliable_checkpoint

RADIX_BITS = 12
QUARTILES = (0.25, 0.5, 0.75)
COUNT_COLUMNS = ["user_editcount", "user_editcount_ns0_all_time", "user_editcount_ns0_last_year"]
APPROX_ACCURACY = 10_000
_EPOCH = datetime(1970, 1, 1)


def order_statistics(values: DataFrame, wanted: dict[str, list[int]]) -> dict[tuple[str, int], int]:
    """Exact values at 0-based ascending ranks, per key.

    ``values`` has columns ``key`` (string) and ``v`` (long, not null);
    ``wanted`` maps each key to the ranks needed.
    """
    wanted = {k: sorted(set(r)) for k, r in wanted.items() if r}
    if not wanted:
        return {}
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    width = max((hi - lo).bit_length(), 1)
    shift = max(width - RADIX_BITS, 0)
    u = (F.col("v") - F.lit(lo)).alias("u")
    base = values.where(F.col("key").isin(list(wanted))).select("key", u)
    # Per (key, rank): the bucket prefix found so far and the rank within it.
    state = {(k, r): (None, r) for k, rs in wanted.items() for r in rs}
    prev_shift = None
    while True:
        rows = base
        if prev_shift is not None:
            cond = None
            for key, prefix in sorted({(k, p) for (k, _), (p, _) in state.items()}):
                c = (F.col("key") == key) & (F.shiftright("u", prev_shift) == prefix)
                cond = c if cond is None else cond | c
            rows = rows.where(cond)
        hist = rows.groupBy("key", F.shiftright("u", shift).alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
        buckets: dict[str, list[tuple[int, int]]] = {}
        for row in hist:
            buckets.setdefault(row["key"], []).append((row["b"], row["n"]))
        for entries in buckets.values():
            entries.sort()
        new_state = {}
        for (key, rank), (prefix, within) in state.items():
            below = 0
            for b, n in buckets.get(key, []):
                if prefix is not None and (b >> (prev_shift - shift)) != prefix:
                    continue
                if within < below + n:
                    new_state[(key, rank)] = (b, within - below)
                    break
                below += n
            else:
                raise RuntimeError(f"rank {rank} of {key} lies outside the data")
        state = new_state
        if shift == 0:
            return {kr: lo + b for kr, (b, _) in state.items()}
        prev_shift, shift = shift, max(shift - RADIX_BITS, 0)


def _quartile_ranks(n: int) -> list[int]:
    ranks = []
    for p in QUARTILES:
        pos = (n - 1) * p
        ranks += [math.floor(pos), min(math.floor(pos) + 1, n - 1)]
    return ranks


def _interpolate(stats: dict[tuple[str, int], int], key: str, n: int, p: float) -> float:
    pos = (n - 1) * p
    lo = math.floor(pos)
    hi = min(lo + 1, n - 1)
    a, b = stats[(key, lo)], stats[(key, hi)]
    return a + (b - a) * (pos - lo)


def _long_values(df: DataFrame, columns: dict[str, object]) -> DataFrame:
    """``key, v`` rows, one per non-null value of each column expression."""
    stacked = df.select(F.explode(F.array(*(
        F.struct(F.lit(k).alias("key"), F.col(c).cast("long").alias("v")) if isinstance(c, str)
        else F.struct(F.lit(k).alias("key"), c.cast("long").alias("v"))
        for k, c in columns.items()
    ))).alias("kv")).select("kv.key", "kv.v")
    return stacked.where(F.col("v").isNotNull())


def _nearest_ranks(n: int) -> list[float]:
    """Fractions that make an approximate percentile aim at the whole rank
    nearest to each quartile of ``n`` values."""
    return [(max(round(p * n), 1) - 0.5) / max(n, 1) for p in QUARTILES]


def _moments(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__cnt"), F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std"),
            F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs).first()
    return {c: {m: row[f"{c}__{m}"] for m in ("cnt", "mean", "std", "min", "max")} for c in columns}


def materialized(cohort: DataFrame, columns: list[str]) -> DataFrame:
    """The statistics read the cohort several times; checkpoint it once
    so that the edit log is not scanned again for every pass."""
    return reliable_checkpoint(cohort.select(*columns))


def count_quartiles(cohort: DataFrame, columns: list[str] = COUNT_COLUMNS, exact: bool = True) -> dict[str, dict]:
    """Per column: cnt, mean, std, min, max and interpolated p25/p50/p75 (floats).
    ``cohort`` should be materialised when ``exact``."""
    cohort = cohort.select(*columns)
    stats = _moments(cohort, columns)
    if exact:
        wanted = {c: _quartile_ranks(s["cnt"]) for c, s in stats.items() if s["cnt"]}
        ranks = order_statistics(_long_values(cohort, {c: c for c in wanted}), wanted) if wanted else {}
        for c, s in stats.items():
            for p in QUARTILES:
                s[f"p{int(p * 100)}"] = _interpolate(ranks, c, s["cnt"], p) if s["cnt"] else None
    else:
        row = cohort.agg(*(F.percentile_approx(c, _nearest_ranks(stats[c]["cnt"]), APPROX_ACCURACY).alias(c) for c in columns)).first()
        for c, s in stats.items():
            qs = row[c] or [None] * 3
            for p, q in zip(QUARTILES, qs):
                s[f"p{int(p * 100)}"] = q
    return stats


def _trunc(x):
    return None if x is None else int(x)


def numeric_profile(cohort: DataFrame, exact: bool = True) -> DataFrame:
    """``metric, cnt, mean, std, min, p25, p50, p75, max`` for the three counts;
    quartiles truncated toward zero."""
    cohort = materialized(cohort, COUNT_COLUMNS)
    stats = count_quartiles(cohort, COUNT_COLUMNS, exact)
    rows = [
        (c, s["cnt"], s["mean"], s["std"], s["min"], _trunc(s["p25"]), _trunc(s["p50"]), _trunc(s["p75"]), s["max"])
        for c, s in stats.items()
    ]
    return cohort.sparkSession.createDataFrame(
        rows, "metric string, cnt bigint, mean double, std double, min bigint, p25 bigint, p50 bigint, p75 bigint, max bigint"
    )


def _seconds_to_date(x) -> date | None:
    if x is None:
        return None
    return (_EPOCH + timedelta(seconds=math.floor(x))).date()


def timestamp_quartiles(cohort: DataFrame, column: str = "pseudo_registration", exact: bool = True) -> dict:
    """cnt and, on the time line in epoch seconds, mean, min, p25, p50, p75, max."""
    secs = cohort.select(epoch_seconds(column).alias("s"))
    row = secs.agg(
        F.count("s").alias("cnt"), F.avg(F.col("s").cast("decimal(20,0)")).alias("mean"),
        F.min("s").alias("min"), F.max("s").alias("max"),
    ).first()
    out = {"cnt": row["cnt"], "mean": None if row["mean"] is None else float(row["mean"]),
           "min": row["min"], "max": row["max"]}
    n = out["cnt"]
    if not n:
        out.update(p25=None, p50=None, p75=None)
    elif exact:
        ranks = order_statistics(secs.select(F.lit("s").alias("key"), F.col("s").alias("v")).where(F.col("v").isNotNull()),
                                 {"s": _quartile_ranks(n)})
        for p in QUARTILES:
            out[f"p{int(p * 100)}"] = _interpolate(ranks, "s", n, p)
    else:
        qs = secs.agg(F.percentile_approx("s", _nearest_ranks(n), APPROX_ACCURACY)).first()[0]
        for p, q in zip(QUARTILES, qs):
            out[f"p{int(p * 100)}"] = q
    return out


def registration_profile(cohort: DataFrame, exact: bool = True) -> DataFrame:
    """``cnt, mean, min, p25, p50, p75, max`` of ``pseudo_registration``, cut to dates."""
    cohort = materialized(cohort, ["pseudo_registration"])
    s = timestamp_quartiles(cohort, "pseudo_registration", exact)
    row = (s["cnt"],) + tuple(_seconds_to_date(s[k]) for k in ("mean", "min", "p25", "p50", "p75", "max"))
    return cohort.sparkSession.createDataFrame(
        [row], "cnt bigint, mean date, min date, p25 date, p50 date, p75 date, max date"
    )


def statistics_table(cohort: DataFrame) -> DataFrame:
    """The report's table: rows min, 25%, 50%, 75%, max, mean; the registration
    date and the three counts as columns.  Count quartiles are truncated, means
    rounded half to even; the date has no mean."""
    cohort = materialized(cohort, ["pseudo_registration", *COUNT_COLUMNS])
    counts = count_quartiles(cohort, COUNT_COLUMNS, exact=True)
    reg = timestamp_quartiles(cohort, "pseudo_registration", exact=True)
    measures = [("min", "min"), ("25%", "p25"), ("50%", "p50"), ("75%", "p75"), ("max", "max"), ("mean", "mean")]
    rows = []
    for label, key in measures:
        reg_value = None if key == "mean" else _seconds_to_date(reg[key])
        values = []
        for c in ["user_editcount", "user_editcount_ns0_all_time", "user_editcount_ns0_last_year"]:
            v = counts[c][key]
            values.append(None if v is None else (round(v) if key == "mean" else int(v)))
        rows.append((label, reg_value, *values))
    return cohort.sparkSession.createDataFrame(
        rows,
        "measure string, pseudo_registration date, user_editcount bigint, "
        "user_editcount_ns0_all_time bigint, user_editcount_ns0_last_year bigint",
    )
