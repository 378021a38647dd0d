"""The report's statistics for every day of a series.

An account's counts stay the same over an interval of run instants (see
:mod:`franchise.operators.timeline`), so the intervals of all accounts hold the
cohort of every day.  Their values go straight into one quantile sketch for each
day and column: each task fills sketches of its own and only these are shuffled
and merged, however large the cohort.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from franchise.functions.timestamps import epoch_seconds, from_epoch_seconds, parse_optional_ts14
from franchise.operators.activity import daily_activity
from franchise.operators.eligibility import qualified_accounts
from franchise.operators.timeline import eligibility_intervals
from franchise.rules import Rules
from franchise.session import reliable_checkpoint
from franchise.sources.tables import WikiTables, as_text

# Entries a sketch keeps; ranks are then off by some 0.4 % of the cohort at most,
# and exact for cohorts of fewer accounts.
SKETCH_ENTRIES = 800
QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
COUNTS = {"user_editcount": "counter", "user_editcount_ns0_all_time": "life", "user_editcount_ns0_last_year": "recent"}


def statistics_series(tables: WikiTables, rules: Rules, instants: DataFrame, run_time: time) -> DataFrame:
    """``as_of_date, measure`` and the value columns of
    :func:`~franchise.operators.profile.statistics_table`, over the cohort at each
    instant, counting only edits made by then.

    Minimum, maximum and mean are exact; quartiles are values of the cohort within
    a hundredth of the wanted rank.  An empty cohort has nulls.  Needs fixed cutoffs.
    """
    days = reliable_checkpoint(daily_activity(tables, rules, run_time, qualified_accounts(tables, rules)))
    intervals, _ = eligibility_intervals(tables, rules, instants, run_time, daily=days)
    registered = parse_optional_ts14("user_registration", "user_registration")
    accounts = as_text(tables.account, "user_registration").select("user_id", F.col("user_editcount").alias("counter"), registered.alias("registered"))
    # Eligible accounts are tenured, so their first edit was made by every instant.
    first = days.groupBy("user_id").agg(F.min("first_edit").alias("first_edit"))
    held = intervals.join(accounts, "user_id").join(first, "user_id").select(
        F.explode(F.sequence("start", F.col("end") - 1)).alias("idx"), "counter", "life", "recent",
        epoch_seconds(F.coalesce("registered", "first_edit")).alias("since"))

    columns = ["since", *COUNTS.values()]
    found = held.groupBy("idx").agg(*(
        agg for c in columns for agg in (
            F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), F.avg(c).alias(f"{c}_mean"),
            F.kll_sketch_agg_bigint(c, SKETCH_ENTRIES).alias(f"{c}_sketch"))))

    def value(c: str, measure: str):
        if measure in QUARTILES:
            return F.kll_sketch_get_quantile_bigint(f"{c}_sketch", F.lit(QUARTILES[measure]))
        return F.bround(f"{c}_mean").cast("bigint") if measure == "mean" else F.col(f"{c}_{measure}")

    def row(measure: str):
        since = F.lit(None) if measure == "mean" else from_epoch_seconds(value("since", measure))
        return F.struct(F.lit(measure).alias("measure"), since.cast("date").alias("pseudo_registration"),
                        *(value(c, measure).alias(name) for name, c in COUNTS.items()))

    return instants.select("idx", "as_of_date").join(found, "idx", "left").select(
        "as_of_date", F.inline(F.array(*(row(m) for m in ("min", *QUARTILES, "max", "mean")))))
