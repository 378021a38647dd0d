"""The job as it ran night by night on the files that had arrived.

Each edit is added to the state once, in the half-day slot of its timestamp and
the night it arrived.  That is enough to say what every run saw, and what it would
have seen had late files been on time, without reading the log again.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from franchise.functions.timestamps import epoch_seconds, run_date
from franchise.operators import timeline as tl
from franchise.rules import Rules
from franchise.session import reliable_checkpoint
from franchise.sources import versioned
from franchise.sources.deliveries import arrival_ranges, with_arrival
from franchise.sources.tables import WikiTables, parsed_revisions
from franchise.streaming.edit_stream import settle_run_time, with_counted

NIGHT_SCHEMA = "rev_actor bigint, slot bigint, night date, edits bigint, main bigint"


def take_in(spark: SparkSession, tables: WikiTables, files: DataFrame, rules: Rules, run_time: time, state: str) -> None:
    """Add the edits of all files delivered since the last call to the state.

    A part is numbered by the second of its latest delivery, so a call that stopped
    halfway is done again, and edits sent again belong to their first delivery.
    """
    last = versioned.latest_version(spark, state)
    ranges = arrival_ranges(files)
    if last is not None:
        ranges = ranges.where(epoch_seconds("arrived") > last)
    ranges = reliable_checkpoint(ranges)
    newest = ranges.agg(F.max(epoch_seconds("arrived"))).first()[0]
    if newest is None:
        return
    edits = parsed_revisions(tables.revision).select("rev_id", "rev_page", "rev_actor", "ts")
    new = with_counted(with_arrival(edits, ranges), tables, rules).select("rev_id", "rev_actor", "ts", "counted", "arrived")
    slots = new.dropDuplicates(["rev_id"]).groupBy(
        "rev_actor", tl.slot_id(F.col("ts"), run_time).alias("slot"), run_date(F.col("arrived"), run_time).alias("night")).agg(
        F.count("*").alias("edits"), F.count_if("counted").alias("main"))
    versioned.add_part(slots.repartitionByRange("rev_actor").sortWithinPartitions("rev_actor"), state, newest)


def nightly_runs(spark: SparkSession, tables: WikiTables, files: DataFrame, rules: Rules, instants: DataFrame, run_time: time,
                 state: str) -> DataFrame:
    """``as_of_date, new_edits, cnt, revised`` for each run: the edits that arrived
    since the night before; the cohort size the run found; and the size it would have
    found with all edits that have arrived by now.

    ``files`` lists the delivered files as in
    :func:`~franchise.sources.deliveries.arrival_ranges`.  Only files delivered since
    the last call are read; ``state`` keeps what earlier ones held.
    """
    settle_run_time(spark, state, run_time)
    take_in(spark, tables, files, rules, run_time, state)
    slots = versioned.read_parts(spark, state, NIGHT_SCHEMA)
    instants = reliable_checkpoint(instants)
    classes, lo, hi, n = tl.slot_classes(instants, rules, run_time)
    classes = reliable_checkpoint(classes)
    at_least = lambda slot: F.greatest(slot, F.lit(lo))
    night = F.datediff("night", F.lit("1970-01-01").cast("date")).cast("long") * 2
    known = reliable_checkpoint(tl.slots_of_accounts(slots.select(
        "rev_actor", at_least(F.col("slot")).alias("slot"), "main", at_least(night).alias("arrived")).where(F.col("slot") <= hi), tables, ["arrived"]))

    def sizes(per_user: DataFrame, name: str) -> DataFrame:
        series = tl.size_series_from_intervals(tl.intervals_from_slots(per_user, tables, rules, classes, n), instants)
        return series.select("as_of_date", F.col("cnt").alias(name))

    seen = sizes(known.where(F.col("arrived") <= hi), "cnt")
    revised = sizes(known.drop("arrived"), "revised")
    new = slots.groupBy(F.col("night").alias("as_of_date")).agg(F.sum("edits").alias("new_edits"))
    return instants.select("as_of_date").join(new, "as_of_date", "left").join(seen, "as_of_date").join(revised, "as_of_date").select(
        "as_of_date", F.coalesce("new_edits", F.lit(0)).alias("new_edits"), "cnt", "revised")
