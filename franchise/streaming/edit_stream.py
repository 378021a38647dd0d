"""Keeping activity, cohort and daily sizes current from the edit stream.

The state of a job doesn't depend on the instant it runs at, so each day's run
only adds the new edits and applies its own cutoffs when it reads:

* ``ids``: the edits applied so far, as bits (:mod:`franchise.functions.id_sets`).
  They drop repeated deliveries across batches, however late; there is no
  watermark, because late and imported edits carry old timestamps yet must count.
* ``slots``: edits per actor and half-day slot (:mod:`franchise.operators.timeline`),
  cut where any run's cutoffs can fall.
* ``sizes``: the cohort size of each day asked for so far.  A batch changes them by
  the accounts it touches: their old periods are taken back, the new ones added.

``ids`` and ``slots`` grow by one part a batch and are never rewritten.  The batch
number names the part, so a batch replayed after a failure replaces its own, and
the stream's checkpoint records which files are consumed.  Whether a page counts
is settled when its edit arrives; accounts, actors and groups are read anew.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from franchise.functions.id_sets import ID_SET_SCHEMA, contains, id_set, word_of
from franchise.functions.timestamps import recent_cutoff, ts_literal
from franchise.operators import timeline as tl
from franchise.operators.activity import activity_aggregates, actor_accounts, attribute_to_accounts, combine_aggregates
from franchise.operators.activity import counted_page_ids, flag_counted
from franchise.operators.eligibility import COHORT_COLUMNS, eligible_from_activity, qualified_accounts
from franchise.rules import Rules
from franchise.session import reliable_checkpoint
from franchise.sources import versioned
from franchise.sources.tables import REVISION_SCHEMA, WikiTables, parsed_revisions

SLOT_SCHEMA = ("rev_actor bigint, slot bigint, edits bigint, main_edits bigint, "
               "first_edit timestamp_ntz, last_edit timestamp_ntz")
SIZE_SCHEMA = "as_of_date date, cnt bigint, basis bigint"
# Versions of the sizes are numbered by batch, with room for days added in between.
DAYS_ADDED = 1 << 20


def revision_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                    bytes_per_trigger: int = 8 << 30) -> DataFrame:
    """The Parquet files at ``path``, a folder or a pattern, as a stream in file
    order.  A batch takes ``files_per_trigger`` files or, by default, as many as
    fit into ``bytes_per_trigger``."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", bytes_per_trigger)
    return (spark.readStream.schema(REVISION_SCHEMA).option("pathGlobFilter", "*.parquet").option(*limit).parquet(path))


def with_counted(edits: DataFrame, tables: WikiTables, rules: Rules) -> DataFrame:
    """Add ``counted``: whether an edit lies on an existing page of a counted namespace."""
    flagged = flag_counted(edits, tables.page, rules.namespaces)
    if flagged is not None:
        return flagged
    pages = counted_page_ids(tables.page, rules.namespaces)
    joined = edits.join(pages, edits.rev_page == pages.counted_page_id, "left")
    return joined.withColumn("counted", F.col("counted_page_id").isNotNull()).drop("counted_page_id")


def settle_run_time(spark: SparkSession, state: str, run_time: time) -> None:
    """A state is cut at one time of day; refuse to read or extend it at another."""
    number = run_time.hour * 10_000 + run_time.minute * 100 + run_time.second
    known = versioned.committed_versions(spark, f"{state}/run_time")
    if known not in ([], [number]):
        raise ValueError(f"the state in {state} belongs to runs at {known[0]:06d}, not {number:06d}")
    if not known:
        versioned.commit(spark, f"{state}/run_time", number)


def apply_edits(batch: DataFrame, batch_id: int, tables: WikiTables, rules: Rules, run_time: time, state: str) -> DataFrame:
    """Add the edits of a batch that no earlier batch held to the state, and return
    what they add to ``slots``."""
    spark = batch.sparkSession
    edits = parsed_revisions(batch).select("rev_id", "rev_page", "rev_actor", "ts").dropDuplicates(["rev_id"])
    seen = versioned.read_parts(spark, f"{state}/ids", ID_SET_SCHEMA, before=batch_id)
    # The parts are sorted, so only their files around the batch's ids are read.
    low, high = batch.agg(F.min(word_of("rev_id")), F.max(word_of("rev_id"))).first()
    seen = seen.where(F.col("word").between(low, high)).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    new = edits.withColumn("word", word_of("rev_id")).join(seen, "word", "left").where(~contains("bits", "rev_id"))
    new = reliable_checkpoint(new.drop("word", "bits"))
    versioned.add_part(id_set(new, "rev_id").repartitionByRange("word").sortWithinPartitions("word"), f"{state}/ids", batch_id)
    slots = with_counted(new, tables, rules).groupBy("rev_actor", tl.slot_id(F.col("ts"), run_time).alias("slot")).agg(
        *activity_aggregates(None)).drop("main_recent")
    versioned.add_part(slots.repartitionByRange("rev_actor").sortWithinPartitions("rev_actor"), f"{state}/slots", batch_id)
    return spark.read.parquet(f"{state}/slots/part={batch_id}")


def _consume(stream: DataFrame, apply, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def activity_at(spark: SparkSession, tables: WikiTables, rules: Rules, as_of: datetime, state: str) -> DataFrame:
    """The activity of every account at ``as_of``, from the stored slots."""
    settle_run_time(spark, state, as_of.time())
    slots = versioned.read_parts(spark, f"{state}/slots", SLOT_SCHEMA)
    recent = F.col("slot") > tl.slot_id(recent_cutoff(ts_literal(as_of), rules), as_of.time())
    per_actor = slots.withColumn("main_recent", F.when(recent, F.col("main_edits")).otherwise(0)).groupBy("rev_actor").agg(
        *combine_aggregates())
    activity = attribute_to_accounts(per_actor, tables, combine_aggregates())
    return activity.join(tables.account.select("user_id"), "user_id", "left_semi")


def stream_account_activity(spark: SparkSession, stream: DataFrame, tables: WikiTables, rules: Rules,
                            as_of: datetime, table: str, checkpoint: str) -> DataFrame:
    """Consume the stream into the state in ``table``; returns the per-account
    summary at ``as_of`` of everything consumed so far."""
    settle_run_time(spark, table, as_of.time())

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_edits(batch, batch_id, tables, rules, as_of.time(), table)

    _consume(stream, apply, checkpoint, "account_activity")
    return activity_at(spark, tables, rules, as_of, table)


def stream_eligibility(spark: SparkSession, stream: DataFrame, tables: WikiTables, rules: Rules,
                       as_of: datetime, table: str, checkpoint: str) -> DataFrame:
    """The cohort at ``as_of`` over everything consumed, from the state that the
    stream maintains."""
    activity = stream_account_activity(spark, stream, tables, rules, as_of, table, checkpoint)
    return eligible_from_activity(activity, tables, rules, as_of).select(*COHORT_COLUMNS)


def merge_activity_batch(spark: SparkSession, batch: DataFrame, tables: WikiTables, rules: Rules,
                         as_of: datetime, table: str, batch_id: int) -> DataFrame:
    """Merge a batch of edit rows into the state in ``table``; returns the
    per-account summary at ``as_of``.

    Batches are applied in order: an id up to the latest committed one changes
    nothing, and a batch that stopped halfway is done again.
    """
    settle_run_time(spark, table, as_of.time())
    latest = versioned.latest_version(spark, f"{table}/slots")
    if latest is None or batch_id > latest:
        apply_edits(batch, batch_id, tables, rules, as_of.time(), table)
    return activity_at(spark, tables, rules, as_of, table)


def _basis(tables: WikiTables, rules: Rules) -> int:
    """A checksum of all that sizes depend on besides edits."""
    owners = actor_accounts(tables.actor).join(qualified_accounts(tables, rules), "user_id")
    return owners.agg(F.coalesce(F.bit_xor(F.xxhash64(F.lit(repr(rules)), "user_id", "actor_id")), F.lit(0))).first()[0]


def _sizes(slots: DataFrame, tables: WikiTables, rules: Rules, days: DataFrame, run_time: time) -> DataFrame:
    """``as_of_date, cnt`` at the runs of ``days``, from rows of the slot table."""
    instants = reliable_checkpoint(tl.instants_for_dates(days, run_time))
    classes, lo, hi, n = tl.slot_classes(instants, rules, run_time)
    per_user = tl.slots_of_accounts(slots.select("rev_actor", F.greatest("slot", F.lit(lo)).alias("slot"),
                                                 F.col("main_edits").alias("main")).where(F.col("slot") <= hi), tables)
    return tl.size_series_from_intervals(tl.intervals_from_slots(per_user, tables, rules, classes, n), instants).drop("series")


def _changed_sizes(known: DataFrame, added: DataFrame, before: DataFrame, tables: WikiTables, rules: Rules,
                   run_time: time) -> DataFrame:
    """The known sizes after a batch: the accounts it touches are counted anew."""
    actors = actor_accounts(tables.actor)
    users = added.select(F.col("rev_actor").alias("actor_id")).join(actors, "actor_id").select("user_id").distinct()
    touched = reliable_checkpoint(actors.join(users, "user_id", "left_semi").select(F.col("actor_id").alias("rev_actor")))
    old = reliable_checkpoint(before.join(touched, "rev_actor", "left_semi").drop("part"))
    days = known.select("as_of_date")
    moves = _sizes(old.unionByName(added), tables, rules, days, run_time).unionByName(
        _sizes(old, tables, rules, days, run_time).withColumn("cnt", -F.col("cnt")))
    change = moves.groupBy("as_of_date").agg(F.sum("cnt").alias("change"))
    return known.join(change, "as_of_date").select("as_of_date", (F.col("cnt") + F.col("change")).alias("cnt"), "basis")


def stream_cohort_size(spark: SparkSession, stream: DataFrame, tables: WikiTables, rules: Rules,
                       instants: DataFrame, run_time: time, table: str, checkpoint: str) -> DataFrame:
    """Daily cohort sizes at ``instants`` over everything consumed so far.

    Sizes once computed are kept in ``table`` and corrected by later batches.  Days
    asked for the first time are computed from the stored slots, as are all days
    when counters, groups or actors have changed since.
    """
    settle_run_time(spark, table, run_time)
    basis = _basis(tables, rules)
    folder = f"{table}/sizes"

    def latest(before: int | None = None) -> DataFrame:
        numbers = [v for v in versioned.committed_versions(spark, folder) if before is None or v < before]
        sizes = versioned.read_version(spark, folder, numbers[-1]) if numbers else spark.createDataFrame([], SIZE_SCHEMA)
        return sizes.where(F.col("basis") == basis)

    def apply(batch: DataFrame, batch_id: int) -> None:
        added = apply_edits(batch, batch_id, tables, rules, run_time, table)
        known = latest(batch_id * DAYS_ADDED)
        if not known.isEmpty():
            before = versioned.read_parts(spark, f"{table}/slots", SLOT_SCHEMA, before=batch_id)
            known = _changed_sizes(known, added, before, tables, rules, run_time)
        versioned.write_version(known, folder, batch_id * DAYS_ADDED)

    _consume(stream, apply, checkpoint, "cohort_size")
    days = instants.select("as_of_date")
    new = reliable_checkpoint(days.join(latest(), "as_of_date", "left_anti"))
    if not new.isEmpty():
        slots = versioned.read_parts(spark, f"{table}/slots", SLOT_SCHEMA)
        sizes = latest().unionByName(_sizes(slots, tables, rules, new, run_time).withColumn("basis", F.lit(basis)))
        number = versioned.latest_version(spark, folder)
        versioned.write_version(sizes, folder, 0 if number is None else number + 1)
    return days.join(latest(), "as_of_date").select("as_of_date", "cnt", F.lit("grtv").alias("series"))
