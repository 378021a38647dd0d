"""Per-account activity from the edit log.

Every rule reads the same few per-account aggregates of the log, so they are
computed in a single scan:

1. parse the timestamp and flag counted edits (existing page in a counted
   namespace) with a left join to the counted page ids -- broadcast as a list, or
   else as a set of bits, when that is proven small, otherwise a sort-merge join
   that adaptive execution splits for busy pages;
2. drop repeated deliveries (one shuffle on ``rev_id``, which is nearly unique
   and therefore balanced even when one actor or page holds a third of the log);
3. aggregate per actor -- partial aggregation before the exchange shrinks even
   the busiest actor to one row per task;
4. resolve actors to accounts and combine accounts that have two actors.

Tenure and first edits read edits in any namespace and on deleted pages, so the
page join must be a left join: an inner join would lose them.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from franchise.functions.id_sets import contains, id_set, word_of
from franchise.functions.timestamps import recent_cutoff, run_date, ts_literal
from franchise.rules import Rules
from franchise.session import broadcast_if_small, dealt_out, fits_broadcast, reliable_checkpoint
from franchise.sources.tables import WikiTables, decode_name, parsed_revisions

# Consecutive ids that are sorted together, as a power of two.
BLOCK_BITS = 18


def counted_page_ids(page: DataFrame, namespaces: tuple[int, ...]) -> DataFrame:
    """Ids of existing pages whose edits count (page ids are unique)."""
    return page.where(F.col("page_namespace").isin(list(namespaces))).select(
        F.col("page_id").alias("counted_page_id")
    )


def flag_counted(edits: DataFrame, page: DataFrame, namespaces: tuple[int, ...]) -> DataFrame | None:
    """Add ``counted`` to edits with a ``rev_page``, without a shuffle; None if the
    counted pages take too much space for that, even as bits."""
    pages = counted_page_ids(page, namespaces)
    if fits_broadcast(pages):
        flagged = edits.join(F.broadcast(pages), edits.rev_page == pages.counted_page_id, "left")
        return flagged.withColumn("counted", F.col("counted_page_id").isNotNull()).drop("counted_page_id")
    words = reliable_checkpoint(id_set(pages, "counted_page_id"))
    if fits_broadcast(words):
        flagged = edits.withColumn("word", word_of("rev_page")).join(F.broadcast(words), "word", "left")
        return flagged.withColumn("counted", contains("bits", "rev_page")).drop("word", "bits")
    return None


def edits_of(tables: WikiTables, until: datetime | None, actors: DataFrame | None) -> DataFrame:
    """The parsed log up to ``until``, repeats included.  ``actors`` (column
    ``actor_id``) narrows it before any shuffle if the list can be broadcast;
    a longer list is left to the later join with the accounts."""
    revs = parsed_revisions(tables.revision).select("rev_id", "rev_page", "rev_actor", "ts")
    if until is not None:
        revs = revs.where(F.col("ts") <= ts_literal(until))
    if actors is not None:
        wanted = actors.select(F.col("actor_id").alias("rev_actor"))
        if fits_broadcast(wanted):
            revs = revs.join(F.broadcast(wanted), "rev_actor", "left_semi")
    return revs


def distinct_edits(tables: WikiTables, rules: Rules, until: datetime | None = None,
                   actors: DataFrame | None = None) -> DataFrame:
    """One row per distinct edit: ``rev_id, rev_actor, ts, counted``.

    ``until`` keeps only edits made at or before that instant (point-in-time
    views); by default every edit exists, including those after the run instant.
    ``actors`` narrows the log as in :func:`edits_of`.
    """
    revs = edits_of(tables, until, actors)
    flagged = flag_counted(revs, tables.page, rules.namespaces)
    if flagged is not None:
        # Flagged map-side before the dedup shuffle, so a boolean travels instead of the page id.
        return flagged.select("rev_id", "rev_actor", "ts", "counted").dropDuplicates(["rev_id"])
    pages = counted_page_ids(tables.page, rules.namespaces)
    deduped = revs.dropDuplicates(["rev_id"])
    flagged = deduped.join(pages, deduped.rev_page == pages.counted_page_id, "left")
    return flagged.select("rev_id", "rev_actor", "ts", F.col("counted_page_id").isNotNull().alias("counted"))


def activity_aggregates(recent_after: Column | None) -> list[Column]:
    counted = F.col("counted")
    recent = counted & (F.col("ts") > recent_after) if recent_after is not None else F.lit(False)
    return [
        F.count(F.lit(1)).alias("edits"),
        F.count_if(counted).alias("main_edits"),
        F.count_if(recent).alias("main_recent"),
        F.min("ts").alias("first_edit"),
        F.max("ts").alias("last_edit"),
    ]


def combine_aggregates() -> list[Column]:
    return [
        F.sum("edits").alias("edits"),
        F.sum("main_edits").alias("main_edits"),
        F.sum("main_recent").alias("main_recent"),
        F.min("first_edit").alias("first_edit"),
        F.max("last_edit").alias("last_edit"),
    ]


def actor_accounts(actor: DataFrame) -> DataFrame:
    """``actor_id -> user_id`` for actors that belong to an account."""
    return actor.where(F.col("actor_user").isNotNull()).select("actor_id", F.col("actor_user").alias("user_id"))


def attribute_to_accounts(per_actor: DataFrame, tables: WikiTables, combine: list[Column]) -> DataFrame:
    """Resolve per-actor rows to accounts and merge accounts with two actors."""
    joined = per_actor.join(actor_accounts(tables.actor), per_actor.rev_actor == F.col("actor_id"))
    return joined.groupBy("user_id").agg(*combine)


def actor_totals(tables: WikiTables, rules: Rules, recent_after: Column | None = None, keys: tuple[Column, ...] = (),
                 until: datetime | None = None, users: DataFrame | None = None) -> DataFrame:
    """Activity per actor, and per ``keys`` (named expressions of ``ts``):
    ``rev_actor``, the keys, ``edits, main_edits, main_recent, first_edit,
    last_edit``.

    When the counted pages are too many to broadcast, edits are first
    aggregated by page as well, so that a busy page reaches the sort-merge join
    as at most one row per actor and key instead of one per edit.  ``users``
    (column ``user_id``) are the accounts of interest: edits of others are left
    out where :func:`edits_of` can do so.
    """
    actors = None if users is None else actor_accounts(tables.actor).join(users, "user_id", "left_semi").select("actor_id")
    revs = edits_of(tables, until, actors)
    flagged = flag_counted(revs, tables.page, rules.namespaces)
    if flagged is not None:
        # Ids hardly repeat, so nothing is gained by grouping them before the shuffle.
        edits = dealt_out(flagged.select("rev_id", "rev_actor", "ts", "counted"), tables.logged, "rev_id").dropDuplicates(["rev_id"])
        return edits.groupBy("rev_actor", *keys).agg(*activity_aggregates(recent_after))
    pages = counted_page_ids(tables.page, rules.namespaces)
    groups = dealt_out(revs, tables.logged, "rev_id").dropDuplicates(["rev_id"]).select("rev_actor", "rev_page", "ts", *keys, F.lit(True).alias("counted"))
    names = [c for c in groups.columns if c not in ("rev_page", "ts", "counted")]
    groups = groups.groupBy(*names, "rev_page").agg(*activity_aggregates(recent_after))
    flagged = groups.join(pages, groups.rev_page == pages.counted_page_id, "left")
    for c in ("main_edits", "main_recent"):
        flagged = flagged.withColumn(c, F.when(F.col("counted_page_id").isNotNull(), F.col(c)).otherwise(0))
    return flagged.groupBy(*names).agg(*combine_aggregates())


def user_activity(tables: WikiTables, rules: Rules, as_of: datetime, until: datetime | None = None,
                  users: DataFrame | None = None) -> DataFrame:
    """Per-user activity, keyed by ``actor_user`` (existence of the account row
    not yet checked): ``user_id, edits, main_edits, main_recent, first_edit,
    last_edit``.  ``users`` narrows the work as in :func:`actor_totals`; others
    may still appear."""
    per_actor = actor_totals(tables, rules, recent_cutoff(ts_literal(as_of), rules), (), until, users)
    return attribute_to_accounts(per_actor, tables, combine_aggregates())


def daily_activity(tables: WikiTables, rules: Rules, run_time: time, users: DataFrame | None = None) -> DataFrame:
    """One row per account and day with edits: ``user_id, as_of_date, edits,
    main_edits, first_edit``.

    A day ends with its daily run: it holds the edits after ``run_time`` of the
    day before, up to and including ``run_time`` of ``as_of_date``.  ``users``
    narrows the work as in :func:`actor_totals`.
    """
    per_actor = actor_totals(tables, rules, None, (run_date(F.col("ts"), run_time).alias("as_of_date"),), users=users)
    owned = per_actor.join(actor_accounts(tables.actor), per_actor.rev_actor == F.col("actor_id"))
    per_user = dealt_out(owned, tables.logged, "user_id").groupBy("user_id", "as_of_date").agg(*combine_aggregates())
    owned = per_user.join(tables.account.select("user_id"), "user_id", "left_semi")
    return owned.select("user_id", "as_of_date", "edits", "main_edits", "first_edit")


def account_activity(tables: WikiTables, rules: Rules, as_of: datetime, until: datetime | None = None) -> DataFrame:
    """One row per account with at least one attributed edit."""
    activity = user_activity(tables, rules, as_of, until)
    return activity.join(tables.account.select("user_id"), "user_id", "left_semi")


def write_keyed_by_user(df: DataFrame, path: str, files: int) -> DataFrame:
    """Store a per-account table hash-partitioned by ``user_id`` into
    ``files`` files, each sorted by ``user_id``, so that
    lookups by account can skip row groups by their statistics.  Returns the
    stored table."""
    (df.repartition(files, "user_id").sortWithinPartitions("user_id")
     .write.mode("overwrite").parquet(path))
    return df.sparkSession.read.parquet(path)


def first_edits(tables: WikiTables) -> DataFrame:
    """Earliest edit of every account, in any namespace and on any page."""
    edits = parsed_revisions(tables.revision).select("rev_actor", "ts")
    # The minimum is insensitive to repeated deliveries, so no dedup is needed.
    per_actor = edits.groupBy("rev_actor").agg(F.min("ts").alias("first_edit"))
    per_user = attribute_to_accounts(per_actor, tables, [F.min("first_edit").alias("first_edit")])
    return per_user.join(tables.account.select("user_id"), "user_id", "left_semi")


def attributed_edits(tables: WikiTables) -> DataFrame:
    """Distinct edits resolved to existing accounts, with the page namespace
    (null for deleted pages).

    The output is one row per edit, so the dimensions join the log itself;
    each is broadcast after a count proves it small, and otherwise
    joins by sort-merge, where adaptive execution splits the partitions of
    busy actors and pages.
    """
    revs = parsed_revisions(tables.revision).select("rev_id", "rev_page", "rev_actor", "ts").dropDuplicates(["rev_id"])
    accounts = tables.account.select("user_id", decode_name("user_name").alias("user_name"))
    owners = actor_accounts(tables.actor).join(accounts, "user_id")
    owned = revs.join(broadcast_if_small(owners), revs.rev_actor == F.col("actor_id"))
    pages = broadcast_if_small(tables.page.select("page_id", "page_namespace"))
    with_ns = owned.join(pages, owned.rev_page == pages.page_id, "left")
    return with_ns.select("rev_id", "user_id", "user_name", "ts", "page_namespace")


def edit_log_validation(tables: WikiTables, as_of: datetime) -> DataFrame:
    """Data-quality counts over the edit log; no row is dropped from the log.

    Distinct edits are counted per page and actor, then per actor, before the
    dimension tables join, so busy pages and actors reach the joins as few rows.
    """
    parsed = parsed_revisions(tables.revision).select("rev_id", "rev_page", "rev_actor", "ts")
    edits = parsed.groupBy("rev_id").agg(
        F.count(F.lit(1)).alias("copies"), *(F.min(c).alias(c) for c in ("rev_page", "rev_actor", "ts")))
    per_page = edits.groupBy("rev_page", "rev_actor").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ts") > ts_literal(as_of)).alias("after_as_of"))
    pages = tables.page.select(F.col("page_id").alias("known_page"))
    per_actor = per_page.join(pages, per_page.rev_page == pages.known_page, "left").groupBy("rev_actor").agg(
        *(F.sum(c).alias(c) for c in ("rows", "n", "after_as_of")),
        F.sum(F.when(F.col("known_page").isNull(), F.col("n"))).alias("unknown_page"))
    actors = tables.actor.select(F.col("actor_id").alias("known_actor"), "actor_user")
    accounts = tables.account.select(F.col("user_id").alias("known_user"))
    owned = per_actor.join(actors, per_actor.rev_actor == actors.known_actor, "left").join(
        accounts, F.col("actor_user") == accounts.known_user, "left")
    n, no_user = F.col("n"), F.col("actor_user").isNull()
    counts = owned.agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") - n).alias("repeated_rows"),
        F.sum("unknown_page").alias("unknown_page"),
        F.sum(F.when(F.col("known_actor").isNull(), n)).alias("unknown_actor"),
        F.sum(F.when(F.col("known_actor").isNotNull() & no_user, n)).alias("anonymous"),
        F.sum(F.when(~no_user & F.col("known_user").isNull(), n)).alias("unknown_account"),
        F.sum("after_as_of").alias("after_as_of"))
    late = late_edits(parsed).agg(F.count_distinct("rev_id").alias("late"))
    return stacked(counts, counts.columns).unionByName(stacked(late, ["late"]))


def stacked(df: DataFrame, names: list[str]) -> DataFrame:
    """One-row counts as ``check_name, cnt`` rows; a missing count is 0."""
    return df.select(F.expr(
        f"stack({len(names)}, " + ", ".join(f"'{c}', coalesce({c}, 0L)" for c in names) + ") as (check_name, cnt)"
    ))


def late_edits(edits: DataFrame) -> DataFrame:
    """``rev_id, ts`` of the edits whose timestamp is earlier than that of some
    edit with a smaller id; repeated rows stay repeated."""
    return _with_maximum_before(edits.select("rev_id", "ts"), "rev_id").where("ts < before").select("rev_id", "ts")


def _with_maximum_before(rows: DataFrame, key: str, bits: int = 63) -> DataFrame:
    """Add ``before``, the latest ``ts`` among the rows with a smaller ``key``.

    Rows are cut into blocks of 2 ** ``BLOCK_BITS`` consecutive keys.  The maxima
    of the blocks before come from the same step on the table of blocks, so no
    task sorts more than one block, however the keys are spread.
    """
    earlier = Window.orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    if bits <= BLOCK_BITS:
        return rows.withColumn("before", F.max("ts").over(earlier))
    block = f"{key}_block"
    rows = rows.withColumn(block, F.shiftright(key, BLOCK_BITS))
    # Few rows, read more than once: stored, so that the log is not.
    latest = reliable_checkpoint(rows.groupBy(block).agg(F.max("ts").alias("ts")))
    blocks = _with_maximum_before(latest, block, bits - BLOCK_BITS)
    joined = rows.join(blocks.select(block, F.col("before").alias("carried")), block)
    within = Window.partitionBy(block).orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    return joined.withColumn("before", F.greatest(F.max("ts").over(within), "carried")).drop(block, "carried")
