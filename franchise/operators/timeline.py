"""Eligibility at many run instants in one job.

A daily series needs the cohort at every run instant ``t_0 < ... < t_{N-1}``
(all at the same time of day), counting only edits made by each instant.
Recomputing the cohort per instant would scan the log N times; instead the
log is reduced once to per-account slot counts and each account's eligibility
becomes a few index intervals.

**Slots.**  Every instant and every cutoff is either ``D @ run_time`` or
``D @ 23:59:59`` (a calendar cutoff on a day that does not exist).  Cutting
each day into two slots, ``(D-1 23:59:59, D run_time]`` and
``(D run_time, D 23:59:59]``, makes ``ts <= X`` for any such boundary ``X`` a
comparison of slot ids, so an edit is fully described by its slot.

**Slot classes.**  For a slot ``s``, with ``x_t, x_R, x_T`` the slots of the
instants, recent cutoffs and tenure cutoffs:

* ``enter(s)  = #{i : x_t(i) < s}`` -- the edit exists from instant ``enter`` on;
* ``leave(s)  = #{i : x_R(i) < s}`` -- it is recent for ``enter <= i < leave``;
* ``tenure(s) = #{i : x_T(i) < s}`` -- it gives tenure from ``tenure`` on.

The slot table spans the requested instants plus the recent window: two rows a
day, so at most 7.3 million for all four-digit years.

**Intervals.**  Per account, counted edits become ``+c`` lifetime and recent
deltas at ``enter`` and ``-c`` recent deltas at ``leave``; a running sum per
account gives piecewise-constant counts, and the pieces that pass both
thresholds at or after the tenure index are the account's eligible intervals.
An account holds at most two events per distinct slot, so no group grows with
the log, however active the account.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from franchise.functions.timestamps import after_run, parse_optional_ts14, parse_ts14, recent_cutoff, tenure_cutoff
from franchise.operators.activity import actor_accounts, actor_totals
from franchise.operators.eligibility import qualified_accounts
from franchise.rules import CALENDAR, Rules
from franchise.session import broadcast_if_small, dealt_out
from franchise.sources.tables import WikiTables

RUN_TIME = time(5, 42)
_EPOCH_DAY = date(1970, 1, 1)


def slot_id(ts: Column, run_time: time) -> Column:
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DAY))
    return days.cast("long") * 2 + after_run(ts, run_time).cast("long")


def daily_instants(spark: SparkSession, first_day: date, last_day: date, run_time: time = RUN_TIME) -> DataFrame:
    """``idx, as_of_date, as_of`` for every day from ``first_day`` to ``last_day``."""
    n = (last_day - first_day).days + 1
    days = spark.range(n).select(F.col("id").alias("idx"), F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("as_of_date"))
    return _with_instant(days, run_time)


def instants_for_dates(dates: DataFrame, run_time: time = RUN_TIME) -> DataFrame:
    """``idx, as_of_date, as_of`` for a set of dates (column ``as_of_date``),
    numbered in date order.  The set is a list of run days, small next to the log."""
    w = Window.orderBy("as_of_date")
    numbered = dates.select("as_of_date").distinct().select((F.row_number().over(w) - 1).cast("long").alias("idx"), "as_of_date")
    return _with_instant(numbered, run_time)


def _with_instant(days: DataFrame, run_time: time) -> DataFrame:
    return days.withColumn("as_of", F.make_timestamp_ntz(
        F.year("as_of_date"), F.month("as_of_date"), F.dayofmonth("as_of_date"),
        F.lit(run_time.hour), F.lit(run_time.minute), F.lit(run_time.second),
    ))


def instant_cutoffs(instants: DataFrame, rules: Rules) -> DataFrame:
    """Add ``recent_cutoff`` and ``tenure_cutoff`` to each instant."""
    return instants.withColumn("recent_cutoff", recent_cutoff(F.col("as_of"), rules)).withColumn(
        "tenure_cutoff", tenure_cutoff(F.col("as_of"), rules)
    )


def slot_classes(instants: DataFrame, rules: Rules, run_time: time) -> tuple[DataFrame, int, int, int]:
    """Slot table ``slot, enter, leave, tenure`` and the bounds ``(lo, hi, n)``.

    Edits before ``lo`` behave exactly like edits in slot ``lo``; edits after
    ``hi`` exist at no instant.
    """
    cut = instant_cutoffs(instants, rules).select(
        slot_id(F.col("as_of"), run_time).alias("x_t"),
        slot_id(F.col("recent_cutoff"), run_time).alias("x_r"),
        slot_id(F.col("tenure_cutoff"), run_time).alias("x_tn"),
    )
    lo, hi, n = cut.agg(F.least(F.min("x_r"), F.min("x_tn")), F.max("x_t"), F.count(F.lit(1))).first()
    if not n:
        raise ValueError("no run instants")
    marks = cut.select(F.explode(F.array(
        F.struct(F.col("x_t").alias("slot"), F.lit(1).alias("t"), F.lit(0).alias("r"), F.lit(0).alias("tn")),
        F.struct(F.col("x_r").alias("slot"), F.lit(0).alias("t"), F.lit(1).alias("r"), F.lit(0).alias("tn")),
        F.struct(F.col("x_tn").alias("slot"), F.lit(0).alias("t"), F.lit(0).alias("r"), F.lit(1).alias("tn")),
    )).alias("m")).groupBy("m.slot").agg(F.sum("m.t").alias("t"), F.sum("m.r").alias("r"), F.sum("m.tn").alias("tn"))
    spark = instants.sparkSession
    slots = spark.range(lo, hi + 1).select(F.col("id").alias("slot")).join(marks, "slot", "left").na.fill(0)
    # The slot table is bounded by the calendar; one ordered pass is cheap.
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    classes = slots.select(
        "slot",
        F.coalesce(F.sum("t").over(before), F.lit(0)).cast("long").alias("enter"),
        F.coalesce(F.sum("r").over(before), F.lit(0)).cast("long").alias("leave"),
        F.coalesce(F.sum("tn").over(before), F.lit(0)).cast("long").alias("tenure"),
    )
    return classes, lo, hi, n


def _known_since(classed: DataFrame, classes: DataFrame) -> DataFrame:
    """Let rows that became known in the slot ``arrived`` count from then on only."""
    since = classes.select(F.col("slot").alias("arrived"), F.col("enter").alias("since"))
    known = classed.join(broadcast_if_small(since), "arrived")
    return known.withColumns({"enter": F.greatest("enter", "since"), "leave": F.greatest("leave", "enter", "since"),
                              "tenure": F.greatest("tenure", "since")})


def intervals_from_slots(per_user: DataFrame, tables: WikiTables, rules: Rules, classes: DataFrame, n: int) -> DataFrame:
    """Eligible index intervals ``user_id, start, end`` from per-account slot
    counts (rows may repeat a slot; they are summed), with the lifetime and
    recent edits ``life, recent``, which are the same all through an interval.
    With a column ``arrived``, a slot too, rows count at no earlier instant.

    One exchange on ``user_id`` serves the event sums and the per-account
    window alike.  An account has at most a few rows per slot of the bounded
    slot table, so even the busiest account is a small group.
    """
    qualified = qualified_accounts(tables, rules)
    classed = dealt_out(per_user, tables.logged, "user_id").join(qualified, "user_id").join(broadcast_if_small(classes), "slot")
    if "arrived" in per_user.columns:
        classed = _known_since(classed, classes)
    zero = F.lit(0).cast("long")
    events = classed.select("user_id", F.explode(F.array(
        F.struct(F.col("enter").alias("idx"), F.col("main").alias("d_life"), F.col("main").alias("d_recent"),
                 F.col("tenure").alias("tenure")),
        F.struct(F.col("leave").alias("idx"), zero.alias("d_life"), (-F.col("main")).alias("d_recent"),
                 F.col("tenure").alias("tenure")),
        F.struct(F.col("tenure").alias("idx"), zero.alias("d_life"), zero.alias("d_recent"),
                 F.col("tenure").alias("tenure")),
    )).alias("e")).groupBy("user_id", "e.idx").agg(
        F.sum("e.d_life").alias("d_life"), F.sum("e.d_recent").alias("d_recent"), F.min("e.tenure").alias("tenure")
    )
    by_user = Window.partitionBy("user_id").orderBy("idx")
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("user_id")
    pieces = events.select(
        "user_id", "idx",
        F.lead("idx", 1, n).over(by_user).alias("next_idx"),
        F.sum("d_life").over(running).alias("life"),
        F.sum("d_recent").over(running).alias("recent"),
        F.min("tenure").over(whole).alias("tenure_from"),
    )
    return pieces.where(
        (F.col("life") >= rules.min_total) & (F.col("recent") >= rules.min_recent)
    ).select(
        "user_id",
        F.greatest(F.col("idx"), F.col("tenure_from")).alias("start"),
        F.least(F.col("next_idx"), F.lit(n)).alias("end"), "life", "recent",
    ).where(F.col("start") < F.col("end"))


def eligibility_intervals(tables: WikiTables, rules: Rules, instants: DataFrame, run_time: time = RUN_TIME,
                          daily: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Per account, the index intervals ``[start, end)`` of instants at which it
    is eligible, counting only edits made by each instant; and the number of
    instants.  Counter and groups are taken as stored now.  Intervals of one
    account never overlap but may touch (one ends where the next starts).

    ``daily``, a stored result of :func:`~franchise.operators.activity.daily_activity`
    for the same ``run_time``, is read instead of the log.  Its days can't be cut
    where calendar cutoffs may fall, so it needs fixed cutoffs.
    """
    classes, lo, hi, n = slot_classes(instants, rules, run_time)
    if daily is not None:
        if rules.cutoff_mode == CALENDAR:
            raise ValueError("daily activity serves fixed cutoffs only")
        day = F.datediff("as_of_date", F.lit(_EPOCH_DAY)).cast("long")
        per_user = daily.select("user_id", F.greatest(day * 2, F.lit(lo)).alias("slot"), F.col("main_edits").alias("main"))
    else:
        # A row for every slot with any edit: the earliest slot gives tenure.
        slot = F.greatest(slot_id(F.col("ts"), run_time), F.lit(lo)).alias("slot")
        per_actor = actor_totals(tables, rules, None, (slot,), users=qualified_accounts(tables, rules))
        per_user = slots_of_accounts(per_actor.select("rev_actor", "slot", F.col("main_edits").alias("main")), tables)
    return intervals_from_slots(per_user.where(F.col("slot") <= hi), tables, rules, classes, n), n


def slots_of_accounts(per_actor: DataFrame, tables: WikiTables, more: list[str] = []) -> DataFrame:
    """``user_id, slot, main`` and the columns ``more`` from counts per actor and
    slot.  An account with two actors can have two rows for a slot."""
    owned = per_actor.join(actor_accounts(tables.actor), per_actor.rev_actor == F.col("actor_id"))
    return owned.select("user_id", "slot", "main", *more)


def size_series_from_intervals(intervals: DataFrame, instants: DataFrame, series: str = "grtv") -> DataFrame:
    """``as_of_date, cnt, series`` from eligible intervals; 0 when empty."""
    deltas = intervals.select(F.explode(F.array(
        F.struct(F.col("start").alias("idx"), F.lit(1).alias("d")),
        F.struct(F.col("end").alias("idx"), F.lit(-1).alias("d")),
    )).alias("e")).groupBy("e.idx").agg(F.sum("e.d").alias("d"))
    # One row per instant: the running sum runs over a table bounded by the instants.
    running = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = instants.select("idx", "as_of_date").join(deltas, "idx", "left").select(
        "as_of_date", F.coalesce(F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running), F.lit(0)).cast("bigint").alias("cnt")
    )
    return sized.select("as_of_date", "cnt", F.lit(series).alias("series"))


def cohort_size_series(tables: WikiTables, rules: Rules, instants: DataFrame,
                       run_time: time = RUN_TIME, series: str = "grtv", daily: DataFrame | None = None) -> DataFrame:
    """``as_of_date, cnt, series``: cohort size at every instant; 0 when empty.
    ``daily`` replaces the log as in :func:`eligibility_intervals`."""
    intervals, _ = eligibility_intervals(tables, rules, instants, run_time, daily)
    return size_series_from_intervals(intervals, instants, series)


def eligibility_spans(tables: WikiTables, rules: Rules, instants: DataFrame, run_time: time = RUN_TIME) -> DataFrame:
    """Per account eligible at some instant: ``first_day, last_day, days``."""
    intervals, _ = eligibility_intervals(tables, rules, instants, run_time)
    spans = intervals.groupBy("user_id").agg(
        F.min("start").alias("first_idx"), (F.max("end") - 1).alias("last_idx"),
        F.sum(F.col("end") - F.col("start")).cast("bigint").alias("days"),
    )
    days = F.broadcast(instants.select("idx", "as_of_date"))
    first = days.select(F.col("idx").alias("first_idx"), F.col("as_of_date").alias("first_day"))
    last = days.select(F.col("idx").alias("last_idx"), F.col("as_of_date").alias("last_day"))
    return spans.join(first, "first_idx").join(last, "last_idx").select("user_id", "first_day", "last_day", "days")


def cohort_changes(tables: WikiTables, rules: Rules, before: datetime, after: datetime) -> DataFrame:
    """Accounts in exactly one of the point-in-time cohorts at ``before`` and
    ``after`` (same time of day): ``user_id, direction`` ('joined' or 'left')."""
    if before.time() != after.time() or before >= after:
        raise ValueError("the two instants must be in order and share the time of day")
    spark = tables.account.sparkSession
    dates = spark.createDataFrame([(before.date(),), (after.date(),)], "as_of_date date")
    instants = instants_for_dates(dates, before.time())
    intervals, _ = eligibility_intervals(tables, rules, instants, before.time())
    flags = intervals.groupBy("user_id").agg(
        F.max((F.col("start") <= 0) & (F.col("end") > 0)).alias("in_a"),
        F.max((F.col("start") <= 1) & (F.col("end") > 1)).alias("in_b"),
    )
    return flags.where(F.col("in_a") != F.col("in_b")).select(
        "user_id", F.when(F.col("in_b"), F.lit("joined")).otherwise(F.lit("left")).alias("direction")
    )


def rule_cutoffs(instants: DataFrame) -> DataFrame:
    """``as_of_date, as_of`` and the four cutoffs (fixed and calendar, recent
    and tenure) of the default rules, each also as 14 digits."""
    from franchise.functions.timestamps import format_ts14, shift_days, shift_months

    at = F.col("as_of")
    cuts = {
        "recent_fixed": shift_days(at, 365), "tenure_fixed": shift_days(at, 60),
        "recent_calendar": shift_months(at, 12), "tenure_calendar": shift_months(at, 2),
    }
    cols = []
    for name, c in cuts.items():
        cols += [c.alias(name), format_ts14(c).alias(f"{name}_digits")]
    return instants.select("as_of_date", "as_of", *cols)


def cohort_turnover(tables: WikiTables, rules: Rules, instants: DataFrame, run_time: time = RUN_TIME) -> DataFrame:
    """``as_of_date, cnt, joined, left``: cohort size at each instant and how
    many accounts entered or left it since the previous instant.

    An interval ``[start, end)`` is an entry at ``start`` and an exit at
    ``end``.  Intervals of one account can touch (a count changed while the
    account stayed eligible), so entries and exits are netted per account and
    instant before they are counted."""
    intervals, n = eligibility_intervals(tables, rules, instants, run_time)
    net = intervals.select("user_id", F.explode(F.array(
        F.struct(F.col("start").alias("idx"), F.lit(1).alias("d")),
        F.struct(F.col("end").alias("idx"), F.lit(-1).alias("d")),
    )).alias("m")).groupBy("user_id", "m.idx").agg(F.sum("m.d").alias("d"))
    moves = net.groupBy("idx").agg(
        F.count_if(F.col("d") > 0).alias("joined"), F.count_if(F.col("d") < 0).alias("left")
    )
    running = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_instant = instants.select("idx", "as_of_date").join(moves, "idx", "left").na.fill(0, ["joined", "left"])
    return per_instant.select(
        "as_of_date",
        F.sum(F.col("joined") - F.col("left")).over(running).cast("bigint").alias("cnt"),
        F.when(F.col("idx") > 0, F.col("joined")).otherwise(F.lit(0)).cast("bigint").alias("joined"),
        F.when(F.col("idx") > 0, F.col("left")).otherwise(F.lit(0)).cast("bigint").alias("left"),
    )


def cohort_size_by_terms(tables: WikiTables, terms: DataFrame, rules: Rules, instants: DataFrame,
                         run_time: time = RUN_TIME) -> DataFrame:
    """``as_of_date, cnt, excluded``: cohort size at each instant with the group
    memberships of that instant, and how many accounts only these kept out.

    ``terms`` holds memberships as ``gt_user, gt_group, gt_start, gt_end``; a
    term includes its start but not its end, and null leaves a side open.
    """
    intervals, n = eligibility_intervals(tables, rules.with_(excluded_groups=()), instants, run_time)
    classes, lo, _, _ = slot_classes(instants, rules, run_time)
    marks = _meeting(intervals).unionByName(_memberships(terms, rules, classes, lo, n, run_time), allowMissingColumns=True)
    return _sizes_by_state(marks, instants, n, ["member"], {"cnt": {"member": False}, "excluded": {"member": True}})


def cohort_size_restated(tables: WikiTables, terms: DataFrame, counters: DataFrame, rules: Rules, instants: DataFrame,
                         run_time: time = RUN_TIME) -> DataFrame:
    """``as_of_date, cnt, low_counter``: cohort size at each instant with the group
    memberships and edit counters of that instant, and how many accounts failed the
    counter rule alone.

    ``counters`` is the log of counter writes as ``cl_id, cl_user, cl_time,
    cl_editcount``: a value holds until the account's next write, of several in one
    second the one with the highest id counts, and null or no value fails the rule.
    """
    passing = replace(tables, account=tables.account.withColumn("user_editcount", F.lit(rules.min_total).cast("long")))
    intervals, n = eligibility_intervals(passing, rules.with_(excluded_groups=()), instants, run_time)
    classes, lo, _, _ = slot_classes(instants, rules, run_time)
    at = parse_ts14("cl_time", "cl_time")
    writes = counters.select(F.col("cl_user").alias("user_id"), F.greatest(slot_id(at, run_time), F.lit(lo)).alias("slot"),
                             F.struct(at.alias("at"), "cl_id").alias("order"),
                             F.coalesce(F.col("cl_editcount") >= rules.min_total, F.lit(False)).cast("int").alias("high"))
    # The last write before each instant; later ones than all instants have no class.
    values = writes.join(broadcast_if_small(classes.select("slot", F.col("enter").alias("idx"))), "slot").groupBy("user_id", "idx").agg(
        F.max_by("high", "order").alias("high"))
    before = F.lag("high", 1, 0).over(Window.partitionBy("user_id").orderBy("idx"))
    turns = values.withColumn("high", F.col("high") - before).where("high != 0")
    marks = _meeting(intervals).unionByName(_memberships(terms, rules, classes, lo, n, run_time), allowMissingColumns=True)
    return _sizes_by_state(marks.unionByName(turns, allowMissingColumns=True), instants, n, ["member", "high"], {
        "cnt": {"member": False, "high": True}, "low_counter": {"member": False, "high": False}})


def _meeting(intervals: DataFrame) -> DataFrame:
    """``user_id, idx, meets``: +1 where an interval starts, -1 where it ends."""
    return intervals.select("user_id", F.explode(F.array(
        F.struct(F.col("start").alias("idx"), F.lit(1).alias("meets")), F.struct(F.col("end").alias("idx"), F.lit(-1).alias("meets")),
    )).alias("m")).select("user_id", "m.*")


def _memberships(terms: DataFrame, rules: Rules, classes: DataFrame, lo: int, n: int, run_time: time) -> DataFrame:
    """``user_id, idx, member``: +1 where a term of an excluded group starts, -1
    where it ends."""
    start, end = (parse_optional_ts14(c, c) for c in ("gt_start", "gt_end"))
    held = terms.where(F.col("gt_group").isin(list(rules.excluded_groups))).select(
        F.col("gt_user").alias("user_id"), start.alias("s"), end.alias("e")).where("s is null or e is null or s < e")
    ends = held.select("user_id", F.explode(F.array(
        F.struct(F.col("s").alias("at"), F.lit(0).alias("open"), F.lit(1).alias("d")),
        F.struct(F.col("e").alias("at"), F.lit(n).alias("open"), F.lit(-1).alias("d")),
    )).alias("m")).select("user_id", "m.*", F.greatest(slot_id(F.col("m.at"), run_time), F.lit(lo)).alias("slot"))
    # ``enter`` is the number of instants before the moment; after the last slot, all are.
    index = F.when(F.col("at").isNull(), F.col("open")).otherwise(F.coalesce("enter", F.lit(n))).cast("long")
    return ends.join(broadcast_if_small(classes.select("slot", "enter")), "slot", "left").select(
        "user_id", index.alias("idx"), F.col("d").alias("member"))


def _sizes_by_state(marks: DataFrame, instants: DataFrame, n: int, states: list[str],
                    counts: dict[str, dict[str, bool]]) -> DataFrame:
    """``as_of_date`` and, for each of ``counts``, how many accounts meet the rules at
    that instant while their ``states`` are as asked.  ``marks`` holds changes of
    ``meets`` and of the states per account and index."""
    # At most one row per account and instant is left for the running sums.
    columns = ["meets", *states]
    changes = marks.groupBy("user_id", "idx").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns))
    by_user = Window.partitionBy("user_id").orderBy("idx")
    held = changes.select("idx", F.lead("idx", 1, n).over(by_user).alias("next_idx"),
                          *((F.sum(c).over(by_user) > 0).alias(c) for c in columns)).where("meets")
    moves = held.select(*states, F.explode(F.array(
        F.struct(F.col("idx"), F.lit(1).alias("d")), F.struct(F.col("next_idx").alias("idx"), F.lit(-1).alias("d")),
    )).alias("m")).groupBy("m.idx").agg(*(
        F.sum(F.when(reduce(and_, (F.col(c) == v for c, v in asked.items())), F.col("m.d")).otherwise(0)).alias(name)
        for name, asked in counts.items()))
    running = Window.orderBy("idx")
    return instants.select("idx", "as_of_date").join(moves, "idx", "left").na.fill(0, list(counts)).select(
        "as_of_date", *(F.sum(c).over(running).alias(c) for c in counts))
