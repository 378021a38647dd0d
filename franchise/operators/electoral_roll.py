"""Every period in which an account was entitled to vote, and votes held against it.

Entitlement changes at single edits: when one is made, and when it stops being
recent.  Sorting all edits of an account would put a third of the log into one
task, so days come first.  Counts per account and day settle every day on which
the rules hold, or fail, whatever the order of its edits.  Only the other days,
few for any account, are followed edit by edit, each in a group of its own.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from franchise.functions.timestamps import epoch_seconds, from_epoch_seconds, parse_ts14, run_date
from franchise.operators.activity import actor_accounts, daily_activity, distinct_edits
from franchise.operators.eligibility import qualified_accounts
from franchise.rules import CALENDAR, Rules
from franchise.session import broadcast_if_small, dealt_out, reliable_checkpoint
from franchise.sources.tables import WikiTables, as_text, parsed_revisions

DAY = 86400
MIDNIGHT = time(0)


def _changes(counts: DataFrame, at: str, n: str, later: int) -> DataFrame:
    """``user_id``, ``at``, ``made`` and ``aged``: edits made at a moment, and
    edits that stop being recent then, ``later`` after they were made."""
    return counts.select("user_id", F.explode(F.array(
        F.struct(F.col(at), F.col(n).alias("made"), F.lit(0).cast("long").alias("aged")),
        F.struct((F.col(at) + later).alias(at), F.lit(0).cast("long").alias("made"), F.col(n).alias("aged")),
    )).alias("m")).groupBy("user_id", f"m.{at}").agg(F.sum("m.made").alias("made"), F.sum("m.aged").alias("aged"))


def electoral_roll(tables: WikiTables, rules: Rules) -> DataFrame:
    """``user_id, valid_from, valid_to``: the unbroken periods in which an
    account meets all rules, counting only edits made by then.

    ``valid_to`` is the first second after the period.  Periods of an account
    neither overlap nor touch.  Counter and groups are taken as stored now.
    Needs fixed cutoffs.
    """
    if rules.cutoff_mode == CALENDAR:
        raise ValueError("an electoral roll needs fixed cutoffs")
    qualified = qualified_accounts(tables, rules)
    activity = daily_activity(tables, rules, MIDNIGHT, qualified).join(qualified, "user_id", "left_semi")
    # Days end with, and include, midnight.
    day = F.datediff("as_of_date", F.lit("1970-01-01").cast("date")).cast("long")
    days = reliable_checkpoint(activity.select("user_id", day.alias("day"), "main_edits", "first_edit"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counted = dealt_out(days.where("main_edits > 0"), tables.logged, "user_id")
    state = _changes(counted, "day", "main_edits", rules.recent_days).select(
        "*", F.coalesce(F.sum("made").over(before), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.col("made") - F.col("aged")).over(before), F.lit(0)).alias("recent"))
    fails = (F.col("total") + F.col("made") < rules.min_total) | (F.col("recent") + F.col("made") < rules.min_recent)
    holds = (F.col("total") >= rules.min_total) & (F.col("recent") - F.col("aged") >= rules.min_recent)
    state = reliable_checkpoint(state.select(
        "user_id", "day", "total", "recent", F.when(fails, False).when(holds, True).alias("holds")))
    settled = state.where("holds is not null").select(
        "user_id", ((F.col("day") - 1) * DAY + 1).alias("second"), "holds")
    followed = _followed(tables, rules, state.where("holds is null").drop("holds"))

    by_user = Window.partitionBy("user_id").orderBy("second")
    turns = dealt_out(settled.unionByName(followed), tables.logged, "user_id").withColumn("was", F.lag("holds", 1, False).over(by_user)).where("holds != was")
    periods = turns.withColumn("until", F.lead("second").over(by_user)).where("holds")
    tenured = days.groupBy("user_id").agg((epoch_seconds(F.min("first_edit")) + rules.tenure_days * DAY).alias("tenured"))
    return periods.join(tenured, "user_id").withColumn("since", F.greatest("second", "tenured")).where("since < until").select(
        "user_id", from_epoch_seconds(F.col("since")).alias("valid_from"), from_epoch_seconds(F.col("until")).alias("valid_to"))


def _followed(tables: WikiTables, rules: Rules, open_days: DataFrame) -> DataFrame:
    """``user_id, second, holds`` at every change within ``open_days``, which
    carry the ``total`` and ``recent`` edits before each day."""
    def day_of(ts: Column) -> Column:
        return F.datediff(run_date(ts, MIDNIGHT), F.lit("1970-01-01").cast("date")).cast("long")

    # Edits count on the day they are made and on the day they age.
    wanted = open_days.select("user_id", F.explode(F.array(F.col("day"), F.col("day") - rules.recent_days)).alias("wanted_day"))
    wanted = reliable_checkpoint(wanted.distinct().join(actor_accounts(tables.actor), "user_id").select(
        F.col("actor_id").alias("wanted_actor"), "wanted_day"))
    log = as_text(tables.revision, "rev_timestamp")
    made_then = (F.col("rev_actor") == F.col("wanted_actor")) & (day_of(parse_ts14("rev_timestamp")) == F.col("wanted_day"))
    edits = distinct_edits(tables.with_revision(log.join(broadcast_if_small(wanted), made_then, "left_semi")), rules)
    seconds = edits.where("counted").groupBy("rev_actor", epoch_seconds("ts").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    owned = seconds.join(actor_accounts(tables.actor), seconds.rev_actor == F.col("actor_id"))
    moves = _changes(owned, "second", "n", rules.recent_days * DAY)
    moves = moves.withColumn("day", F.floor((F.col("second") - 1) / DAY) + 1).join(open_days, ["user_id", "day"])
    so_far = Window.partitionBy("user_id", "day").orderBy("second")
    holds = ((F.col("total") + F.sum("made").over(so_far) >= rules.min_total)
             & (F.col("recent") + F.sum(F.col("made") - F.col("aged")).over(so_far) >= rules.min_recent))
    moves = moves.select("user_id", "day", "second", holds.alias("holds"))
    turned = F.coalesce(F.col("holds") != F.lag("holds").over(so_far), F.lit(True))
    return moves.withColumn("turned", turned).where("turned").select("user_id", "second", "holds")


def check_votes(tables: WikiTables, polls: DataFrame, roll: DataFrame) -> DataFrame:
    """``page_id, user_id, voted_at, entitled`` for every vote.

    An account votes in a poll, a page in ``polls`` (column ``page_id``), with
    its first edit of the page.  It is entitled if the ``roll`` lists it at that
    second.
    """
    edits = parsed_revisions(tables.revision).select(F.col("rev_page").alias("page_id"), "rev_actor", "ts")
    first = edits.join(broadcast_if_small(polls.select("page_id")), "page_id", "left_semi").groupBy(
        "page_id", "rev_actor").agg(F.min("ts").alias("ts"))
    votes = (first.join(actor_accounts(tables.actor), first.rev_actor == F.col("actor_id"))
             .groupBy("page_id", "user_id").agg(F.min("ts").alias("voted_at"))
             .join(tables.account.select("user_id"), "user_id", "left_semi"))
    listed = roll.withColumnRenamed("user_id", "listed")
    at = (F.col("user_id") == F.col("listed")) & (F.col("valid_from") <= F.col("voted_at")) & (F.col("voted_at") < F.col("valid_to"))
    return votes.join(listed, at, "left").select("page_id", "user_id", "voted_at", F.col("listed").isNotNull().alias("entitled"))
