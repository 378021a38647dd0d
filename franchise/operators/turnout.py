"""Turnout of community polls among all who were entitled while they ran.

An account had no vote in a poll if one of the gaps between its periods of
entitlement covers the poll from first to last vote.  An account has at most one
such gap, so the electorate is all accounts less those gaps.

Counting them takes no pair of poll and account.  Gaps are counted by the day they
end, for each run of 1, 2, 4, ... days in which they start; the days before a poll
are a few such runs.  Only gaps that start or end on the very day of a poll's first
or last vote are compared by the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from franchise.functions.timestamps import epoch_seconds
from franchise.session import reliable_checkpoint

DAY = 86400
NEVER = 1 << 40


def _gaps(roll: DataFrame) -> DataFrame:
    """``since, until, from_day, to_day`` of the times without entitlement, in seconds."""
    by_user = Window.partitionBy("user_id").orderBy("valid_from")
    start, end = epoch_seconds("valid_from"), epoch_seconds("valid_to")
    before = roll.select(F.coalesce(F.lag(end).over(by_user), F.lit(0)).alias("since"), start.alias("until"))
    after = roll.groupBy("user_id").agg(F.max(end).alias("since")).select("since", F.lit(NEVER).alias("until"))
    day = lambda c: F.floor(F.col(c) / DAY)
    return reliable_checkpoint(before.unionByName(after).select("since", "until", day("since").alias("from_day"), day("until").alias("to_day")))


def _covering(polls: DataFrame, gaps: DataFrame) -> DataFrame:
    """``page_id, n``: the gaps that cover each poll, in parts to be added up."""
    levels = (polls.agg(F.max("from_day")).first()[0] or 0).bit_length()
    steps = F.sequence(F.lit(0), F.lit(max(levels - 1, 0)))
    run = lambda k: F.struct(k.alias("level"), F.call_function("shiftright", F.col("from_day"), k).alias("run"))
    ended = gaps.select("to_day", F.explode(F.transform(steps, run)).alias("r")).groupBy("r.level", "r.run", "to_day").agg(
        F.count("*").alias("n"))
    # The days before a day are one run for each bit that is set in its number.
    earlier = F.filter(F.transform(steps, run), lambda r: r["run"] % 2 == 1)
    asked = polls.select("page_id", "to_day", F.explode(earlier).alias("r")).select(
        "page_id", "to_day", "r.level", (F.col("r.run") - 1).alias("run"))
    marks = ended.unionByName(asked.select("level", "run", "to_day").distinct().withColumn("n", F.lit(0).cast("long")))
    # A run has a row for each day at most.
    later = Window.partitionBy("level", "run").orderBy("to_day").rangeBetween(1, Window.unboundedFollowing)
    left = marks.groupBy("level", "run", "to_day").agg(F.sum("n").alias("n")).withColumn("n", F.coalesce(F.sum("n").over(later), F.lit(0)))
    whole = asked.join(left, ["level", "run", "to_day"]).select("page_id", "n")

    other = gaps.select("since", "until", F.col("from_day").alias("gap_from"), F.col("to_day").alias("gap_to"))
    ends = polls.join(other, F.col("to_day") == F.col("gap_to")).where("gap_from < from_day and until > last")
    starts = polls.join(other, F.col("from_day") == F.col("gap_from")).where("since <= first and until > last")
    return whole.union(ends.union(starts).groupBy("page_id").agg(F.count("*").alias("n")))


def poll_turnout(votes: DataFrame, roll: DataFrame) -> DataFrame:
    """``page_id, first_vote, last_vote, votes, valid_votes, electorate, turnout``
    for every poll with a vote.

    ``votes`` and ``roll`` are results of
    :func:`~franchise.operators.electoral_roll.check_votes` and
    :func:`~franchise.operators.electoral_roll.electoral_roll`.  The electorate are
    all accounts entitled at some second from the first to the last vote; turnout is
    the valid votes' part of it, null if it is empty.
    """
    polls = reliable_checkpoint(votes.groupBy("page_id").agg(
        F.min("voted_at").alias("first_vote"), F.max("voted_at").alias("last_vote"),
        F.count("*").alias("votes"), F.count_if("entitled").alias("valid_votes")))
    times = polls.select("page_id", epoch_seconds("first_vote").alias("first"), epoch_seconds("last_vote").alias("last"))
    times = times.withColumns({"from_day": F.floor(F.col("first") / DAY), "to_day": F.floor(F.col("last") / DAY)})
    away = _covering(times, _gaps(roll)).groupBy("page_id").agg(F.sum("n").alias("away"))
    electorate = roll.select("user_id").distinct().count() - F.coalesce("away", F.lit(0))
    return polls.join(away, "page_id", "left").withColumn("electorate", electorate).select(
        "page_id", "first_vote", "last_vote", "votes", "valid_votes", "electorate",
        F.try_divide(F.col("valid_votes").cast("double"), F.col("electorate")).alias("turnout"))
