"""Repair the turn structure of conversations at the lowest cost.

A sound conversation is empty, or has an optional system turn and then turns of
user and assistant in pairs.  Turns are kept, given another role, deleted or
inserted, and a Viterbi search over the four states of that grammar finds the
cheapest edits.  It runs on the pieces of a conversation in parallel:

* Each piece starts at its end from a speculative vector of costs, one for each
  state, and works back to its beginning.
* In fix-up passes, a piece whose successor found another vector runs again.  Costs
  that differ only by a constant lead to the same edits, and vectors soon become
  equal in this sense, so few pieces run more than once.
* With the true vectors, each piece traces its best edits for every state that it
  may be entered in; the pieces are then stitched together from the front.

No task holds more of a conversation than one piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from franchise.llm.ordering import joined_sha256, numbered
from franchise.llm.storage import stored

# Turns in a piece.
PIECE = 256
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after the next inserted or relabelled turn.
NEXT = (USER, USER, ASSISTANT, USER)
FAR = 1 << 20
WHITE = " \t\n\v\f\r"
NO_TEXT_SHA256 = hashlib.sha256(b"").hexdigest()


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, if it may stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == "ua"[NEXT[state] == ASSISTANT] else None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Lower each state's cost where inserting turns first is cheaper."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, FAR, FAR, 0])


@lru_cache(maxsize=1 << 16)
def _options(after: tuple[int, ...], turn: str) -> tuple[tuple[tuple[int, str, int], ...], ...]:
    """For each state, the ways to deal with ``turn``: cost to the end, letter, next state.
    ``turn`` is the initial of its role and its fault."""
    initial, fault = turn
    ways = []
    for state in range(4):
        found = [(DELETE + after[state], "D", state)]
        if fault not in "bd":
            worse = TRUNCATED if fault == "t" else 0
            keep = _kept(state, initial)
            if keep is not None:
                found.append((worse + after[keep], "K", keep))
            found.append((worse + REROLE + after[NEXT[state]], "R", NEXT[state]))
        ways.append(tuple(found))
    return tuple(ways)


@lru_cache(maxsize=1 << 16)
def _before(after: tuple[int, ...], turn: str) -> tuple[tuple[int, ...], int]:
    """Costs to the end before ``turn``, less their minimum, and that minimum."""
    costs = _with_inserts([min(ways)[0] for ways in _options(after, turn)])
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(maxsize=1 << 16)
def _edit(after: tuple[int, ...], turn: str, state: int) -> tuple[str, int]:
    """The first letters, in alphabetical order, of a cheapest way through
    ``turn``: any inserted turns, then the edit of the turn itself.  Small letters
    stand for turns that become an assistant's."""
    options = _options(after, turn)
    costs = _with_inserts([min(ways)[0] for ways in options])
    letters = ""
    while True:
        best = min([(letter, to) for cost, letter, to in options[state] if cost == costs[state]]
                   + [("I", NEXT[state])] * (INSERT + costs[NEXT[state]] == costs[state]))
        letters += best[0].lower() if best[0] in "IR" and best[1] == ASSISTANT else best[0]
        state = best[1]
        if best[0] != "I":
            return letters, state


def _turns(piece: str) -> list[str]:
    return [piece[i:i + 2] for i in range(0, len(piece), 2)]


def _costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Work back through pieces from the costs at their ends."""
    for rows in batches:
        fronts, sums = [], []
        for piece, costs in zip(rows["piece"], rows["after"]):
            costs, total = tuple(int(c) for c in costs), 0
            for turn in reversed(_turns(piece)):
                costs, least = _before(costs, turn)
                total += least
            fronts.append(list(costs))
            sums.append(total)
        yield rows.assign(front=fronts, total=sums)


def _trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each piece for every state in which it may be entered."""
    for rows in batches:
        ways = []
        for piece, costs in zip(rows["piece"], rows["after"]):
            turns, costs = _turns(piece), tuple(int(c) for c in costs)
            behind = [costs]
            for turn in reversed(turns[1:]):
                behind.append(_before(behind[-1], turn)[0])
            found = []
            for state in range(4):
                edits = []
                for turn, after in zip(turns, reversed(behind)):
                    letters, state = _edit(after, turn, state)
                    edits.append(letters)
                found.append({"edits": edits, "leaves": state})
            ways.append(found)
        yield rows[["conv", "part"]].assign(ways=ways)


def _entered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the states through the pieces of each conversation in order."""
    conv, state = None, START
    for rows in batches:
        states = []
        for at, leaves in zip(rows["conv"], rows["leaves"]):
            if at != conv:
                conv, state = at, START
            states.append(state)
            state = int(leaves[state])
        yield rows[["conv", "part"]].assign(state=states)


def _settled(pieces: DataFrame) -> DataFrame:
    """Add to each piece the true costs ``after`` it, up to a constant, the costs at
    its ``front`` and the constant ``total`` between the two."""
    by_conv = Window.partitionBy("conv").orderBy("part")
    vector = lambda costs: F.array(*(F.lit(c) for c in costs))
    last = F.lead("part").over(by_conv).isNull()
    shape = "conv long, part long, piece string, last boolean, after array<int>, front array<int>, total long"
    # A guess that is wrong until the fix-up: any state may end a piece.
    guess = pieces.withColumn("last", last).withColumn("after", F.when(F.col("last"), vector(END)).otherwise(vector((0, 0, 0, 0))))
    known = stored(guess.mapInPandas(_costs, shape))
    while True:
        needed = F.when(F.col("last"), F.col("after")).otherwise(F.lead("front").over(by_conv))
        checked = stored(known.withColumn("needed", needed))
        wrong = checked.where("after != needed")
        if wrong.isEmpty():
            return known
        again = wrong.select("conv", "part", "piece", "last", F.col("needed").alias("after")).mapInPandas(_costs, shape)
        known = stored(checked.where("after = needed").drop("needed").unionByName(again))


def diagnosed(turns: DataFrame) -> DataFrame:
    """``conv, place, turn, role, text, fault``: the turns in order, each with its
    first fault: ``b`` (blank text), ``d`` (role and text occurred earlier), ``t``
    (text breaks off without ``.``, ``!`` or ``?``) or ``-``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").alias("conv"), "turn", role.alias("role"), text.alias("text"))
    placed = stored(numbered(rows, "conv", ["turn", "role", "text"], [F.col(c) for c in ("turn", "role", "text")]))
    content = F.sha2(F.concat(F.sha2("role", 256), F.col("text")), 256)
    first = placed.groupBy("conv", content.alias("content")).agg(F.min("place").alias("place")).select(
        "conv", "place", F.lit(True).alias("new"))
    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(ending == "", "b").when(F.col("new").isNull(), "d")
             .when(~ending.isin(".", "!", "?"), "t").otherwise("-"))
    return stored(placed.join(first, ["conv", "place"], "left").select("conv", "place", "turn", "role", "text", fault.alias("fault")))


def repair(turns: DataFrame, piece_turns: int = PIECE) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that give each conversation a sound structure.

    ``turns`` has ``conv_id, turn, role, text``, ordered by ``turn``, nulls first,
    then by role and text.  A null role or text is empty; rows without ``conv_id``
    are ignored.  A role counts by its initial.  Keeping a turn costs nothing, the
    role of another speaker 1, deletion 2, and an inserted turn without text 5.
    Blank and repeated turns must go; a turn that breaks off costs 5 if it stays.
    Of equally cheap repairs, the one whose letters (D, I, K, R) come first in the
    alphabet is taken.

    * edits: the rows of :func:`diagnosed` with ``edits``: a letter for each turn to
      insert before it, then its own.  ``I`` and ``R`` make a user's turn, ``i`` and
      ``r`` an assistant's.
    * costs: ``conv, cost, closing`` with the letters of turns to insert at the end,
      and ``audit``, all letters of the conversation as capitals.
    """
    rows = diagnosed(turns)
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    part = F.floor((F.col("place") - 1) / piece_turns).alias("part")
    code = F.struct("place", F.concat(initial, "fault").alias("code"))
    pieces = stored(rows.groupBy("conv", part).agg(F.array_sort(F.collect_list(code)).alias("codes"))
                    .select("conv", "part", F.array_join("codes.code", "").alias("piece")))
    known = _settled(pieces)
    ways = stored(known.mapInPandas(_trace, "conv long, part long, ways array<struct<edits: array<string>, leaves: int>>"))
    # A row for each piece passes here, not for each turn.
    states = stored(ways.select("conv", "part", F.col("ways.leaves").alias("leaves")).repartition("conv")
                    .sortWithinPartitions("conv", "part").mapInPandas(_entered, "conv long, part long, state int"))
    taken = stored(ways.join(states, ["conv", "part"]).select("conv", "part", F.col("ways")[F.col("state")].alias("way")))
    edits = taken.select("conv", "part", F.posexplode("way.edits").alias("i", "edits")).select(
        "conv", (F.col("part") * piece_turns + F.col("i") + 1).alias("place"), "edits")

    closing = F.when(F.col("state") == USER, "i").when(F.col("state") == SYSTEM, "Ii").otherwise("")
    letters = F.struct("part", F.array_join("way.edits", "").alias("letters"))
    audits = taken.groupBy("conv").agg(F.max_by("way.leaves", "part").alias("state"),
                                       F.array_sort(F.collect_list(letters)).alias("parts")).select(
        "conv", closing.alias("closing"), F.upper(F.concat(F.array_join("parts.letters", ""), closing)).alias("audit"))
    costs = known.groupBy("conv").agg((F.sum("total") + F.min_by(F.col("front")[START], "part")).alias("cost"))
    return rows.join(edits, ["conv", "place"]), stored(costs.join(audits, "conv"))


def repaired_turns(edits: DataFrame, costs: DataFrame) -> DataFrame:
    """``conv, place, step, role, text``: the repaired conversations, in order of
    ``place`` and ``step``.  Inserted turns have an empty text."""
    ends = edits.groupBy("conv").agg((F.max("place") + 1).alias("place")).join(costs.where("closing != ''"), "conv")
    letters = edits.select("conv", "place", "role", "text", "edits").unionByName(ends.select(
        "conv", "place", F.lit("").alias("role"), F.lit("").alias("text"), F.col("closing").alias("edits")))
    steps = letters.select("conv", "place", "role", "text", F.posexplode(F.split("edits", "")).alias("step", "letter"))
    role = F.when(F.col("letter").isin("I", "R"), "user").when(F.col("letter").isin("i", "r"), "assistant").otherwise(F.col("role"))
    text = F.when(F.lower("letter") == "i", "").otherwise(F.col("text"))
    return steps.where("letter in ('I', 'i', 'K', 'R', 'r')").select("conv", "place", "step", role.alias("role"), text.alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, piece_turns: int = PIECE) -> DataFrame:
    """One row for each conversation, also for those that only ``conversations``
    (``conv_id``) names: ``conv_id``; ``gaps``, the numbers missing between its
    first and last ``turn``; how many turns are ``blank``, ``duplicate`` and
    ``truncated``; ``illegal``, neighbours whose roles may not follow each other;
    ``cost`` and ``audit`` of the repair as in :func:`repair`; and
    ``repaired_sha256``, the digest of the repaired ``role:text`` lines."""
    edits, costs = repair(turns, piece_turns)
    edits = stored(edits)
    count = lambda fault: F.count_if(F.col("fault") == fault)
    faults = edits.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"))
    initials = edits.select("conv", "place", F.substring("role", 1, 1).alias("initial"))
    pairs = initials.join(initials.select("conv", (F.col("place") + 1).alias("place"), F.col("initial").alias("before")), ["conv", "place"])
    illegal = pairs.groupBy("conv").agg(F.count_if(~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"))
    lines = repaired_turns(edits, costs).select("conv", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    digests = joined_sha256(lines, ["conv"], ["place", "step"], "line", "\n")

    ids = turns.where("conv_id is not null").select(F.col("conv_id").alias("conv"))
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id"))
    found = ids.distinct().join(faults, "conv", "left").join(illegal, "conv", "left").join(costs, "conv", "left").join(digests, "conv", "left")
    return found.select(
        F.col("conv").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.lit(NO_TEXT_SHA256)).alias("repaired_sha256"))
