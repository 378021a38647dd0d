import hashlib
import random
from functools import cache

from franchise.llm.conversation_repair import repair_report

WHITE = " \t\n\v\f\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def brute(turns):
    """The report on one conversation, from a search over all repairs."""
    rows = sorted(((t is not None, t or 0, role or "", text or "") for t, role, text in turns))
    faults, seen = [], set()
    for _, _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i, last, inserts):
        found = []
        if inserts < 3:
            cost, letters, lines = best(i, NEXT[last], inserts + 1)
            found.append((cost + 5, "I" + letters, (NAMES[NEXT[last]] + ":", *lines)))
        if i == len(rows):
            return min(found + [(0, "", ()) if last in ("", "a") else (1000, "", ())])
        cost, letters, lines = best(i + 1, last, 0)
        found.append((cost + 2, "D" + letters, lines))
        if faults[i] not in ("blank", "duplicate"):
            role, text, late = rows[i][2], rows[i][3], 5 * (faults[i] == "truncated")
            if role[:1] == NEXT[last] or (role[:1], last) == ("s", ""):
                cost, letters, lines = best(i + 1, role[:1], 0)
                found.append((cost + late, "K" + letters, (f"{role}:{text}", *lines)))
            cost, letters, lines = best(i + 1, NEXT[last], 0)
            found.append((cost + late + 1, "R" + letters, (f"{NAMES[NEXT[last]]}:{text}", *lines)))
        return min(found)

    cost, audit, lines = best(0, "", 0)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[2][:1] + b[2][:1] for a, b in zip(rows, rows[1:])]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def reports(spark, conversations, **options):
    rows = [(conv, *turn, 1) for conv, turns in conversations.items() for turn in turns]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    return {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids, **options).collect()}


def made_up(seed, count, longest):
    """Conversations of made-up turns with faults of every kind."""
    rng = random.Random(seed)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", None, "", "tool", "usher"]
    texts = ["One.", "Two!", "Three? \n", "cut", "cut off", "", None, " \t\v", "é.", "."]
    return {c: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
                for _ in range(rng.randint(0, longest))] for c in range(count)}


def test_equals_exhaustive_search(spark):
    conversations = made_up(1, 300, 9) | {1000: [(i, "user", f"{i}.") for i in range(20)]}
    expected = {c: brute(turns) for c, turns in conversations.items()}
    assert reports(spark, conversations) == expected
    # Pieces of two turns start from wrong costs and need several passes.
    assert reports(spark, conversations, piece_turns=2) == expected


def test_empty_table(spark):
    assert reports(spark, {}) == {}
    assert reports(spark, {7: []}) == {7: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
