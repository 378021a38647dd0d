import random
from datetime import datetime, timedelta

from franchise.operators.turnout import poll_turnout

START = datetime(2020, 1, 1)
ROLL = "user_id long, valid_from timestamp_ntz, valid_to timestamp_ntz"
VOTES = "page_id long, user_id long, voted_at timestamp_ntz, entitled boolean"


def test_equals_counting_every_account(spark):
    # Short times, so that periods and polls often start or end on one day or in one second.
    rng = random.Random(4)
    moment = lambda: START + timedelta(hours=6 * rng.randrange(80), seconds=rng.randrange(2))
    roll = []
    for user in range(60):
        cuts = sorted({moment() for _ in range(2 * rng.randint(1, 4))})
        roll += [(user, a, b) for a, b in zip(cuts[::2], cuts[1::2])]
    votes = [(page, user, moment(), rng.random() < 0.5) for page in range(150) for user in range(rng.choice([1, 1, 2, 5]))]
    want = {}
    for page in {v[0] for v in votes}:
        own = [v for v in votes if v[0] == page]
        first, last, valid = min(v[2] for v in own), max(v[2] for v in own), sum(v[3] for v in own)
        able = len({u for u, a, b in roll if a <= last and b > first})
        want[page] = (first, last, len(own), valid, able, valid / able if able else None)
    found = poll_turnout(spark.createDataFrame(votes, VOTES), spark.createDataFrame(roll, ROLL)).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == want


def test_without_votes_or_voters(spark):
    vote = (1, 2, START, False)
    assert poll_turnout(spark.createDataFrame([], VOTES), spark.createDataFrame([(1, START, START + timedelta(1))], ROLL)).collect() == []
    assert [tuple(r)[3:] for r in poll_turnout(spark.createDataFrame([vote], VOTES), spark.createDataFrame([], ROLL)).collect()] == [(1, 0, 0, None)]
