"""A small hand-made edit database with one account per rule boundary.

Run instant 2024-04-30 05:42:00 with the default rules: recent cutoff RC =
2023-05-01 05:42:00, tenure cutoff TC = 2024-03-01 05:42:00.  All names and
edits are made up for the tests.
"""

from datetime import datetime, timedelta

from franchise.sources.tables import ACCOUNT_SCHEMA, ACTOR_SCHEMA, PAGE_SCHEMA, REVISION_SCHEMA, USER_GROUPS_SCHEMA
from franchise.sources.tables import WikiTables

AS_OF = datetime(2024, 4, 30, 5, 42)
RC = datetime(2023, 5, 1, 5, 42)
TC = datetime(2024, 3, 1, 5, 42)
OLD = datetime(2010, 6, 15, 12)
NEW = datetime(2024, 4, 1)
SECOND = timedelta(seconds=1)

# Page ids by namespace; page 999 does not exist.
MAIN, TALK, USER, PROJECT, MISSING = 10, 11, 12, 14, 999


def _ts(t: datetime) -> str:
    return t.strftime("%Y%m%d%H%M%S")


def boundary_tables(spark) -> tuple[WikiTables, set[int]]:
    accounts = [  # user_id, counter, registration
        (1, 200, "20080101000000"), (2, 500, "20080101000000"), (3, 500, "20080101000000"),
        (4, 500, "20080101000000"), (5, 500, "20051225000000"), (6, 300, "20240201000000"),
        (7, 300, "20100101000000"), (8, 401, "20100101000000"), (9, 500, "20080101000000"),
        (10, 1000, None), (11, 199, "20080101000000"), (12, 250, "20100101000000"),
        (13, 600, "20080101000000"), (14, 500, "20080101000000"),
    ]
    edits: list[tuple[int, int, datetime]] = []  # actor, page, ts

    def add(actor, page, t, n=1):
        edits.extend((actor, page, t) for _ in range(n))

    def like_user_1(actor):
        add(actor, MAIN, OLD, 150)
        add(actor, MAIN, NEW, 50)

    like_user_1(101)
    add(102, MAIN, OLD, 149); add(102, MAIN, NEW, 50); add(102, TALK, OLD, 100)
    add(103, MAIN, OLD, 151); add(103, MAIN, NEW, 49); add(103, TALK, NEW, 10)
    add(104, MAIN, OLD, 150); add(104, MAIN, NEW, 49); add(104, MAIN, RC)
    add(105, MAIN, OLD, 150); add(105, MAIN, NEW, 49); add(105, MAIN, RC + SECOND)
    add(106, MAIN, TC); add(106, MAIN, NEW, 199)
    add(107, MAIN, TC + SECOND); add(107, MAIN, NEW, 199)
    add(108, USER, OLD); add(108, MAIN, NEW, 200)
    like_user_1(109)
    add(110, PROJECT, datetime(2003, 3, 3, 3, 3, 3)); add(110, MAIN, OLD, 300); add(110, MAIN, NEW, 60)
    like_user_1(111)
    add(112, MISSING, OLD); add(112, MAIN, NEW, 200)
    add(113, MAIN, OLD, 150); add(113, MAIN, NEW, 49); add(113, MAIN, AS_OF + timedelta(hours=1))
    like_user_1(199)  # an anonymous actor
    revision = [(i + 1, page, actor, _ts(t), False, 100) for i, (actor, page, t) in enumerate(edits)]
    revision += revision[:5]  # repeated deliveries
    pages = [(MAIN, 0, "A", False, 1), (TALK, 1, "B", False, 1), (USER, 2, "C", False, 1), (PROJECT, 4, "D", False, 1)]
    actors = [(u + 100, u, f"User {u}") for u, _, _ in accounts if u != 14] + [(199, None, "192.0.2.1")]
    account_rows = [(u, f"User {u}".encode(), c, r) for u, c, r in accounts]
    groups = [(9, "bot", None), (9, "sysop", None), (10, "sysop", None), (9, "bot", None)]
    tables = WikiTables(
        spark.createDataFrame(revision, REVISION_SCHEMA), spark.createDataFrame(pages, PAGE_SCHEMA),
        spark.createDataFrame(actors, ACTOR_SCHEMA), spark.createDataFrame(account_rows, ACCOUNT_SCHEMA),
        spark.createDataFrame(groups, USER_GROUPS_SCHEMA),
    )
    return tables, {1, 5, 6, 8, 10, 12, 13}
