import tempfile
from datetime import date

from franchise.plans import daily
from franchise.sources import history as hist

# Made-up page lines with the kinds of damage the published series shows.
LINES = [
    (1, "date,cnt,series"),
    (2, '2024/01/01,10,"grtv"'),
    (3, '  2024/01/02,11,"grtv"  '),
    (4, ""),
    (5, '2024/01/04,13,"grtv"'),
    (6, '2024/01/04,14,"grtv"'),
    (7, '2024/02/30,15,"grtv"'),
    (8, '2024/01/05,,"grtv"'),
    (9, "2024/01/06,16"),
    (10, '2024/01/07,17,"grtv"<!-- note -->'),
    (11, '2024/13/01,18,"grtv"'),
    (12, '2024/01/08,19,"GRTV"'),
    (13, '2024/01/09,20,"grtv"'),
    (14, "   "),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "line_no bigint, line string")


def test_parse_keeps_latest_valid_line_per_day(spark):
    points = {r.as_of_date: r.cnt for r in hist.parse_history(lines_df(spark)).collect()}
    assert points == {date(2024, 1, 1): 10, date(2024, 1, 2): 11, date(2024, 1, 4): 14, date(2024, 1, 9): 20}


def test_rejects_exclude_layout_lines(spark):
    rejects = {r.line_no for r in hist.history_rejects(hist.classify_history_lines(lines_df(spark))).collect()}
    assert rejects == {7, 8, 9, 10, 11, 12}


def test_gaps_between_first_and_last_point(spark):
    gaps = {r.gap_date for r in hist.history_gaps(hist.parse_history(lines_df(spark))).collect()}
    assert gaps == {date(2024, 1, d) for d in (3, 5, 6, 7, 8)}


def test_upsert_replaces_only_the_run_day_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-")
    point = spark.createDataFrame([(date(2024, 1, 4), 99, "grtv")], "as_of_date date, cnt bigint, series string")
    for _ in range(2):
        out = {r.as_of_date: r.cnt for r in
               daily.upsert_history(spark, lines_df(spark), point, root + "/h", root + "/q").collect()}
    assert out == {date(2024, 1, 1): 10, date(2024, 1, 2): 11, date(2024, 1, 4): 99, date(2024, 1, 9): 20}
    assert spark.read.parquet(root + "/q").count() == 6
