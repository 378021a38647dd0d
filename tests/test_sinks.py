import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from franchise.sources import pages, snapshot
from franchise.sources.pages import read_page, write_page

# Made-up names that stress quoting: quotes, tabs, a backslash, non-ASCII
# letters, emoji and trailing spaces.
ROWS = [
    (1, 'a "b" ä', 250, None, 60, 210),
    (2, "c\\d", 300, "20080101000000", 70, 220),
    (3, "tab\there ", 400, "", 80, 230),
    (4, "Zoë 🙂  ", 500, "20240229120000", 90, 240),
]
SCHEMA = ("user_id bigint, user_name string, user_editcount bigint, user_registration string, "
          "user_editcount_ns0_last_year bigint, user_editcount_ns0_all_time bigint")


def test_snapshot_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/1796103720"
    df = spark.createDataFrame(ROWS, SCHEMA)
    for _ in range(2):  # a rerun replaces the folder
        snapshot.write_snapshot(df, folder)
    back = {r.user_id: r for r in snapshot.read_snapshot(spark, folder).collect()}
    assert len(back) == 4
    for row in ROWS:
        r = back[row[0]]
        assert r.user_name == row[1]
        assert r.user_registration == (row[3] or None)
    assert back[4].registration == datetime(2024, 2, 29, 12)
    with open(next(p for p in __import__("glob").glob(folder + "/part-*"))) as fh:
        assert fh.readline().rstrip("\n").split("\t")[0] == "user_id"


def test_page_lines_keep_order(spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/page"
    chart = spark.createDataFrame([(2010, 3, "s"), (2001, 1, "s"), (2005, 2, "s")], "year int, cnt bigint, series string")
    for _ in range(2):
        pages.write_page(pages.chart_lines(chart, "year", "year,cnt,series"), folder)
    got = [(r.line_no, r.line) for r in pages.read_page(spark, folder).collect()]
    assert got == [(1, "year,cnt,series"), (2, '2001,1,"s"'), (3, '2005,2,"s"'), (4, '2010,3,"s"')]


def test_a_page_of_many_files_has_the_lines_of_one(spark, tmp_path):
    lines = spark.range(5000).select(F.col("id").alias("pos"), F.format_string("%d,é", F.col("id")).alias("line"))
    lines = lines.union(spark.createDataFrame([(None, "header")], "pos bigint, line string"))
    want = [(1, "header")] + [(i + 2, f"{i},é") for i in range(5000)]
    for files in (1, 7, None):
        write_page(lines, str(tmp_path), files=files)
        assert sorted(map(tuple, read_page(spark, str(tmp_path)).collect())) == want
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        write_page(lines, str(tmp_path), files=2)
        assert sorted(map(tuple, read_page(spark, str(tmp_path)).collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
