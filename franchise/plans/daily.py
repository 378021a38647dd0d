"""The daily run and its published outputs.

Every output is a table or page in a folder: the cohort snapshot (one folder
per run, named by epoch second), the statistics table and the chart pages
(overwritten), and the daily history (partitioned by date, only the run's day
replaced).  Writes are idempotent, so a rerun at the same instant leaves
every output as one run does.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from franchise.operators import distributions as dist
from franchise.operators import profile as prof
from franchise.operators import report as rep
from franchise.operators import timeline as tl
from franchise.operators.activity import daily_activity
from franchise.operators.eligibility import eligible_cohort, qualified_accounts
from franchise.rules import FIXED, Rules
from franchise.session import reliable_checkpoint
from franchise.sources import history as hist
from franchise.sources import pages, snapshot
from franchise.sources.tables import WikiTables

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DAY_FOLDER = "as_of_date="
HISTORY_SCHEMA = "as_of_date date, cnt bigint, series string"


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """``as_of_date`` of the days in the history table, from the names of its
    folders, so that no file is opened.  Partition overwrites move whole days into
    place at commit, so a folder is a committed day."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    days = [(date.fromisoformat(name.removeprefix(DAY_FOLDER)),) for name in names if name.startswith(DAY_FOLDER)]
    return spark.createDataFrame(days, "as_of_date date")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table, or an empty one when it does not exist yet."""
    if stored_days(spark, path).isEmpty():
        return spark.createDataFrame([], HISTORY_SCHEMA)
    # By default a task lists each day's folder, which takes longer than reading them.
    known = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(known), 4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(HISTORY_SCHEMA).parquet(path).select("as_of_date", "cnt", "series")
    finally:
        spark.conf.set(LISTING_TASKS, known)


def write_history_days(points: DataFrame, path: str) -> None:
    """Replace exactly the days present in ``points``; the table is partitioned
    by date, so no other day is read or written."""
    spark = points.sparkSession
    # Materialised first, because points may derive from the days already stored.
    points = reliable_checkpoint(points.select("as_of_date", "cnt", "series"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (points.repartition(tasks, "as_of_date").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of_date").parquet(path))


def seed_history(spark: SparkSession, lines: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Load the published page into the history table: rejected lines go to
    the quarantine table, valid points are added for days not yet stored.
    Returns the parsed points."""
    classified = reliable_checkpoint(hist.classify_history_lines(lines))
    hist.history_rejects(classified).write.mode("overwrite").parquet(quarantine)
    points = hist.history_points(classified)
    missing = points.join(stored_days(spark, path), "as_of_date", "left_anti")
    if not missing.isEmpty():
        write_history_days(missing, path)
    return points


def upsert_history(spark: SparkSession, lines: DataFrame, point: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Merge the run's point into the history, replacing any point of its day;
    returns the whole history read back."""
    seed_history(spark, lines, path, quarantine)
    write_history_days(point.select("as_of_date", "cnt", "series"), path)
    return read_history(spark, path)


def backfill_history(spark: SparkSession, tables: WikiTables, rules: Rules, lines: DataFrame, path: str,
                     quarantine: str, run_time: time, chunk_days: int = 400) -> DataFrame:
    """Fill the days missing from the published series with recomputed cohort
    sizes.  Days already stored -- published points or days an earlier,
    stopped run wrote -- are skipped, so a restart resumes; existing points
    are never overwritten.  The log is reduced once to activity per day, from
    which missing days are recomputed in chunks of ``chunk_days``, each written
    as it ends.  Calendar cutoffs need the log itself for every chunk.
    """
    points = seed_history(spark, lines, path, quarantine)
    gaps = hist.history_gaps(points).select(F.col("gap_date").alias("as_of_date"))
    todo = reliable_checkpoint(gaps.join(stored_days(spark, path), "as_of_date", "left_anti"))
    # The gap days are a list of calendar days, bounded by the series span.
    numbered = todo.select("as_of_date", F.row_number().over(Window.orderBy("as_of_date")).alias("k"))
    total = todo.count()
    daily = None
    if total and rules.cutoff_mode == FIXED:
        daily = reliable_checkpoint(daily_activity(tables, rules, run_time, qualified_accounts(tables, rules)))
    for first in range(0, total, chunk_days):
        chunk = numbered.where((F.col("k") > first) & (F.col("k") <= first + chunk_days)).select("as_of_date")
        instants = reliable_checkpoint(tl.instants_for_dates(chunk, run_time))
        sizes = tl.cohort_size_series(tables, rules, instants, run_time, daily=daily)
        write_history_days(sizes, path)
    return read_history(spark, path)


def history_audit(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """``as_of_date, published, recomputed, diff`` for days with a published point."""
    rec = recomputed.select("as_of_date", F.col("cnt").alias("recomputed"))
    pub = published.select("as_of_date", F.col("cnt").alias("published"))
    return pub.join(rec, "as_of_date").select(
        "as_of_date", "published", "recomputed", (F.col("recomputed") - F.col("published")).alias("diff")
    )


def snapshot_folder(root: str, as_of: datetime) -> str:
    return f"{root}/{rep.epoch_of(as_of)}"


def publish_year_series(cohort: DataFrame, folder: str) -> str:
    chart = dist.accounts_by_registration_year(cohort)
    return pages.write_page(pages.chart_lines(chart, "year", "year,cnt,series"), folder)


def publish_count_series(cohort: DataFrame, root: str) -> dict[str, str]:
    """One page per count column, named by the series."""
    out = {}
    for column in dist.COUNT_SERIES:
        chart = dist.accounts_by_count(cohort, column)
        out[column] = pages.write_page(pages.chart_lines(chart, "editcount", "editcount,cnt,series"), f"{root}/{column}")
    return out


def read_count_series(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    parts = [pages.read_page(spark, f).select(F.lit(s).alias("series"), "line_no", "line") for s, f in folders.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_refresh(spark: SparkSession, tables: WikiTables, rules: Rules, history_lines: DataFrame,
                  as_of: datetime, report_year: int, root: str) -> DataFrame:
    """The whole daily run at ``as_of``: build the cohort once (checkpointed in
    the shared folder), write the snapshot, overwrite the statistics table,
    upsert the history point, overwrite the registration-year page, and return
    the headline row."""
    cohort = reliable_checkpoint(eligible_cohort(tables, rules, as_of))
    snapshot.write_snapshot(cohort, snapshot_folder(f"{root}/snapshots", as_of))
    prof.statistics_table(cohort).write.mode("overwrite").parquet(f"{root}/statistics")
    point = rep.daily_point(cohort, as_of)
    upsert_history(spark, history_lines, point, f"{root}/history", f"{root}/history_rejects")
    publish_year_series(cohort, f"{root}/accounts_by_year")
    return reliable_checkpoint(rep.report_summary(cohort, as_of, report_year))

