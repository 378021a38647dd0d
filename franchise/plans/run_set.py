"""The outputs of a daily run, published all at once or not at all.

A run writes its outputs into a folder of its own.  One marker, written last, makes
them visible together; until then readers find those of the last complete run.  A
run that stopped halfway is started again and replaces what it left.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from franchise.functions.timestamps import EPOCH
from franchise.operators import profile as prof
from franchise.operators import report as rep
from franchise.operators.eligibility import eligible_cohort
from franchise.plans import daily
from franchise.rules import Rules
from franchise.session import reliable_checkpoint
from franchise.sources import history as hist
from franchise.sources import pages, snapshot, versioned
from franchise.sources.tables import WikiTables

OUTPUTS = ("snapshot", "statistics", "history", "year_series")


def _folder(root: str, run: int) -> str:
    return f"{root}/runs/{run}"


def _history(spark: SparkSession, lines: DataFrame, point: DataFrame, root: str) -> DataFrame:
    """All days known so far, one row each: those of the last complete run, those
    of the page that it lacks, and the run's own."""
    page, own = hist.parse_history(lines), point.select("as_of_date", "cnt", "series")
    last = versioned.latest_version(spark, root)
    if last is not None:
        stored = spark.read.parquet(f"{_folder(root, last)}/history")
        page = stored.unionByName(page.join(stored, "as_of_date", "left_anti"))
    return page.join(own, "as_of_date", "left_anti").unionByName(own)


def write_outputs(spark: SparkSession, tables: WikiTables, rules: Rules, lines: DataFrame, as_of: datetime, root: str,
                  outputs: tuple[str, ...] = OUTPUTS) -> None:
    """Write some or all outputs of the run at ``as_of``, unseen by readers."""
    cohort = reliable_checkpoint(eligible_cohort(tables, rules, as_of))
    folder = _folder(root, rep.epoch_of(as_of))
    for name in outputs:
        if name == "snapshot":
            snapshot.write_snapshot(cohort, f"{folder}/{name}")
        elif name == "statistics":
            prof.statistics_table(cohort).write.mode("overwrite").parquet(f"{folder}/{name}")
        elif name == "history":
            days = _history(spark, lines, rep.daily_point(cohort, as_of), root)
            reliable_checkpoint(days).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
        else:
            daily.publish_year_series(cohort, f"{folder}/{name}")


def publish_run(spark: SparkSession, tables: WikiTables, rules: Rules, lines: DataFrame, as_of: datetime, root: str) -> None:
    """Write all outputs of the run at ``as_of``, then show them to readers."""
    write_outputs(spark, tables, rules, lines, as_of, root)
    versioned.commit(spark, root, rep.epoch_of(as_of))


def read_run(spark: SparkSession, root: str) -> tuple[datetime, dict[str, DataFrame]] | None:
    """The instant and the outputs of the last complete run, if there is one."""
    run = versioned.latest_version(spark, root)
    if run is None:
        return None
    folder = _folder(root, run)
    return EPOCH + timedelta(seconds=run), {
        "snapshot": snapshot.read_snapshot(spark, f"{folder}/snapshot"), "statistics": spark.read.parquet(f"{folder}/statistics"),
        "history": spark.read.parquet(f"{folder}/history"), "year_series": pages.read_page(spark, f"{folder}/year_series")}


def found_by_readers(spark: SparkSession, root: str) -> DataFrame:
    """``output, as_of, row_count`` of everything a reader finds now."""
    as_of, outputs = read_run(spark, root)
    counts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("output"), F.lit(as_of).cast("timestamp_ntz").alias("as_of"), "row_count")
              for name, df in outputs.items()]
    return reliable_checkpoint(counts[0].union(counts[1]).union(counts[2]).union(counts[3]))
