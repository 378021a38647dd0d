"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables, and returns a DataFrame.

They run the library at the standard reporting settings below: the daily run
instant, the default rules and the year-long window of daily points that the
series jobs reproduce.  Jobs that publish write below the session's output
root (see :mod:`franchise.session`), each into one folder for each input folder:
a rerun replaces its output, and a stopped stream or backfill resumes.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from franchise.operators import activity as act
from franchise.operators import eligibility as elig
from franchise.operators import distributions as dist
from franchise.operators import electoral_roll as voters
from franchise.operators import profile as prof
from franchise.operators import report as rep
from franchise.operators import statistics_series as stats
from franchise.operators import timeline as tl
from franchise.plans import daily
from franchise.rules import CALENDAR, DEFAULT_RULES, Rules
from franchise.session import job_folder, reliable_checkpoint
from franchise.sources import history as hist
from franchise.sources import pages as pg
from franchise.sources import snapshot
from franchise.streaming import edit_stream as es
from franchise.streaming import nightly as nights
from franchise.sources.tables import WikiTables, read_table, typed_accounts as _typed_accounts
from franchise.sources.tables import typed_revisions as _typed_revisions

# The run instant of the daily job, 05:42:00 UTC.
AS_OF = datetime(2026, 12, 1, 5, 42)
# A run instant at the end of April, where calendar cutoffs meet a short February.
CALENDAR_AS_OF = datetime(2026, 4, 30, 5, 42)
# A past instant for point-in-time views.
PAST_AS_OF = datetime(2026, 6, 1, 5, 42)
# Previous monthly run for the cohort changes.
PREVIOUS_AS_OF = datetime(2026, 11, 1, 5, 42)
# The year of daily points, each at the run time of day.
SERIES_FIRST_DAY = date(2025, 12, 1)
SERIES_LAST_DAY = date(2026, 12, 1)
# The first day of the published series.
HISTORY_FIRST_DAY = date(2019, 3, 1)
# Report year for registrations.
REPORT_YEAR = 2005
# A policy alternative: lower thresholds, longer windows, categories counted, flood accounts excluded.
ALT_RULES = Rules(min_total=100, min_recent=20, recent_days=730, tenure_days=180,
                  namespaces=(0, 14), excluded_groups=("bot", "flood"))
CALENDAR_RULES = DEFAULT_RULES.with_(cutoff_mode=CALENDAR)
# Threshold grid for the sweep.
SWEEP_TOTALS = [100, 200, 300, 500]
SWEEP_RECENTS = [10, 25, 50, 100]


def _tables(spark: SparkSession, data_dir: str) -> WikiTables:
    return WikiTables.read(spark, data_dir)


def typed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed_revisions(read_table(spark, data_dir, "revision"))


def typed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed_accounts(read_table(spark, data_dir, "account"))


def attributed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.attributed_edits(_tables(spark, data_dir))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = act.account_activity(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return act.write_keyed_by_user(summary, job_folder(spark, "account_activity", data_dir), files)


def activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits per account and day of the daily run, stored for series and backfills."""
    days = act.daily_activity(_tables(spark, data_dir), DEFAULT_RULES, AS_OF.time())
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = act.write_keyed_by_user(days, job_folder(spark, "activity_by_day", data_dir), files)
    return stored.select("user_id", "as_of_date", "edits", "main_edits")


def electoral_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which accounts were entitled to vote, stored for look-ups."""
    roll = voters.electoral_roll(_tables(spark, data_dir), DEFAULT_RULES)
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return act.write_keyed_by_user(roll, job_folder(spark, "electoral_roll", data_dir), files)


def group_exclusion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year of daily sizes with the bots of each day."""
    terms = read_table(spark, data_dir, "group_terms")
    return tl.cohort_size_by_terms(_tables(spark, data_dir), terms, DEFAULT_RULES, _series_instants(spark), AS_OF.time())


def history_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole published series beside sizes with the counters and bots of each day."""
    instants = tl.daily_instants(spark, HISTORY_FIRST_DAY, SERIES_LAST_DAY, AS_OF.time())
    sizes = tl.cohort_size_restated(_tables(spark, data_dir), read_table(spark, data_dir, "group_terms"),
                                    read_table(spark, data_dir, "counter_log"), DEFAULT_RULES, instants, AS_OF.time())
    published = hist.parse_history(_lines(spark, data_dir)).select("as_of_date", F.col("cnt").alias("published"))
    return sizes.join(published, "as_of_date", "left").select("as_of_date", "published", "cnt", "low_counter")


def first_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.first_edits(_tables(spark, data_dir))


def edit_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.edit_log_validation(_tables(spark, data_dir), AS_OF)


def eligible_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.eligible_accounts(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)


def eligible_accounts_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.eligible_accounts(_tables(spark, data_dir), CALENDAR_RULES, CALENDAR_AS_OF)


def eligible_accounts_alt_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.eligible_accounts(_tables(spark, data_dir), ALT_RULES, AS_OF)


def eligible_accounts_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.eligible_accounts(_tables(spark, data_dir), DEFAULT_RULES, PAST_AS_OF, until=PAST_AS_OF)


def eligible_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.eligible_cohort(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)


def imputed_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.imputed_registration(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)


def cohort_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.cohort_edits(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.recent_activity(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)


def bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.bot_accounts(read_table(spark, data_dir, "user_groups"))


def tenured_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.tenured_accounts(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)


def lifetime_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.lifetime_activity(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)


def rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.rule_outcomes(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)


def sole_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.sole_rule_failures(elig.rule_outcomes(_tables(spark, data_dir), DEFAULT_RULES, AS_OF))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.stage_counts(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.parameter_sweep(_tables(spark, data_dir), DEFAULT_RULES, AS_OF, SWEEP_TOTALS, SWEEP_RECENTS)


def _series_instants(spark: SparkSession) -> DataFrame:
    return tl.daily_instants(spark, SERIES_FIRST_DAY, SERIES_LAST_DAY, AS_OF.time())


def cohort_size_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.cohort_size_series(_tables(spark, data_dir), DEFAULT_RULES, _series_instants(spark), AS_OF.time())


def cohort_size_series_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.cohort_size_series(_tables(spark, data_dir), CALENDAR_RULES, _series_instants(spark), AS_OF.time())


def eligibility_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.eligibility_spans(_tables(spark, data_dir), DEFAULT_RULES, _series_instants(spark), AS_OF.time())


def cohort_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.cohort_changes(_tables(spark, data_dir), DEFAULT_RULES, PREVIOUS_AS_OF, AS_OF)


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return elig.eligible_cohort(_tables(spark, data_dir), DEFAULT_RULES, AS_OF)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_profile(eligible_accounts(spark, data_dir))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_profile(eligible_accounts(spark, data_dir), exact=False)


def registration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.registration_profile(_cohort(spark, data_dir))


def approx_registration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.registration_profile(_cohort(spark, data_dir), exact=False)


def statistics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "statistics", data_dir)
    prof.statistics_table(_cohort(spark, data_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def statistics_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics table of every day of the year."""
    return stats.statistics_series(_tables(spark, data_dir), DEFAULT_RULES, _series_instants(spark), AS_OF.time())


def accounts_by_registration_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.accounts_by_registration_year(_cohort(spark, data_dir))


def accounts_by_editcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.accounts_by_count(eligible_accounts(spark, data_dir), "user_editcount")


def accounts_by_lifetime_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.accounts_by_count(eligible_accounts(spark, data_dir), "user_editcount_ns0_all_time")


def accounts_by_recent_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.accounts_by_count(eligible_accounts(spark, data_dir), "user_editcount_ns0_last_year")


def accounts_by_editcount_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.accounts_by_count_binned(eligible_accounts(spark, data_dir))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.report_summary(_cohort(spark, data_dir), AS_OF, REPORT_YEAR)


def daily_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.daily_point(eligible_accounts(spark, data_dir), AS_OF)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_lines")


def history_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = reliable_checkpoint(hist.classify_history_lines(_lines(spark, data_dir)))
    hist.history_rejects(classified).write.mode("overwrite").parquet(job_folder(spark, "history_rejects", data_dir))
    return hist.history_points(classified)


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.history_rejects(hist.classify_history_lines(_lines(spark, data_dir)))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.history_gaps(hist.parse_history(_lines(spark, data_dir)))


def daily_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "daily_history_upsert", data_dir)
    point = rep.daily_point(eligible_accounts(spark, data_dir), AS_OF)
    return daily.upsert_history(spark, _lines(spark, data_dir), point, f"{root}/history", f"{root}/history_rejects")


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "history_backfill", data_dir)
    return daily.backfill_history(spark, _tables(spark, data_dir), DEFAULT_RULES, _lines(spark, data_dir),
                                  f"{root}/history", f"{root}/history_rejects", AS_OF.time())


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    published = hist.parse_history(_lines(spark, data_dir)).where(
        F.col("as_of_date").between(F.lit(SERIES_FIRST_DAY), F.lit(SERIES_LAST_DAY))
    )
    return daily.history_audit(published, cohort_size_series(spark, data_dir))


def cohort_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = daily.snapshot_folder(job_folder(spark, "snapshots", data_dir), AS_OF)
    snapshot.write_snapshot(eligible_accounts(spark, data_dir), folder)
    return snapshot.read_snapshot(spark, folder).select(*snapshot.snapshot_columns())


def snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = daily.snapshot_folder(job_folder(spark, "snapshot_replay", data_dir), AS_OF)
    snapshot.write_snapshot(eligible_accounts(spark, data_dir), folder)
    return snapshot.read_snapshot(spark, folder)


def year_series_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = daily.publish_year_series(_cohort(spark, data_dir), job_folder(spark, "accounts_by_year", data_dir))
    return pg.read_page(spark, folder)


def editcount_series_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort = reliable_checkpoint(eligible_accounts(spark, data_dir))
    folders = daily.publish_count_series(cohort, job_folder(spark, "editcount_series", data_dir))
    return daily.read_count_series(spark, folders)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_refresh(spark, _tables(spark, data_dir), DEFAULT_RULES, _lines(spark, data_dir),
                               AS_OF, REPORT_YEAR, job_folder(spark, "daily_refresh", data_dir))


def _stream_folders(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    root = job_folder(spark, name, data_dir)
    return f"{root}/table", f"{root}/checkpoint"


def streaming_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "streaming_account_activity", data_dir)
    stream = es.revision_stream(spark, f"{data_dir}/revision.parquet*")
    return es.stream_account_activity(spark, stream, _tables(spark, data_dir), DEFAULT_RULES, AS_OF, table, checkpoint)


def streaming_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "streaming_eligibility", data_dir)
    stream = es.revision_stream(spark, f"{data_dir}/revision.parquet*")
    return es.stream_eligibility(spark, stream, _tables(spark, data_dir), DEFAULT_RULES, AS_OF, table, checkpoint)


def streaming_cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_folders(spark, "streaming_cohort_size", data_dir)
    stream = es.revision_stream(spark, f"{data_dir}/revision.parquet*")
    return es.stream_cohort_size(spark, stream, _tables(spark, data_dir), DEFAULT_RULES, _series_instants(spark),
                                 AS_OF.time(), table, checkpoint)


def nightly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A year of nightly runs on the files that had arrived by then."""
    return nights.nightly_runs(spark, _tables(spark, data_dir), read_table(spark, data_dir, "log_files"), DEFAULT_RULES,
                               _series_instants(spark), AS_OF.time(), job_folder(spark, "nightly_runs", data_dir))


def rule_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cutoffs behind every point of the published series."""
    days = hist.parse_history(_lines(spark, data_dir)).select("as_of_date")
    return tl.rule_cutoffs(tl.instants_for_dates(days, AS_OF.time()))


def cohort_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly runs over the past year: size, accounts joined and left."""
    months = spark.createDataFrame(
        [(date(SERIES_FIRST_DAY.year + (SERIES_FIRST_DAY.month - 1 + k) // 12, (SERIES_FIRST_DAY.month - 1 + k) % 12 + 1, 1),)
         for k in range(13)], "as_of_date date")
    return tl.cohort_turnover(_tables(spark, data_dir), DEFAULT_RULES, tl.instants_for_dates(months, AS_OF.time()),
                              AS_OF.time())
