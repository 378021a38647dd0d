"""Input tables of the edit database, read with declared schemas.

Any DataFrame with these columns can stand in for a table, so a caller may
pass a partitioned JDBC read or a catalog table instead of Parquet files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from franchise.functions.timestamps import parse_optional_ts14, parse_ts14

REVISION_SCHEMA = StructType([
    StructField("rev_id", LongType()),
    StructField("rev_page", LongType()),
    StructField("rev_actor", LongType()),
    StructField("rev_timestamp", StringType()),
    StructField("rev_minor_edit", BooleanType()),
    StructField("rev_len", LongType()),
])

PAGE_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("page_namespace", IntegerType()),
    StructField("page_title", StringType()),
    StructField("page_is_redirect", BooleanType()),
    StructField("page_len", LongType()),
])

ACTOR_SCHEMA = StructType([
    StructField("actor_id", LongType()),
    StructField("actor_user", LongType()),
    StructField("actor_name", StringType()),
])

ACCOUNT_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("user_name", BinaryType()),
    StructField("user_editcount", LongType()),
    StructField("user_registration", StringType()),
])

USER_GROUPS_SCHEMA = StructType([
    StructField("ug_user", LongType()),
    StructField("ug_group", StringType()),
    StructField("ug_expiry", StringType()),
])

GROUP_TERMS_SCHEMA = StructType([
    StructField("gt_id", LongType()),
    StructField("gt_user", LongType()),
    StructField("gt_group", StringType()),
    StructField("gt_start", StringType()),
    StructField("gt_end", StringType()),
])

COUNTER_LOG_SCHEMA = StructType([
    StructField("cl_id", LongType()),
    StructField("cl_user", LongType()),
    StructField("cl_time", StringType()),
    StructField("cl_editcount", LongType()),
])

LOG_FILES_SCHEMA = StructType([
    StructField("lf_id", LongType()),
    StructField("lf_delivered", StringType()),
    StructField("lf_first_rev", LongType()),
    StructField("lf_last_rev", LongType()),
])

HISTORY_LINES_SCHEMA = StructType([
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

SCHEMAS = {
    "revision": REVISION_SCHEMA,
    "page": PAGE_SCHEMA,
    "actor": ACTOR_SCHEMA,
    "account": ACCOUNT_SCHEMA,
    "user_groups": USER_GROUPS_SCHEMA,
    "group_terms": GROUP_TERMS_SCHEMA,
    "counter_log": COUNTER_LOG_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
    "history_lines": HISTORY_LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class WikiTables:
    """The five relational inputs of the eligibility rules."""

    revision: DataFrame
    page: DataFrame
    actor: DataFrame
    account: DataFrame
    user_groups: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "WikiTables":
        return cls(*(read_table(spark, data_dir, n) for n in ("revision", "page", "actor", "account", "user_groups")))

    @cached_property
    def logged(self) -> int:
        """Rows of the edit log, repeats included; Parquet files name it in their footers."""
        return self.revision.count()

    def with_revision(self, revision: DataFrame) -> "WikiTables":
        return WikiTables(revision, self.page, self.actor, self.account, self.user_groups)


def decode_name(c) -> F.Column:
    """Account names arrive as UTF-8 bytes; decode them without any other
    change.  Invalid UTF-8 raises an error."""
    return F.decode(c, "UTF-8")


def as_text(df: DataFrame, *columns: str) -> DataFrame:
    """Turn text columns that arrive as bytes (as some database readers
    deliver them) into UTF-8 strings; string columns stay as they are."""
    kinds = dict(df.dtypes)
    for c in columns:
        if kinds.get(c) == "binary":
            df = df.withColumn(c, F.decode(F.col(c), "UTF-8"))
    return df


def parsed_revisions(revision: DataFrame) -> DataFrame:
    """The edit log with ``ts`` parsed; repeated deliveries still present."""
    revision = as_text(revision, "rev_timestamp")
    return revision.select(
        "rev_id", "rev_page", "rev_actor",
        parse_ts14("rev_timestamp", "rev_timestamp").alias("ts"),
        "rev_minor_edit", "rev_len",
    )


def typed_revisions(revision: DataFrame) -> DataFrame:
    """One row per distinct ``rev_id`` with the timestamp parsed.

    Repeated deliveries are identical copies, so any copy gives the values.
    The deduplication shuffles on ``rev_id``, which is close to unique and so
    spreads evenly whatever the skew of pages or actors.
    """
    return parsed_revisions(revision).dropDuplicates(["rev_id"])


def typed_accounts(account: DataFrame) -> DataFrame:
    account = as_text(account, "user_registration")
    return account.select(
        "user_id",
        decode_name("user_name").alias("user_name"),
        "user_editcount",
        parse_optional_ts14("user_registration", "user_registration").alias("registration"),
    )
