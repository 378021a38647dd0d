"""Cohort snapshots: tab-separated text with a header row.

Fields holding tabs, quotes or line breaks are quoted, inner quotes doubled;
null is an empty field.  Surrounding spaces in names are kept.  Each run
writes one folder named by its epoch second, replaced on a rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from franchise.functions.timestamps import parse_optional_ts14

SNAPSHOT_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("user_name", StringType()),
    StructField("user_editcount", LongType()),
    StructField("user_registration", StringType()),
    StructField("user_editcount_ns0_last_year", LongType()),
    StructField("user_editcount_ns0_all_time", LongType()),
])

# Older snapshots start with an unnamed row-index column and hold the
# registration as a decimal number such as 20080101000000.0.
LEGACY_SNAPSHOT_SCHEMA = StructType([StructField("row_index", LongType())] + [
    StructField(f.name, StringType() if f.name == "user_registration" else f.dataType) for f in SNAPSHOT_SCHEMA
])

_CSV = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
    "encoding": "UTF-8",
}


def snapshot_columns() -> list[str]:
    return [f.name for f in SNAPSHOT_SCHEMA]


def write_snapshot(cohort: DataFrame, folder: str) -> str:
    """Write the six cohort columns to ``folder`` (replaced if present).  An
    empty registration is written as an empty field, like a missing one."""
    out = cohort.select(*snapshot_columns()).withColumn(
        "user_registration", F.nullif(F.col("user_registration"), F.lit(""))
    )
    out.write.mode("overwrite").options(**_CSV).csv(folder)
    return folder


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot with its declared schema, plus the parsed ``registration``."""
    df = spark.read.schema(SNAPSHOT_SCHEMA).options(**_CSV).csv(folder)
    return df.withColumn("registration", parse_optional_ts14("user_registration", "user_registration"))


def read_legacy_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """A snapshot in the older layout: the index column is dropped and the
    registration's decimal fraction removed before parsing."""
    df = spark.read.schema(LEGACY_SNAPSHOT_SCHEMA).options(**_CSV).csv(folder).drop("row_index")
    digits = F.regexp_extract(F.col("user_registration"), r"^\s*([0-9]+)(\.0*)?\s*$", 1)
    reg = F.when(F.col("user_registration").isNull(), F.lit(None).cast("string")).when(
        digits != "", digits
    ).otherwise(F.raise_error(F.concat(F.lit("malformed registration: "), F.col("user_registration"))).cast("string"))
    df = df.withColumn("user_registration", reg)
    return df.withColumn("registration", parse_optional_ts14("user_registration", "user_registration"))
