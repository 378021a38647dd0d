"""A table kept as numbered versions with commit markers.

Each update writes the whole new version to ``v=<n>`` and then a marker
``_commits/<n>``; readers take the highest committed version.  Writing a
version again replaces it, so a batch replayed after a failure (same ``n``,
same input) leaves the same table, and a half-written version is never read.
The version before the newest is kept, because a batch may be replayed after its
version was committed.  Older versions written by the same process are removed;
versions left by other runs are never touched.

Tables that only grow are kept as numbered parts instead, with the same markers:
a part holds what one batch adds, and none is ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Versions written by this process, per table folder.
_WRITTEN: dict[str, set[int]] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    jvm, fs = _fs(spark, path)
    marks = jvm.org.apache.hadoop.fs.Path(path + "/_commits")
    if not fs.exists(marks):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(marks))


def latest_version(spark: SparkSession, path: str) -> int | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/v={version}")


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest committed version, or an empty table of ``schema``."""
    v = latest_version(spark, path)
    return spark.createDataFrame([], schema) if v is None else read_version(spark, path, v)


def commit(spark: SparkSession, path: str, number: int) -> None:
    jvm, fs = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/_commits/{number}"), True).close()


def add_part(df: DataFrame, path: str, part: int) -> None:
    """Write and commit a part; written again, it replaces itself."""
    df.write.mode("overwrite").parquet(f"{path}/part={part}")
    commit(df.sparkSession, path, part)


def read_parts(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all committed parts, or of those with a number below ``before``,
    with the number as ``part``."""
    parts = [p for p in committed_versions(spark, path) if before is None or p < before]
    if not parts:
        return spark.createDataFrame([], f"{schema}, part bigint")
    return spark.read.schema(f"{schema}, part bigint").option("basePath", path).parquet(*(f"{path}/part={p}" for p in parts))


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write and commit ``version``; ``df`` may read earlier versions of the table
    but not this one."""
    df.write.mode("overwrite").parquet(f"{path}/v={version}")
    spark = df.sparkSession
    commit(spark, path, version)
    jvm, fs = _fs(spark, path)
    mine = _WRITTEN.setdefault(path, set())
    mine.add(version)
    for old in sorted(v for v in mine if v < version)[:-1]:
        fs.delete(jvm.org.apache.hadoop.fs.Path(f"{path}/_commits/{old}"), False)
        fs.delete(jvm.org.apache.hadoop.fs.Path(f"{path}/v={old}"), True)
        mine.discard(old)
