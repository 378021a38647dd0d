"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from franchise.session import checkpoint_dir

# Largest size, in bytes, of a table that every executor may hold.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then reread files that every executor can reach instead of
    repeating the work, also after executors are lost."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of a stored table whose rows, written out as JSON, take
    at most ``limit`` bytes; otherwise Spark shuffles both sides and splits
    skewed keys."""
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def in_share(hashed: Column, share: Column) -> Column:
    """Whether a 64-bit hash is among the lowest ``share`` of all hashes.  It
    thins out a table before its rows with the smallest hashes are picked."""
    return hashed.cast("double") <= share * 2.0 ** 64 - 2.0 ** 63
