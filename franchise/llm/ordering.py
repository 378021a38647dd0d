"""Places of rows within long groups, and digests of groups in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from franchise.llm.storage import stored


def numbered(rows: DataFrame, key: str, order: list[str], columns: list[Column], name: str = "place") -> DataFrame:
    """``columns`` of the rows of each ``key``, with their place from 1 on in the
    order of the columns ``order`` (nulls first).

    The table is sorted in ranges of key and first order column, so a group of
    any size is dealt over many tasks; only the rows that each range holds of a
    group are then added up.
    """
    ordered = rows.repartitionByRange(key, order[0]).sortWithinPartitions(key, *order)
    # Ids that rise by one within a partition, whose number is in their upper bits.
    placed = stored(ordered.select(key, *columns, F.monotonically_increasing_id().alias("id"))
                    .withColumn("part", F.shiftright("id", 33)))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(key, "part").agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        key, "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return placed.join(starts, [key, "part"]).withColumn(name, F.col("id") + F.col("shift")).drop("id", "part", "shift")


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], piece: str, separator: str) -> DataFrame:
    """SHA-256 of the texts ``piece`` of each group, joined in order by
    ``separator``, as ``keys, sha256``.

    One digest can't be computed in parts, but the sorted texts of a group pass
    through it in a stream, so no task holds them.
    """
    gap = separator.encode()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for *at, text in zip(*(batch[k] for k in keys), batch[piece]):
                if at != key:
                    if state:
                        done.append((*key, state.hexdigest()))
                    key, state = at, hashlib.sha256()
                else:
                    state.update(gap)
                state.update(text.encode())
            yield pd.DataFrame(done, columns=[*keys, "sha256"])
        if state:
            yield pd.DataFrame([(*key, state.hexdigest())], columns=[*keys, "sha256"])

    kinds = ", ".join(f"{k} {dict(rows.dtypes)[k]}" for k in keys)
    return (rows.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, piece)
            .mapInPandas(digest, f"{kinds}, sha256 string"))
