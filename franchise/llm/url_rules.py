"""Judge web addresses by allow and block rules for hosts and paths.

A rule names a host and the start of a path, and fits that host and all its
subdomains.  With the host's labels in reverse (``com.example.``), all addresses
that a rule fits lie in one interval of the sorted keys, and rules of one site
are nested or apart.  Addresses and rules are sorted together and swept once
with a stack of the rules whose intervals are open; its top is the longest one.

The key space is cut into blocks of about equally many addresses, however busy a
host or a single address is.  A rule goes to every block that its interval
touches, so each block is swept alone, in a stream.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from franchise.llm.storage import broadcast_if_small, stored

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z lowered, and the path up to ``?`` or
    ``#``.  Both are empty for null and for texts without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.split(F.substr(url, start + 3), "[?#]", 2)[0]).otherwise("")
    host = F.split(rest, "/", 2)[0]
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.substr(rest, F.length(host) + 1)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """``com.example./`` and the path: no host holds a slash, so the first one
    ends the site."""
    return F.concat(F.array_join(labels, "."), F.lit("./"), path)


def _prepared(rules: DataFrame) -> DataFrame:
    """``key, host_length, length, rule, verdict``, one row for each host and path."""
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    known = rules.select(host.alias("host"), "path", "verdict").where(
        F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull() & ~F.col("host").rlike("[/?#]"))
    once = known.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    return once.select(_key(_labels(F.col("host")), F.col("path")).alias("key"), F.size(_labels(F.col("host"))).alias("depth"),
                       F.length("path").alias("path_length"), F.length("host").alias("host_length"),
                       (F.length("host") + F.length("path")).alias("length"),
                       F.concat("host", "path").alias("rule"), "verdict")


def _spread(bounds: list[tuple[int, bytes]]):
    """Copy each rule to all blocks that hold keys which start with it."""
    numbers, lows = [n for n, _ in bounds], [low for _, low in bounds]

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rules in batches:
            keys = [key.encode() for key in rules["key"]]
            # No UTF-8 text holds the byte 255, so it closes the interval.
            reach = [numbers[max(bisect_left(lows, key) - 1, 0):bisect_left(lows, key + b"\xff")] for key in keys]
            yield rules.assign(block=reach).explode("block").dropna(subset=["block"]).astype({"block": "int32"})
    return copy


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk through sorted rules and addresses; give each address the innermost
    open rule of its site."""
    block, stack = None, []
    for rows in batches:
        found = []
        for at, key, row, *rule in zip(rows["block"], rows["key"], rows["row"], rows["host_length"],
                                       rows["length"], rows["rule"], rows["verdict"]):
            if at != block:
                block, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if row < 0:
                stack.append((key, rule))
            elif stack:
                found.append((row, *stack[-1][1]))
        yield pd.DataFrame(found, columns=["row", "host_length", "length", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW, page_id: str = "page_id",
               url: str = "url") -> DataFrame:
    """The longest rule that fits each address, and its verdict.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains where the path starts with its own; of the rules that fit, the one
    with the most characters wins, then the one with the longer host.  Rules with
    a null are ignored; where a rule is repeated with both verdicts, it blocks.
    Returns ``page_id, host, path, rule, verdict``, one row for each row of
    ``pages``; ``rule`` is null and ``verdict`` is ``default`` where none fits,
    as for null addresses.  Other columns are not read.
    """
    host, path = host_and_path(F.col(url))
    urls = stored(pages.select(F.monotonically_increasing_id().alias("row"), F.col(page_id).alias("page_id"),
                               host.alias("host"), path.alias("path")))
    rules = stored(_prepared(rules))
    deepest, longest = rules.agg(F.coalesce(F.max("depth"), F.lit(0)), F.coalesce(F.max("path_length"), F.lit(0))).first()

    # One key for each site that an address belongs to, if that site has rules.
    labels = _labels(F.col("host"))
    levels = F.least(F.size(labels), F.lit(deepest))
    sites = F.transform(F.when(levels > 0, F.sequence(F.lit(1), levels)).otherwise(F.array()),
                        lambda n: F.array_join(F.slice(labels, 1, n), "."))
    ruled = rules.select(F.substring_index("key", "./", 1).alias("site")).distinct()
    keys = (urls.select("row", F.substr("path", F.lit(1), F.lit(longest)).alias("start"), F.explode(sites).alias("site"))
            .join(broadcast_if_small(ruled), "site", "left_semi")
            .select("row", F.concat("site", F.lit("./"), "start").alias("key")))
    blocks = stored(keys.repartitionByRange("key", "row").withColumn("block", F.spark_partition_id()))
    # As many rows as the table has blocks.
    lows = blocks.groupBy("block").agg(F.min("key").alias("low")).collect()

    copied = rules.select("key", "host_length", "length", "rule", "verdict").mapInPandas(
        _spread(sorted((row.block, row.low.encode()) for row in lows)),
        "key string, host_length int, length int, rule string, verdict string, block int")
    marks = copied.withColumn("row", F.lit(-1).cast("long")).unionByName(blocks, allowMissingColumns=True).na.fill(
        0, ["host_length", "length"])
    found = marks.repartition("block").sortWithinPartitions("block", "key", "row").mapInPandas(
        _sweep, "row long, host_length int, length int, rule string, verdict string")
    best = found.groupBy("row").agg(F.max(F.struct("length", "host_length", "rule", "verdict")).alias("best"))
    return urls.join(best, "row", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
