"""Sets of integer ids as bits: one row holds 64 neighbouring ids.

Where ids are dense, such a set takes a small part of the space of a list, so it
can be broadcast, or stored for good, at sizes where a list can't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_SET_SCHEMA = "word bigint, bits bigint"


def word_of(ids: str) -> Column:
    """The number of the row that an id belongs to."""
    return F.shiftright(ids, 6).alias("word")


def id_set(ids: DataFrame, column: str) -> DataFrame:
    """``word, bits`` of the ids in a column; repeats change nothing."""
    return ids.where(F.col(column).isNotNull()).groupBy(word_of(column)).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits"))


def contains(bits: str, ids: str) -> Column:
    """Whether the row's ``bits`` hold an id; false for null bits."""
    return F.coalesce(F.getbit(bits, F.expr(f"cast({ids} & 63 as int)")) == 1, F.lit(False))
