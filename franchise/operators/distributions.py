"""Chart data: how many cohort accounts share a value.

Each distribution is a grouped count with map-side partial aggregation; its
size is the number of distinct values, not the number of accounts.  Rows come
in ascending key order for the chart pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR_SERIES = "accounts_by_year"
COUNT_SERIES = ["user_editcount", "user_editcount_ns0_all_time", "user_editcount_ns0_last_year"]


def distribution(cohort: DataFrame, key: Column, key_name: str, series: str) -> DataFrame:
    """``<key_name>, cnt, series`` for every value of ``key`` held by an account."""
    counted = cohort.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(key_name, "cnt", F.lit(series).alias("series")).orderBy(key_name)


def accounts_by_registration_year(cohort: DataFrame) -> DataFrame:
    """Accounts per year of ``pseudo_registration``; empty years are absent."""
    return distribution(cohort, F.year("pseudo_registration"), "year", YEAR_SERIES)


def accounts_by_count(cohort: DataFrame, column: str) -> DataFrame:
    """Accounts per exact value of one of the three count columns."""
    return distribution(cohort, F.col(column), "editcount", column)


def power_of_two_floor(c: Column) -> Column:
    """Largest power of two not above ``c`` for ``c >= 1`` (300 gives 256);
    exact, from the bit length of the binary form; 0 for values below 1."""
    return F.when(c >= 1, F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(c)) - 1)).otherwise(F.lit(0).cast("long"))


def accounts_by_count_binned(cohort: DataFrame) -> DataFrame:
    """``series, bin_low, cnt`` for the three counts, binned by powers of two."""
    pairs = cohort.select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("series"), power_of_two_floor(F.col(c)).alias("bin_low")) for c in COUNT_SERIES
    ))).alias("p"))
    return pairs.groupBy("p.series", "p.bin_low").agg(F.count(F.lit(1)).alias("cnt")).orderBy("series", "bin_low")
