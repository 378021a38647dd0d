"""Small document tables that the tests build."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sta", "ver", "ton", "ple", "shi", "dra", "go"]
# What the operators must survive: nulls, blanks, odd white space, and a long text.
ODD_TEXTS = [None, "", "  \n\t ", "one", "!!! ... ???", "a\x1cb c d", "É́cole ǅ İstanbul ſ K", "word " * 30_000]


def prose(seed: int, words: int) -> str:
    """Made-up text of so many words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list, extra: str = "long") -> DataFrame:
    """A document table with columns whose names the operators use themselves."""
    rows = [(i, t, "xx", f"src{i % 3}" if i % 7 else None, len(t or ""), 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, id {extra}, hash string")
