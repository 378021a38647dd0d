"""Prepare a document table for training, in five stages.

Documents without a recognisable language go, one document of each
near-duplicate group stays, documents with benchmark passages go, live
credentials are blanked, and what is left is packed into training windows.
Missing and repeated ids, repeated rows, missing labels and empty tables are fine:
every row is judged by its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from franchise.llm import decontamination, language_id, packing, secret_scan, simhash
from franchise.llm.queries import tokenizer_path
from franchise.llm.storage import stored


# Words that a benchmark item needs for its text to prove a leak; shorter ones
# occur by chance.
LEAST_ITEM_WORDS = 8


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``row``: ids may be missing or repeated."""
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), "snappy")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a letter."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    kept = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return kept.select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    rows = _numbered(docs)
    kept = simhash.near_duplicates(rows, "row").where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item that isn't too short."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.size(decontamination.words(F.col("text"))) >= LEAST_ITEM_WORDS)
    rows = _numbered(docs)
    found = decontamination.contaminated_words(rows, items, "row").where("n_hit > 0").select(F.col("doc_id").alias("row"))
    return rows.join(found, "row", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live credentials in the texts; widely copied examples stay."""
    clean = secret_scan.redact(docs, secret_scan.scan_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into windows of tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_distinct),
    ("benchmark passages", drop_contaminated),
    ("secrets", blank_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, storing each result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "snappy")
    return docs
