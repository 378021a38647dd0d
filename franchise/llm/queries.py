"""The corpus operators at production settings, over the tables in a folder.

Each function takes the session and the folder that holds the tables as Parquet.
Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from franchise.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    metric_search,
    packing,
    page_text,
    secret_scan,
    simhash,
    token_files,
)
from franchise.session import checkpoint_dir

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(key: Column, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the checksum of its id."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the benchmark passages that they contain."""
    found = decontamination.contaminated_words(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens beside similar ones."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in documents, with how many are live rather than examples."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.transform(F.filter("spans", lambda s: s["kind"] != "mixed"), place)
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
                        F.concat_ws(",", F.transform("spans", place)).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash distance."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a model of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 5) != 1).alias("train"))
    return language_model.score_texts(docs, "train").withColumn("held_out", fold(F.col("doc_id"), 5) == 1)


def coded_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as coded token files and sum up what they read back as."""
    path = f"{checkpoint_dir(spark)}/token-files/{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_path())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all of them."""
    vectors = metric_search.whole_vectors(_table(spark, data_dir, "embeddings"))
    return metric_search.search(vectors.where("id % 20 = 0"), metric_search.build_index(vectors))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = page_text.extract_text(_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in all documents, with their families."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))
