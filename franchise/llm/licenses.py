"""Recognise the licence that a paragraph states.

A sparse logistic regression over word n-grams tells licence families from each
other, from other talk about licences and from ordinary paragraphs.  Its
threshold is set on held-out rows; what stays below is of unknown family.  A
prediction is confirmed if the paragraph repeats a standard notice of the family.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from franchise.llm.license_notices import NOTICES, OTHER
from franchise.llm.storage import in_share, stored

UNKNOWN, NONE = "unknown", "none"
# Most ordinary paragraphs of the corpus that the classifier is fitted on.
ORDINARY_ROWS = 2000
# Share of accepted held-out predictions that must be right.
PRECISION = 0.99
# Share of a notice's word n-grams that confirms a prediction.
REPEATED = 0.8
NGRAM = 3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _grams(words: str, sizes: range) -> Column:
    # Single items are read at once, while slice() copies a long array each time.
    gram = lambda n: ", ".join(f"{words}[i + {k}]" for k in range(n))
    return F.array_distinct(F.concat(*[F.expr(
        f"if(size({words}) >= {n}, transform(sequence(0, greatest(size({words}) - {n}, 0)), i -> concat_ws(' ', {gram(n)})), array())")
        for n in sizes]))


class LicenseModel:
    """The n-grams that count, the classifier over them, its ``families`` by
    number and the least probability of an accepted family."""

    def __init__(self, families: list[str], vocabulary: CountVectorizerModel, classifier: LogisticRegressionModel, threshold: float):
        self.families, self.vocabulary, self.classifier, self.threshold = families, vocabulary, classifier, threshold

    def judge(self, rows: DataFrame) -> DataFrame:
        """Add the ``likely`` family and its ``probability`` to rows with ``grams``."""
        judged = self.classifier.transform(self.vocabulary.transform(rows))
        return judged.select(*rows.columns, F.element_at(F.array(*map(F.lit, self.families)), F.col("prediction").cast("int") + 1).alias("likely"),
                             F.array_max(vector_to_array("probability")).alias("probability"))


def _notices(spark: SparkSession, texts: dict[str, list[str]]) -> DataFrame:
    """``likely, notice``: the family of each notice and its longest n-grams."""
    rows = spark.createDataFrame([(f, s) for f, some in texts.items() for s in some], "likely string, text string")
    return F.broadcast(rows.select("likely", _words(F.col("text")).alias("words")).select(
        "likely", _grams("words", range(NGRAM, NGRAM + 1)).alias("notice")))


def _repeats() -> Column:
    return F.size(F.array_intersect("notice", "grams")) >= REPEATED * F.size("notice")


def _sentences(df: DataFrame) -> DataFrame:
    """The notices, and variants of them that lack one word."""
    rows = [(family, s) for family, texts in {**NOTICES, UNKNOWN: OTHER}.items() for s in texts]
    whole = df.sparkSession.createDataFrame(rows, "family string, text string").withColumn("words", _words(F.col("text")))
    cut = whole.withColumn("words", F.explode(F.expr(
        "transform(sequence(0, size(words)), i -> filter(words, (w, j) -> j != i))")))
    return cut.select("family", "words", F.xxhash64("words").alias("pick"))


def train(paragraphs: DataFrame, text: str = "text", ordinary_rows: int = ORDINARY_ROWS) -> LicenseModel:
    """Fit on the standard notices and at most ``ordinary_rows`` distinct
    paragraphs that repeat none of them, those with the smallest hashes."""
    texts = paragraphs.select(F.col(text).alias("text"), F.xxhash64(text).alias("pick")).where("text is not null")
    share = F.lit(4.0 * ordinary_rows / max(texts.count(), 1))
    some = texts.where(in_share(F.col("pick"), share)).dropDuplicates(["pick"]).select("pick", _words(F.col("text")).alias("words"))
    ordinary = (some.withColumn("grams", _grams("words", range(NGRAM, NGRAM + 1)))
                .join(_notices(paragraphs.sparkSession, {**NOTICES, UNKNOWN: OTHER}), _repeats(), "left_anti")
                .orderBy("pick").limit(ordinary_rows).select(F.lit(NONE).alias("family"), "words", "pick"))
    families = sorted([*NOTICES, UNKNOWN, NONE])
    rows = stored(_sentences(paragraphs).union(ordinary).select(
        "family", "pick", _grams("words", range(1, NGRAM + 1)).alias("grams"),
        (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double").alias("label")))
    # Few rows, read many times.
    learned = rows.where("pmod(pick, 4) != 0").coalesce(1).cache()
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=2, vocabSize=20_000).fit(learned)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60).fit(vocabulary.transform(learned))
    found = LicenseModel(families, vocabulary, model, 0.5)
    held = found.judge(rows.where("pmod(pick, 4) = 0")).where(~F.col("likely").isin(UNKNOWN, NONE))
    named = sorted(((r.probability, r.likely == r.family) for r in held.select("probability", "likely", "family").collect()), reverse=True)
    right = 0
    for at, (p, good) in enumerate(named, 1):
        right += good
        if right < PRECISION * at:
            found.threshold = max(found.threshold, p + 1e-6)
            break
    learned.unpersist()
    return found


def find_licenses(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", model: LicenseModel | None = None) -> DataFrame:
    """Licence statements in the lines of every text.

    Returns ``doc_id, line, statement, family, probability, confirmed``: one row
    per line, counted from 0, that states a licence; the family is ``unknown``
    if none is probable enough.  Null and empty texts state none.  Other columns
    are not read.
    """
    lines = documents.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), r"\r?\n")).alias("line", "statement"))
    model = model or train(lines, "statement")
    judged = model.judge(lines.withColumn("words", _words(F.col("statement"))).withColumn("grams", _grams("words", range(1, NGRAM + 1))))
    # Numbered first: a filter below the numbers would repeat the work on each word.
    stated = stored(judged.drop("words").withColumn("at", F.monotonically_increasing_id()).where(F.col("likely") != NONE))
    # Few lines state a licence.
    confirmed = stated.join(_notices(documents.sparkSession, NOTICES), "likely").where(_repeats()).select("at", F.lit(True).alias("repeats")).distinct()
    named = (F.col("likely") != UNKNOWN) & (F.col("probability") >= model.threshold)
    return stated.join(confirmed, "at", "left").select(
        "doc_id", "line", "statement", F.when(named, F.col("likely")).otherwise(UNKNOWN).alias("family"), "probability",
        (named & F.col("repeats").isNotNull()).alias("confirmed"))
