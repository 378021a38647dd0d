"""Find benchmark passages in documents by winnowed fingerprints.

Both sides are cut into words.  Every run of ``span`` consecutive words keeps
the smallest hash of its k-grams, so two texts that share such a run share its
fingerprint.  Documents are joined with the benchmark on fingerprints, and each
hit is extended word by word over the runs around it, which settles exactly
which document words lie inside a benchmark passage.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from franchise.llm.storage import broadcast_if_small, stored

SPAN = 10
GRAM = 4
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: A-Z lowered, cut at ASCII characters other than
    letters and digits.  Null and empty texts have none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def _fingerprinted(df: DataFrame, spans: list[int], gram: int) -> DataFrame:
    """One row per fingerprint of each row's ``words``: its hash, the first of
    the consecutive runs that chose it, and the words they cover."""
    chosen = []
    for span in spans:
        k = min(gram, span)
        # Null where the row is shorter than the span; positions count from 1.
        df = df.withColumn(f"hashes{span}", F.expr(f"""
            if(size(words) >= {span},
               transform(sequence(1, size(words) - {k - 1}), i -> xxhash64(slice(words, i, {k}))), null)"""))
        df = df.withColumn(f"lows{span}", F.expr(f"""
            transform(sequence(1, size(hashes{span}) - {span - k}),
                      i -> array_min(slice(hashes{span}, i, {span - k + 1})))""" if k < span else f"hashes{span}"))
        df = df.withColumn(f"starts{span}", F.expr(f"""
            filter(transform(lows{span}, (low, i) -> if(i > 0 and low = lows{span}[i - 1], null, i + 1)),
                   start -> start is not null)"""))
        chosen.append(F.expr(f"""
            coalesce(transform(starts{span}, (start, j) -> named_struct(
                'hash', lows{span}[start - 1], 'start', start,
                'runs', coalesce(get(starts{span}, j + 1), size(lows{span}) + 1) - start, 'span', {span})),
                array())"""))
    return df.withColumn("fingerprints", F.concat(*chosen))


def _windows(df: DataFrame, passage: str) -> DataFrame:
    """One row per run of ``span`` words in the passage."""
    return df.withColumn("offset", F.explode(F.sequence(F.lit(0), F.size(passage) - F.col("span")))).withColumn(
        "window", F.concat_ws(" ", F.slice(passage, F.col("offset") + 1, F.col("span"))))


def contaminated_words(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", span: int = SPAN,
                       gram: int = GRAM) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages.

    A passage is ``span`` consecutive words of an item; an item of fewer words
    is one passage.  Returns ``doc_id, n_words, n_hit, items`` with ``items``
    the sorted ids, as strings, of the items whose passages occur.  Null or
    empty texts have no words and no hits; items without words or without an id
    are ignored.  Rows of equal document id each get a row.  Other columns are
    not read.
    """
    items = (benchmark.select(F.col(item_id).cast("string").alias("item"), words(F.col(item_text)).alias("words"))
             .where(F.col("item").isNotNull() & (F.size("words") > 0))
             .withColumn("span", F.least(F.size("words"), F.lit(span))))
    windows = stored(_windows(items, "words").select("item", "span", "window").distinct())
    spans = sorted(r.span for r in windows.select("span").distinct().collect()) or [span]

    parts = windows.select("span", "window").distinct().withColumn("words", F.split("window", " "))
    wanted = stored(_fingerprinted(parts, spans, gram).select("span", F.inline("fingerprints").alias(
        "hash", "start", "runs", "of_span")).where("span = of_span").select("hash", "span").distinct())

    docs = _fingerprinted(documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc"),
                                           words(F.col(text)).alias("words")), spans, gram)
    whole = F.array(F.struct(F.lit(None).cast("bigint").alias("hash"), F.lit(None).cast("int").alias("start"),
                             F.size("words").alias("runs"), F.lit(None).cast("int").alias("span")))
    found = docs.select("row", "doc", "words", F.explode(F.concat(whole, "fingerprints")).alias("f")).select(
        "row", "doc", "f.*", F.slice("words", F.col("f.start"), F.col("f.runs") + F.col("f.span") - 1).alias("passage"))
    hits = stored(found.join(broadcast_if_small(wanted.withColumn("wanted", F.lit(True))), ["hash", "span"], "left")
                  .where("hash is null or wanted")
                  .select("row", "doc", "start", "span", "passage", F.when(F.col("hash").isNull(), F.col("runs")).alias("n")))

    passages = _windows(hits.where("start is not null").select("span", "passage").distinct(), "passage")
    settled = (passages.join(broadcast_if_small(windows), ["span", "window"]).groupBy("span", "passage")
               .agg(F.collect_set("offset").alias("offsets"), F.collect_set("item").alias("found")))
    extended = (hits.where("start is not null").join(settled, ["span", "passage"])
                .select("row", "found", F.flatten(F.transform("offsets", lambda o: F.sequence(
                    F.col("start") + o, F.col("start") + o + F.col("span") - 1))).alias("places")))
    hit = extended.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items"))
    counted = hits.where("start is null").select("row", "doc", F.col("n").cast("long").alias("n_words"))
    return (counted.join(hit, "row", "left")
            .select(F.col("doc").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
