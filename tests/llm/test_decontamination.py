import re

from pyspark.sql import functions as F

from franchise.llm.decontamination import contaminated_words
from tests.llm.rows import ODD_TEXTS, documents, prose


def cut(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(texts, items, span=10):
    out = {}
    for i, text in enumerate(texts):
        doc, hit, found = cut(text), set(), set()
        for item, passage in items:
            words = cut(passage)
            size = min(span, len(words))
            windows = {tuple(words[j:j + size]) for j in range(len(words) - size + 1)} if words else set()
            for j in range(len(doc) - size + 1 if words else 0):
                if tuple(doc[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
        out[i] = (len(doc), len(hit), sorted(found))
    return out


def test_equals_brute_force(spark):
    passage = prose(1, 40)
    words = passage.split()
    items = [(1, passage), (10, passage), (2, prose(2, 12)), (3, "Tiny item"), (4, ""), (5, None), (6, "ka ka ka ka ka ka ka ka ka ka ka ka"),
             (7, "one"), (None, prose(1, 40)), (8, " ".join(words[5:14]))]
    texts = ODD_TEXTS[:-1] + [
        prose(3, 50) + " " + passage.upper() + "! " + prose(4, 50), " ".join(words[:9]), " ".join(words[:10]), ", ".join(words[20:31]),
        "a tiny  ITEM here", "ka " * 200, passage + " " + passage, prose(5, 300), " ".join(words[12:25] + ["x"] + words[12:25]), prose(2, 12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contaminated_words(documents(spark, texts), benchmark).collect()}
    assert got == brute(texts, [x for x in items if x[0] is not None])


def test_rows_of_equal_id_are_counted_apart(spark):
    docs = documents(spark, [prose(1, 30), prose(2, 20), prose(1, 30), None]).withColumn("doc_id", F.lit(None).cast("long"))
    benchmark = spark.createDataFrame([("a", prose(1, 12)), ("b", prose(2, 20))], "item_id string, text string")
    got = sorted(tuple(r)[1:] for r in contaminated_words(docs, benchmark).collect())
    assert got == [(0, 0, []), (20, 20, ["b"]), (30, 12, ["a"]), (30, 12, ["a"])]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ODD_TEXTS)
    assert {r.n_hit for r in contaminated_words(docs, none).collect()} == {0}
    assert contaminated_words(docs.limit(0), none).count() == 0
