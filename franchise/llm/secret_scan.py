"""Find credentials in texts and tell live ones from copied examples.

Texts are scanned for assignments to secret-sounding names, access key ids, hex
runs and, beyond these, long mixed tokens.  Every candidate value is hashed and
counted over the whole corpus by distinct repositories and owners.  A value that
many owners share is an example that people copy; one that stays with its owner
looks like a live credential.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from franchise.llm.storage import stored

# Owners from which on a value counts as a widely copied example.
EXAMPLE_OWNERS = 3

# Kinds in the order in which spans of equal start are listed.
KINDS = ["assign", "access", "hex", "mixed"]
ASSIGN = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIXED = re.compile(r"[A-Za-z0-9+/_-]{24,}")

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def find_spans(text: str | None) -> list[tuple[str, int, int, str]]:
    """``kind, start, end, value hash`` of every candidate, by start and kind.
    Positions count code points and the end is exclusive.  A mixed token holds
    digits and letters of both cases and lies outside the other candidates."""
    text = text or ""
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(kind, *m.span(), m[0]) for kind, p in (("access", ACCESS), ("hex", HEX)) for m in p.finditer(text)]
    taken = sorted(x[1:3] for x in found)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    for m in MIXED.finditer(text):
        v = m[0]
        if (re.search("[0-9]", v) and re.search("[a-z]", v) and re.search("[A-Z]", v)
                and reach[bisect_left(starts, m.end())] <= m.start()):
            found.append(("mixed", *m.span(), v))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [(k, a, b, hashlib.sha256(v.encode()).hexdigest()[:32]) for k, a, b, v in found]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end", "value"), s)) for s in find_spans(t.as_py())] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind)], [*batch.schema.names[:-1], "spans"])


def ownership(spans: DataFrame) -> DataFrame:
    """``value, repos, owners``: distinct repositories and owners of each value.
    ``spans`` has a row ``value, repo, owner`` for each find; a null counts as
    one more name."""
    places = spans.groupBy("value", "repo", "owner").agg(F.count("*").alias("finds"))
    names = places.select("value", F.explode(F.array(
        F.struct(F.lit(0).alias("of"), F.col("repo").alias("name")),
        F.struct(F.lit(1).alias("of"), F.col("owner").alias("name")))).alias("n")).select("value", "n.*").distinct()
    return names.groupBy("value").agg(F.count_if(F.col("of") == 0).alias("repos"), F.count_if(F.col("of") == 1).alias("owners"))


def scan_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", repo: str = "source",
                 owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Every document with its candidate spans, judged by corpus-wide ownership.

    Returns ``doc_id, text_hash, spans``, each span ``kind, start, end, value`` (a hash,
    never the secret) with ``repos``, ``owners`` and ``live``: fewer than
    ``example_owners`` owners have the value.  A mixed token that is not live is
    an ordinary shared identifier and is left out.  Documents without finds,
    null and empty texts have an empty list.  Rows of equal id each get a row,
    which ``text_hash`` tells apart.  Other columns are not read.
    """
    docs = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
                            F.xxhash64(F.col(text)).alias("text_hash"), F.col(repo).cast("string").alias("repo"),
                            F.col(owner).cast("string").alias("owner"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    scanned = stored(docs.mapInArrow(_scan, f"row long, id {kind}, text_hash long, repo string, owner string, spans array<{SPAN}>"))
    # Stored, so that the join can split a value that many rows hold.
    finds = scanned.select("row", "repo", "owner", F.inline("spans"))
    judged = finds.select("row", "kind", "start", "end", "value").join(stored(ownership(finds)), "value").withColumn(
        "live", F.col("owners") < example_owners).where("live or kind != 'mixed'")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    per_doc = judged.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(
        "start", order.alias("rank"), "kind", "end", "value", "repos", "owners", "live"))).alias("spans"))
    none = F.array().cast(per_doc.schema["spans"].dataType)
    return scanned.drop("spans").join(per_doc, "row", "left").select(
        F.col("id").alias("doc_id"), "text_hash", F.coalesce("spans", none).alias("spans"))


def redact(documents: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text",
           mark: str = "[secret]") -> DataFrame:
    """Replace the live spans of each text by ``mark``; overlapping spans become
    one.  ``spans`` is a result of ``scan_secrets``.  Other texts, ids without a
    result and all columns stay as they are."""
    live = spans.select(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash"), F.filter(
        "spans", lambda s: s.live).alias("__live")).where(F.size("__live") > 0).dropDuplicates(["__doc", "__hash"])
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def cut(done, span):
        fresh = span["start"] + 1 >= done["at"]
        return F.struct(
            F.when(fresh, F.concat(done["text"], F.substring(F.col(text), done["at"], span["start"] + 1 - done["at"]), F.lit(mark)))
            .otherwise(done["text"]).alias("text"), F.greatest(done["at"], span["end"] + 1).alias("at"))

    rest = lambda done: F.concat(done["text"], F.substring(F.col(text), done["at"], F.length(text)))
    joined = documents.join(live, F.col(doc_id).eqNullSafe(F.col("__doc")) & (F.xxhash64(F.col(text)) == F.col("__hash")), "left")
    clean = F.when(F.col("__live").isNull(), F.col(text)).otherwise(F.aggregate("__live", start, cut, rest))
    return joined.withColumn(text, clean).select(documents.columns)
