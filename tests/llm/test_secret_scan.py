import re

from pyspark.sql import functions as F

from franchise.llm.secret_scan import find_spans, redact, scan_secrets
from tests.llm.rows import ODD_TEXTS, documents

# All credentials here are made up for the tests.
LIVE = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
COPIED = "0123456789abcdef0123456789abcdef"
TOKEN = "Zx9Kq2LmN8vB4tR7yU1iO3pA5sD6fG"


def base(text):
    text, found = text or "", []
    for rank, (kind, pattern, least, group) in enumerate([
            ("assign", r"((?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 12, 2),
            ("access", r"AKIA[A-Z0-9]+", 18, 0), ("hex", r"[0-9a-f]+", 16, 0)]):
        flags = re.ASCII | (re.I if kind == "assign" else 0)
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [(k, a, b) for a, _, k, b in sorted(found)]


def test_base_spans_and_ownership(spark):
    texts = ODD_TEXTS + [
        f'é😀 token = "{LIVE}" end', f"PassWord: {COPIED}", f"api_key={COPIED}", f"x {COPIED}", f"secret:{COPIED}", f"apikey = '{TOKEN}'",
        "password=short", "password=token: abcdefghijklmnop", "AKIAABCDEFGHIJKLMN", "AKIAABCDEFGHIJKLM", "toſecret=abcdefghijklmn",
        f"see {TOKEN[::-1]} once", "a" * 40, "token token= =abcdefghijkl"]
    got = {r.doc_id: r.spans for r in scan_secrets(documents(spark, texts), example_owners=3).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[i] if s.kind != "mixed"] == base(text)
    live = {(i, s.kind) for i, spans in got.items() for s in spans if s.live}
    at = len(ODD_TEXTS)
    assert (at, "assign") in live and (at + 3, "hex") not in live and (at + 11, "mixed") in live


def test_redaction_keeps_everything_else(spark):
    docs = documents(spark, [f'😀 é token = "{LIVE}" end {LIVE}.', "clean text", None])
    assert redact(docs, scan_secrets(docs)).columns == docs.columns
    got = {r.doc_id: r.text for r in redact(docs, scan_secrets(docs)).collect()}
    assert got == {0: '😀 é [secret]" end [secret].', 1: "clean text", 2: None}


def test_rows_of_equal_id_keep_their_own_spans(spark):
    texts = [f"key {LIVE}", "longer text without any", f"key {LIVE}", f"another {LIVE[::-1]}"]
    docs = documents(spark, texts).withColumn("doc_id", F.lit(None).cast("long"))
    found = scan_secrets(docs)
    assert sorted([(s.start, s.end) for s in r.spans] for r in found.collect()) == [[], [(4, 36)], [(4, 36)], [(8, 40)]]
    assert sorted(r.text for r in redact(docs, found).collect()) == ["another [secret]", "key [secret]", "key [secret]", "longer text without any"]


def test_long_text_with_many_candidates():
    text = " ".join(f"{LIVE} {TOKEN}{i}" for i in range(20_000))
    assert len(find_spans(text)) == 40_000


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [None]).limit(0)).count() == 0
