import random

from franchise.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/es/a", "allow"), ("net", "", "allow"), ("EXAMPLE.org", "/", "block"), ("example.org", "/", "allow"),
         ("", "/x", "block"), ("b.net", "/es/a\n", "block"), ("c.b.net", "/", "block"), ("net", "/es/a\n0", "block"),
         (None, "/", "block"), ("com", None, "block"), ("com/en", "/", "block")]
URLS = [None, "", "no address", "http://", "http:///x/y", "https://WWW.Example.com/en/5?q=/en/", "https://m.example.com/en/5#top",
        "http://example.com/EN/", "ftp://notexample.com/en/", "http://a.net/es/abc", "http://a.net/es/b", "http://net", "http://net?x",
        "http://a.b.net/es/a\n0", "http://b.net/es/a", "http://c.b.net/", "http://c.b.net", "x://y://com/en", "http://example.org./",
        "http://é.example.org/ü", "http://" + "a." * 3000 + "com/" + "en/" * 20_000]


def brute(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    rest = rest.split("?")[0].split("#")[0]
    host = rest.split("/")[0]
    path, host = rest[len(host):], "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h) + len(p), len(h), h.lower() + p, v) for h, p, v in RULES if h is not None and p is not None
            and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def judged(spark, urls, rules=RULES, **options):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, row int")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), **options)
    return {r.page_id: tuple(r)[1:] for r in found.collect()}


def test_equals_brute_force(spark):
    rng = random.Random(1)
    hosts = ["com", "example.com", "www.example.com", "b.net", "c.b.net", "x.example.org", "org"]
    urls = URLS + [f"http://{rng.choice(hosts)}{rng.choice(['/en/', '/es/', '/es/a', '/'])}{rng.randint(0, 9)}" for _ in range(500)]
    # One address holds half of the rows, so it spans several blocks.
    urls += ["http://www.example.com/en/"] * 500
    assert judged(spark, urls) == {i: brute(u) for i, u in enumerate(urls)}


def test_empty_tables_and_default(spark):
    assert judged(spark, []) == {}
    assert set(judged(spark, URLS, [], default="block").values()) == {(*brute(u)[:2], None, "block") for u in URLS}
