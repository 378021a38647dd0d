import random

from franchise.llm.page_text import Page, align, extract_text
from tests.llm.rows import prose


def page(i, body, more=""):
    return (f'<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>{body}{more}</body></html>')


def texts(spark, rows):
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    return {r.page_id: r.text for r in extract_text(table).collect()}


def test_constant_slots_are_template_and_varying_ones_content(spark):
    rows = [(i, f"http://a.example/{i}", page(i, f'<div class="x">Our offer of the week</div><div class="y"><h1>{prose(i, 4)}</h1><p>{prose(i + 50, 20)}<p>Same line'
                                              f'</div><div class="z">Imprint {"and more" * (i % 2)}</div>'), None) for i in range(12)]
    got = texts(spark, rows)
    assert got == {i: f"{prose(i, 4)}\n\n{prose(i + 50, 20)}\n\nSame line" for i in range(12)}


def test_a_page_without_peers_and_odd_pages(spark):
    article = ('<header>Site</header><article class="has-sidebar"><header><h1>A &amp; B</h1></header><p>One<br>two\n <b>th</b>ree&nbsp;4 &lt; 5<p>Next'
               '<div class="ad">Buy</div><section id="comments"><p>Nice</section></article><aside>Else</aside><footer>End</footer>')
    deep = "<div>" * 5000 + "deep"
    rows = [(1, "http://b.example/", page(1, article), None), (2, None, None, None), (3, "no address", "", "x"), (4, "http://c.example", "a < b <i>c</i>", None),
            (5, "http://c.example", deep, None), (6, "http://c.example", "<p>text<script>never closed <p>x", None), (7, "http://c.example", '<a href="' * 3000, None)]
    got = texts(spark, rows)
    assert got[1] == "A & B\n\nOne two three 4 < 5\n\nNext"
    assert (got[2], got[3], got[4], got[5], got[6]) == ("", "", "a < b c", "deep", "text") and len(got) == 7


def test_copies_of_one_article_are_no_template(spark):
    same = page(1, "<article><h1>Title</h1><p>Body</article>")
    assert set(texts(spark, [(i, f"http://a.example/{i}", same, None) for i in range(20)]).values()) == {"Title\n\nBody"}


def test_alignment_keeps_order_and_parents():
    left = Page("<div><p>a</p><ul><li>b</ul></div><table><tr><td>c</table>").nodes
    right = Page("<h1>x</h1><div><ul><li>b</ul></div><table><tr><td>c</table>").nodes
    pairs = align(left, right)
    assert all(left[a][1] == right[b][1] for a, b in pairs.items()) and len(pairs) == 7


def test_alignment_is_the_largest():
    def size(a, b, left, right):
        kids = [[i for i, (up, _) in enumerate(nodes) if up == at] for nodes, at in ((left, a), (right, b))]
        best = {(-1, -1): 0}
        for i, x in enumerate(kids[0]):
            for j, y in enumerate(kids[1]):
                if left[x][1] == right[y][1]:
                    best[i, j] = size(x, y, left, right) + max(n for (p, q), n in best.items() if p < i and q < j)
        return 1 + max(best.values())

    rng = random.Random(0)
    for _ in range(200):
        trees = []
        for _ in range(2):
            names = [c + d for c in "abcdef" for d in "xyz"]
            tops = rng.sample("abcdefg", 6)
            trees.append(Page("".join(f"<div id={t}>{''.join(f'<ul id={n}>t</ul>' for n in rng.sample(names, rng.randint(0, 6)))}</div>" for t in tops)).nodes)
        assert len(align(*trees)) == size(0, 0, *trees)


def test_pages_with_thousands_of_named_elements(spark):
    rows = [(i, "http://wide.example/", page(i, "".join(f'<p id="p{i + j}">{i} {j}</p>' for j in range(5000))), None) for i in range(4)]
    assert texts(spark, rows) == {i: "\n\n".join(f"{i} {j}" for j in range(5000)) for i in range(4)}


def test_empty_table(spark):
    assert texts(spark, []) == {}


def test_layout_names_do_not_hide_the_article():
    kept = lambda source: [text for _, text, kept in Page(source).blocks if kept]
    article = '<article><header class="entry-header"><h1>Headline</h1></header><p>Story</p><div class="share">Share</div></article>'
    for wrapper in ('<div class="content-sidebar-wrap">', '<div class="sidebar">', '<form id="page">'):
        assert kept(f"{wrapper}<p>Menu</p><main>{article}</main></div></form>") == ["Headline", "Story"]
    assert kept("<p>Story</p><aside><article>Teaser</article></aside>") == ["Story"]
    assert kept('<div class="page-with-sidebar"><div class="has-comments"><p>Story</p></div></div>') == ["Story"]


def test_a_teaser_does_not_replace_the_story():
    kept = lambda source: [text for _, text, kept in Page(source).blocks if kept]
    story = "".join(f"<div><p>{prose(i, 30)}</p></div>" for i in range(5))
    assert kept(f"<div>{story}</div><article><p>Read this too</p></article>") == [prose(i, 30) for i in range(5)]
    assert kept(f"<div>{story}</div><main><p>Short</p></main>") == ["Short"]


def test_compound_names_of_other_matter():
    for name in ("comment-list", "reader-comments", "site-footer", "cookie-banner", "site-notice", "related_posts", "share-buttons"):
        for page in ('<article><p>Story</p><div class="{}"><p>More</p></div></article>', '<p>Story</p><div id="x" class="a {}">More</div>'):
            assert [text for _, text, kept in Page(page.format(name)).blocks if kept] == ["Story"], name
