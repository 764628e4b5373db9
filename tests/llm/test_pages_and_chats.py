"""Operators over web pages and conversations, on small tables that the tests build."""

from __future__ import annotations

import hashlib
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from viewtrail.llm import components, conversations, extraction, warc

PAGES = "page_id bigint, url string, html string, file string"


def test_archives_round_trip_in_url_order(spark, scratch_uri, monkeypatch):
    monkeypatch.setattr(warc, "FAN_IN", 3)  # several archives then take several passes of merging
    long = "xé" * 600
    rows = [(i, f"https://h{i % 4}.example.com/p{i % 7}", long if i % 3 else f"page {i}", "f") for i in range(40)]
    rows += [(40, None, None, None), (41, "not a url\r\nX: y", "", None), (42, "http://h1.example.com/", "y" * 999, "f"), (43, "http://h1.example.com/", "y" * 999, "f")]
    pages = spark.createDataFrame(rows, PAGES).repartition(12)
    monkeypatch.setattr(warc, "SHORTEST_REVISIT", 1000)
    warc.write_archives(pages, f"{scratch_uri}/w")
    raw = warc.index_archives(spark, f"{scratch_uri}/w", ranges=3).collect()
    places = [(r.url_key, r.timestamp, r.page_id) for r in raw]
    assert places == sorted(places) and len(raw) == len(rows)
    found = {r.page_id: r for r in raw}
    last = max(i for i, _, h, _ in rows if h == long)
    for page_id, _, html, _ in rows:
        body, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert row.refers_to == (last if html == long and page_id != last else None)
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
    warc.write_archives(pages.limit(0), f"{scratch_uri}/none")
    assert warc.index_archives(spark, f"{scratch_uri}/none").count() == 0


@given(st.lists(st.lists(st.integers(0, 50)), max_size=9))
@settings(max_examples=200, deadline=None)
def test_loser_tree_merges(runs):
    tree = warc.LoserTree([iter([((str(v).zfill(3),), v) for v in sorted(run)]) for run in runs])
    assert [v for _, v in tree] == sorted(v for run in runs for v in run)


def page(content: str, menu: str = "") -> str:
    return f"<html><head><title>t</title></head><body><div><p>Welcome to our site</p></div>{menu}{content}<div><p>All rights reserved</p></div></body></html>"


def test_text_that_pages_share_is_template(spark):
    rows = [(i, f"http://a.example.com/{i}", page(f"<div><h2>Title {i}</h2><p>Body&nbsp;of  <b>page</b> {i} &amp; more<br>text<p>End {i}</div>"), "f") for i in range(8)]
    rows += [
        (20, "http://b.example.com/", page("<p>Only page</p>"), None), (21, None, None, None), (22, "x", "", None), (23, "http://b.example.com/2", "just text", None),
        (24, "http://b.example.com/3", "<nav>Menu</nav><header>Top</header><article class='post'><header><h1>T &lt;1&gt;</h1></header><p>One<script>var a='</p>';</script> two</p>"
         "<div class='comments'><p>Nice!</p></div><div class=\"ad\">Buy</div><form><p>Mail</p></form></article><aside>Side</aside><footer>End</footer>", None),
    ]
    found = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(found[i] == f"Title {i}\nBody of page {i} & more text\nEnd {i}" for i in range(8))
    assert found[20] == "Welcome to our site\nOnly page\nAll rights reserved"  # too few pages to tell
    assert found[21] == found[22] == "" and found[23] == "just text" and found[24] == "T <1>\nOne two"
    assert extraction.extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_wrappers_do_not_take_the_article_along():
    read = lambda html: extraction.blocks(extraction.parse_page(html))
    text = "<p>The text of the article</p>"
    for name in ("content-sidebar-wrap", "has-sidebar", "elementor-widget-container", "widget", "sidebar"):
        assert read(f"<div class='{name}'>{text}</div><div class='sidebar'>Links</div>") == ["The text of the article"]
    assert read(f"<form>{text}<div class=widget>Find</div><div class='comments'><p>{'Nice! ' * 20}</p></div></form>") == ["The text of the article"]
    assert read(f"<div class='related'><main>{text}</main>More</div>") == ["The text of the article"]
    assert read(f"<div class='promo'><article>{text}</article></div><p>Date") == ["The text of the article"]
    assert read(f"{text}<aside><article>Teaser</article></aside>") == ["The text of the article"]
    assert read(f"{text}<div class='cookie-banner'>Accept</div>") == ["The text of the article"]


def test_versions_of_one_article_keep_their_common_paragraphs(spark):
    # Made-up stories: five versions of one that differ in a paragraph, beside others on the same host.
    shared = [f"Paragraph {k} of the story, " + "as told in every version of it. " * (k + 1) for k in range(6)]
    versions = [[*shared[:2], f"Edited {v}.", *shared[2:]] for v in range(5)]
    others = [[f"Story {k}. " + f"It goes on about {k}. " * 12, f"End of {k}."] for k in range(3)]
    for stories in (versions, versions + others):
        for mark in ("article", "div"):
            html = lambda story: f"<nav>Home</nav><{mark}>{''.join(f'<p>{text.strip()}</p>' for text in story)}</{mark}>"
            rows = [(i, "http://news.example.com/", html(story), None) for i, story in enumerate(stories)]
            found = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
            assert found == {i: "\n".join(text.strip() for text in story) for i, story in enumerate(stories)}


def test_a_teaser_is_not_taken_for_the_article():
    story = "".join(f"<p>{'A long paragraph of the story. ' * 9}</p>" for _ in range(3))
    found = extraction.blocks(extraction.parse_page(f"<article>Read this too</article><div>{story}</div>"))
    assert len(found) == 4 and found[0] == "Read this too"
    assert extraction.blocks(extraction.parse_page("<article><p>Short.</p></article><div>Imprint, terms and more links</div>")) == ["Short."]


def test_long_pages_align_in_proportion_to_their_length():
    leaf = lambda text: ["p", None, [["#", text, []]]]
    one = [leaf(f"{k}" if k % 3 else f"one {k}") for k in range(10_000)]
    other = [leaf(f"{k}" if k % 3 else f"other {k}") for k in range(10_000)]
    started = time.monotonic()
    score, same = extraction.matched(["", None, one], ["", None, [leaf("new"), *other]])
    assert sorted(same) == sorted(str(k) for k in range(10_000) if k % 3) and score > 2 * 10_000
    assert not extraction.matched(["", None, [leaf(f"a{k}") for k in range(10_000)]], ["", None, [leaf(f"b{k}") for k in range(9_000)]])[1]
    assert time.monotonic() - started < 20


@given(st.lists(st.sampled_from("abcde"), max_size=9), st.lists(st.sampled_from("abcde"), max_size=9))
@settings(max_examples=200, deadline=None)
def test_alignment_equals_a_search_of_all(x, y):
    def best(i, j):
        return 0 if i == len(x) or j == len(y) else max(best(i + 1, j), best(i, j + 1), 1 + (x[i] == y[j]) + best(i + 1, j + 1))

    leaves = lambda texts: ["", None, [["#", text, []] for text in texts]]
    score, same = extraction.matched(leaves(x), leaves(y))
    assert score == 1 + best(0, 0)


def _branch(children):
    return st.tuples(st.sampled_from(["p", "div"]), st.none(), st.lists(children, max_size=5)).map(list)


TREES = st.lists(st.recursive(st.sampled_from("abcde").map(lambda text: ["#", text, []]), _branch, max_leaves=12), max_size=6).map(lambda below: ["", None, below])


@given(TREES, TREES)
@settings(max_examples=200, deadline=None)
def test_long_lists_align_like_short_ones(one, other):
    by_rows = type("ByRows", (extraction.Matching,), {"PAIRS": 0})
    (score, same), (want, texts) = by_rows(one, other).best(one, other), extraction.matched(one, other)
    assert (score, sorted(same)) == (want, sorted(texts))


def test_deep_pages_and_missing_end_tags(spark):
    glossary = "<dl>" + "".join(f"<dt>Term {k}<dd>Meaning {k}" for k in range(600)) + "</dl>"
    cells = "<table>" + "".join(f"<tr><th>Row {k}<td>Cell {k}" for k in range(600)) + "</table>"
    for html in (glossary, cells):
        assert max(depth for depth, _ in extraction.walk(extraction.parse_page(html))) < 6
    nested = "<ul><li>a<ul><li>b<li>c</ul><li>d</ul>"
    assert [(d, n[1]) for d, n in extraction.walk(extraction.parse_page(nested)) if n[1]] == [(3, "a"), (5, "b"), (5, "c"), (3, "d")]
    rows = [(i, "http://a.example.com/", page("<div>" * 3000 + f"Deep {i}"), None) for i in range(5)]
    found = extraction.extract_text(spark.createDataFrame([*rows, (9, "http://b.example.com/", glossary, None)], PAGES)).collect()
    assert {r.page_id: r.text.split("\n")[0] for r in found} == {9: "Term 0", **{i: f"Deep {i}" for i in range(5)}}


@given(st.text(alphabet="<>/pdivab='\"! -&;", max_size=60))
@settings(max_examples=300, deadline=None)
def test_any_markup_can_be_parsed(html):
    assert all(text == text.strip() for text in extraction.blocks(extraction.parse_page(html)))


#: Chat turns invented for this test.
TALK = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "x"), ("user", "<|im_end|>")]


def test_snapshots_of_longer_conversations_go(spark):
    logs = {1: TALK[:1], 2: TALK[:3], 3: TALK, 4: TALK, 5: [*TALK[:2], ("user", "")], 6: [("user", "other")], 7: TALK[1:3]}
    logs[8] = [("user", str(k % 5)) for k in range(700)]
    logs[9] = logs[8][:600]
    rows = [(c, k, role, text, "extra") for c, turns in logs.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:5], "conv_id bigint, turn bigint, role string, text string, place string")
    found = conversations.render(conversations.maximal_conversations(table)).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in found] == [(3, 0, 5), (5, 0, 3), (6, 0, 1), (7, 0, 2), (8, 0, 256), (8, 1, 256), (8, 2, 188)]
    assert found[0].text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n") and found[0].text.count("<|im_end|>") == 5
    assert conversations.render(conversations.maximal_conversations(table.limit(0))).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(7, 7), (900, 901), (901, 902), (902, 900)]
    found = {r.id: r.label for r in components.components(spark, spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(500, 560), 500), 900: 900, 901: 900, 902: 900}
