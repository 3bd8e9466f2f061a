"""Main text of made-up pages, and nearest neighbours against brute force."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm.neighbours import PROBES, TABLES, _hash, nearest_neighbours
from paddock.llm.page_text import main_text, page_blocks

ARTICLE = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav>"
    "<div class='cookie-notice'>We use cookies</div><article><h1>Head&nbsp;line</h1><p>One <b>b</b>old<br>word &amp; more"
    "<p>Two<!-- no --><div class='comments'>First!</div></article><form>Search</form><footer>End</footer></body></html>"
)


def test_main_text_of_articles_and_odd_pages(spark):
    pages = [("http://a.example/1", ARTICLE), ("http://a.example/1", ARTICLE), (None, "plain <i>te</i>xt"), ("x", None), ("x", "<p")]
    found = main_text(spark.createDataFrame([(i, *p, "t") for i, p in enumerate(pages)], "page_id int, url string, html string, text string"))
    text = {r.row.page_id: r.text for r in found.collect()}
    assert text == {0: "Head line\nOne bold word & more\nTwo", 1: text[0], 2: "plain text", 3: "", 4: "<p"}


@pytest.mark.parametrize(
    "html",
    [
        "<article class='post tag-search'>{}</article>",
        "<main class='has-sidebar'>{}</main><div class=related><article>Another story</article></div>",
        "<div class='layout no-comments'><div class=menu>Home</div><article>{}</article></div>",
        "<div class='layout no-comments'><h1>Title</h1>{}<div class=comments>First!</div></div>",
        "<div class='layout no-comments'>{}</div>",
    ],
)
def test_names_do_not_remove_the_article(html):
    body = "<h2 id='related-work'>Related work</h2><p>Text</p><h2><span id='search'>Search</span></h2>"
    texts = [text for _, text, *_ in page_blocks(html.format(body))]
    assert [t for t in texts if t != "Title"] == ["Related work", "Text", "Search"]


def test_text_that_a_site_repeats_is_removed(spark):
    pages = [
        (f"http://s.example/{i}", f"<body><div class=top>Our great site</div><div class=story><p>Story number {i}</p></div></body>")
        for i in range(12)
    ]
    found = main_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.text for r in found) == sorted(f"Story number {i}" for i in range(12))


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<form id=aspnet><div class=menu>Home</div><article><h1>A</h1><p>B</p></article></form>", ["A", "B"]),
        ("<form id=aspnet><div class=menu>Home</div><div><p>Words of a story</p></div></form>", ["Words of a story"]),
        ("<article><p>One <span class='share'>third share</span> of all</p></article>", ["One third share of all"]),
        ("<article><table class='ad-hoc'><tr><td>1</td></tr></table><section id='related-work'>R</section></article>", ["1", "R"]),
        ("<article><p>A</p><div class='shareButtons'>Tell all</div><div id='comments-12'>First!</div></article>", ["A"]),
        ("<div class='site-footer'>End</div><div><h1>T</h1><p title='a > b'>A</p></div><div class='cookie-notice box'>C</div>", ["T", "A"]),
    ],
)
def test_names_count_as_a_whole_and_only_beside_the_article(html, lines):
    assert [text for _, text, *_ in page_blocks(html)] == lines


@pytest.mark.parametrize("part", ["<a ", "<script ", "</", "<a '", "</x>", "<b><h1></h1>", "<div>"])
def test_broken_markup_takes_linear_time(part):
    times = []
    for size in (100_000, 800_000):
        start = time.process_time()
        page_blocks(part * (size // len(part)))
        times.append(time.process_time() - start)
    assert times[1] < 30 * times[0] + 1


def test_plain_markup_is_judged_by_the_style_tree(spark):
    """Menus with changing words and repeated notices go; an article on most pages of a site stays."""
    page = "<body><div><ul>{}</ul></div><div><div>Read our terms</div></div><section><h2>{}</h2>{}</section></body>"
    stories = {i: "Story 0" if i < 12 else f"Story {i}" for i in range(20)}
    rows = [
        (
            f"http://s.example/{i}",
            page.format(
                "".join(f"<li><a href=/{i}>Word {i} {j}</a></li>" for j in range(4 + i % 3)),
                story,
                "".join(f"<p>{story}, part {j} of a long text</p>" for j in range(1 + len(story) % 7)),
            ),
        )
        for i, story in stories.items()
    ]
    found = main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    for row in found:
        story = stories[int(row.row.url.rsplit("/", 1)[1])]
        assert row.text.split("\n") == [story] + [f"{story}, part {j} of a long text" for j in range(1 + len(story) % 7)]


def test_tables_without_pages_have_no_texts(spark):
    assert main_text(spark.createDataFrame([], "url string, html string, noise int")).count() == 0


def test_neighbours_are_exact_distances_with_high_recall(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(1500, 24)).round(3)
    vectors[100:140] = vectors[0]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0]), (9005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table.filter("vec_id % 50 = 0"), table).collect()
    hits = total = 0
    for query in range(0, 1500, 50):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        best = np.lexsort((np.arange(1500), away))[:10].tolist()
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert all(abs(away[i] - score) < 1e-12 for _, i, score in own)
        hits, total = hits + len(set(best) & {i for _, i, _ in own}), total + 10
        if query == 0:
            assert [i for _, i, _ in own] == list(range(100, 110))
    assert hits >= 0.9 * total
    assert not {r.vec_id for r in found} & {i for i, _ in odd}


def test_far_queries_and_small_tables_find_all_they_can(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(400, 16))
    vectors[0] *= 40
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    away = np.sqrt(((vectors - vectors[0]) ** 2).sum(axis=1))
    found = nearest_neighbours(table.filter("vec_id = 0"), table).orderBy("rank").collect()
    assert [r.vec_id for r in found] == np.argsort(away)[1:11].tolist()
    few = table.filter("vec_id BETWEEN 1 AND 8")
    assert nearest_neighbours(few, few).count() == 8 * 7
    assert nearest_neighbours(few, few.limit(0)).count() == 0


def test_bucket_visits_do_not_carry_the_vector():
    vector = np.random.default_rng(1).normal(size=256)
    batch = pa.RecordBatch.from_pydict({"key": [7], "vector": [vector.tobytes()], "id": [7]})
    (visits,) = _hash(1.0, PROBES)(iter([batch]))
    assert visits.num_rows == TABLES * PROBES
    assert visits.nbytes < visits.num_rows * 32


def test_vectors_that_share_an_id_are_all_searched(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 9.0]), (2, [1.0, 1.0]), (3, [0.0, 8.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table.filter("vec_id = 1"), table, k=2).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(2, 1.0), (3, 1.0)]
