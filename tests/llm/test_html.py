"""Page text extraction on small pages made up for the test."""

from __future__ import annotations

import pickle
import time

import pyarrow as pa
from pyspark.sql import functions as F

from tillcast.llm.html import _trees, extract_text, host_templates, main_text, match, parse, slots
from tillcast.llm.texts import pieces

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">A</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
<article><h1>Big &amp; small</h1><p><b>One <i>two</i><br>three<br><p>Four&nbsp;five
</p><form>mail</form><div class="comments"><p>me too</p></div><ul><li>x<li>y</ul></article><footer>&copy; z</footer>"""


def test_marked_article():
    assert main_text(PAGE) == "Big & small\nOne two three\nFour five\nx\ny"
    assert main_text("<p>a &amp") == "a &"
    assert main_text("<article><p>a</p><p") == "a"
    assert main_text("") == main_text("<script>x") == ""
    assert main_text("plain > text") == "plain > text"


def test_article_text_is_kept():
    assert main_text("<article><p>let <math><mi>x</mi></math> be</p></article>") == "let x be"
    assert main_text("<article><h1 class='entry-header'>T</h1><div class=entry-header><p>by me</p></div></article>") == "T\nby me"
    assert main_text("<h1 class=page-header>T</h1><div class=page-header>no</div>") == "T"
    assert main_text("<p title=it's>a</p><p>b</p><p title = 'a>b'>c") == "a\nb\nc"


def test_deep_and_long_pages():
    deep = "<div>" * 5000 + "<p>a</p><nav>no</nav><p>b" + "</div>" * 5000 + "<p>c"
    assert main_text(deep) == "a\nb\nc"
    pickle.loads(_trees(next(pieces(pa.array([deep]))))[0][0])
    match(slots(parse(deep)), slots(parse(deep.replace("a", "z"))))
    long = ["".join(f"<dt>{i}</dt><dd>{word} {i}</dd>" for i in range(size)) for word, size in (("x", 3000), ("y", 2900))]
    began = time.perf_counter()
    size, pairs = match(*(slots(parse(page)) for page in long))
    assert size == 5800 and time.perf_counter() - began < 10


def test_tree_matching_pairs_in_order():
    a = slots(parse("<div><h1>t</h1><p>a</p></div><ul><li>1</ul>"))
    b = slots(parse("<div><p>b</p></div><hr><ul><li>1</ul>"))
    size, pairs = match(a, b)
    assert size == 4 and sorted(x.label for x, _ in pairs) == ["div.", "li.", "p.", "ul."]


def test_template_of_host_is_removed(spark):
    page = "<div id=top>Our site</div><div id=text><p>{0} first</p><p>{0} second</p></div><div id=end>All yours</div>"
    rows = [(i, "http://h.org/x", page.format(f"story {i}"), "k") for i in range(12)]
    rows += [(90, "http://lone.org/", page.format("only"), "k"), (91, None, None, "k"), (92, "http://h.org/", "", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(df).collect()}
    assert got[3] == "story 3 first\nstory 3 second"
    assert got[90] == "Our site\nonly first\nonly second\nAll yours"
    assert got[91] == got[92] == "" and len(got) == 15
    assert extract_text(df.limit(0)).count() == 0


def test_copies_of_one_article_keep_it(spark):
    page = "<div id=top>Our site</div><h1>{1}</h1><div id=text><p>{0} begins here.</p><p>{0} ends here.</p></div><p>{2}</p>"
    rows = [(i, "http://copies.org/x", page.format("The same long story", "Title", f"{i} views")) for i in range(20)]
    rows += [(100 + i, "http://named.org/x", "<p>A fixed line far longer than the article.</p><article><p>Fixed</p><h2>"
              f"Story number {i}</h2></article>") for i in range(20)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(df).collect()}
    assert got[4] == "Our site\nTitle\nThe same long story begins here.\nThe same long story ends here.\n4 views"
    assert got[104] == "Story number 4"


def test_every_one_of_many_hosts_gets_a_template(spark):
    hosts = 10_500
    pages = spark.range(0, 6 * hosts, numPartitions=1).select(
        F.format_string("http://h%d.org/", F.col("id") % hosts).alias("url"),
        F.format_string("<h1>Our site</h1><p>This is story number %d</p>", "id").alias("html"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # all hosts meet in one task
    try:
        assert host_templates(pages).where("size(template) = 1").count() == hosts
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
