"""Main text of pages made up for the test, in templates with and without an article element."""

from __future__ import annotations

import random
import time

import pytest

from pawline.llm.wrappers import main_text, main_texts, wrappers

SCHEMA = "page_id long, url string, html string, text int, host int"
FRAME = """<!DOCTYPE html><html><head><title>No {0}</title><style>p{{margin:0}}</style></head><body class=page>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li>News</ul></nav><!-- <p>ad</p> --><script>"</p>"</script>
<div class="cookie-notice">We use cookies</div>{1}<div id='comments'><p>First! {0}</p></div>
<form><p>Your name</p></form><aside><p>Also {0}</p></aside><footer>&copy; 2026</footer></body></html>"""
ARTICLE = "<article><h1>Title {0}</h1><p>A &amp; <b>b</b>old\n  <i>{0}</i>.<p>Next<br>line{1}<span class=ad>Buy!</span></article>"
PLAIN = "<div class=x><div class=post{2}><h2>Head {0}</h2><div>Long text of number {0}</div>{1}</div><p>Follow us</p></div>"


def test_alignment_finds_repeated_and_optional_elements_and_slots(spark):
    pages = ["<ul><li>a</li><li>b</li></ul><p>x", "<ul><li>a</li></ul><table></table><p>x", "<ul><li>c</ul><p>x"]
    rows = wrappers(spark.createDataFrame([("h", p) for p in pages], "host string, html string").repartition(3)).collect()
    assert {r.label: (r.pages, r.repeated, r.same) for r in rows} == {
        "": (3, False, False), "ul": (3, False, False), "li": (3, True, False), "table": (1, False, False),
        "p": (3, False, True)}
    parents = {r.element: r.label for r in rows}
    assert {r.label: parents[r.parent] for r in rows if r.label} == {"ul": "", "li": "ul", "table": "", "p": ""}


def test_a_wrapper_settles_as_pages_are_added(spark):
    def size(n):
        chance = random.Random(6)
        pages = [("h", "".join(f"<{t}>{i}</{t}>" for t in chance.choices(("p", "h2", "ul", "table", "pre"), k=200)))
                 for i in range(n)]
        return wrappers(spark.createDataFrame(pages, "host string, html string")).count()
    assert size(5) == size(50) == 6


def test_main_text(spark):
    rows, expected = [], {}
    for i in range(60):
        more = "<ul><li>one<li>two</ul>" if i % 3 else ""
        rows.append((i, f"https://a.example/{i}", FRAME.format(i, ARTICLE.format(i, more)), 0, 0))
        expected[i] = f"Title {i}\nA & bold {i}.\nNext line" + ("\none\ntwo" if more else "")
        more = "<table><tr><td>1<td>2</table>" if i % 2 else ""
        rows.append((100 + i, f"http://b.example:80?{i}", FRAME.format(i, PLAIN.format(i, more, "")), 0, 0))
        expected[100 + i] = f"Head {i}\nLong text of number {i}" + ("\n1\n2" if more else "")
    rows += [(200, None, None, 0, 0), (201, "", "", 0, 0), (202, "no url", "<p>Only <unclosed", 0, 0),
             (203, None, "<article>" + "<p>word &lt;" * 50_000, 0, 0)]
    expected |= {200: "", 201: "", 202: "Only <unclosed", 203: "\n".join(["word <"] * 50_000)}
    got = main_texts(spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert r.text == expected[r.page_id], r.page_id
        assert r.n_chars == len(r.text)


def _texts(spark, pages):
    rows = [(i, url, page, 0, 0) for i, (url, page) in enumerate(pages)]
    return [r.text for r in main_texts(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


def test_templates_of_one_host_do_not_empty_each_other(spark):
    pages = [("https://c.example/", FRAME.format(i, ARTICLE.format(i, "") if i % 2 else PLAIN.format(i, "", "")))
             for i in range(8)]
    assert _texts(spark, pages) == [f"Title {i}\nA & bold {i}.\nNext line" if i % 2 else
                                    f"Head {i}\nLong text of number {i}" for i in range(8)]


def test_a_word_in_a_class_does_not_empty_a_page(spark):
    article = "<h1>Title {0}</h1><p>Long text of number {0}</p>"
    frames = ["<html><head><title>x</title><body class='has-sidebar widget'><article>%s</article>",
              "<div class='content with-sidebar'>%s</div><div class='sidebar-left'><p>Also {0}</p></div>",
              "<article class='post comment-open'>%s</article><ul class=comment-list><li>First! {0}</ul>",
              "<form id=widget>%s</form><div class=related><p>Also {0}</p></div>",
              "<div class=post>%s</div><div id=comments><p>This comment is longer than the text of number {0}.</p></div>"]
    pages = [(f"https://{k}.example/", (f % article).format(i)) for k, f in enumerate(frames) for i in range(3)]
    assert _texts(spark, pages) == [f"Title {i}\nLong text of number {i}" for _ in frames for i in range(3)]


def test_headline_intro_and_what_stands_beside_a_long_list_are_kept(spark):
    rows = "".join(f"<li>entry {k} of many" for k in range(40))
    pages = [("https://d.example/", f"<div class=post><header><h1>Head {i}</h1></header><p>Intro {i}</p><div class=entry>"
              f"<p>{'Long text ' * 30}{i}</p></div></div><p>Follow us</p>") for i in range(3)]
    pages += [("https://e.example/", f"<div class=post><p>Before {i}</p><ul>{rows} {i}</ul><p>After {i}</p></div>")
              for i in range(3)]
    entries = "\n".join(f"entry {k} of many" for k in range(40))
    assert _texts(spark, pages) == [f"Head {i}\nIntro {i}\n{'Long text ' * 30}{i}" for i in range(3)] + [
        f"Before {i}\n{entries} {i}\nAfter {i}" for i in range(3)]


def test_texts_that_occur_once_or_in_every_article_are_kept(spark):
    start = "The same forty characters and more at the start, then number"
    quote = "<blockquote>Said once</blockquote>"
    pages = [("https://f.example/", f"<p>Follow us</p><div class=post><h2>Ingredients</h2><p>{start} {i}</p>"
              f"{quote if i == 1 else ''}</div>") for i in range(3)]
    pages += [("https://g.example/", "<div><h1>Only headline</h1><p>One</p><p>Two</p></div>")]
    assert _texts(spark, pages) == [f"Ingredients\n{start} {i}" + ("\nSaid once" if i == 1 else "") for i in range(3)] + [
        "Only headline\nOne\nTwo"]


@pytest.mark.parametrize("page", [
    "<div class=story><h1>Title {0}</h1><p>The story {0}.</p></div>"
    "<article class=card><a href=/1>Another story of that day</a></article><article class=card><a href=/2>More</a></article>",
    "<article><h1>Title {0}</h1><p>The story {0}.</p><article class=comment><p>I have much to say on {0}.</p></article></article>",
    "<article><h1>Title {0}</h1><div class=ad-slot>Buy {0}!</div><p>The story {0}.</p><div class='inline-ad'>Now!</div></article>",
    "<div class=main-nav>Home</div><div><h1>Title {0}</h1><p>The story {0}.</p></div><div class=site-footer>Imprint</div>",
    "<article><h1>Title {0}</h1><svg class=i /><p>The story {0}.</p></article>",
    "<svg><text>x</text></svg><article><h1>Title {0}<select><option>1</select></h1><noscript>No</noscript><p>The story {0}.",
])
def test_what_surrounds_the_article_goes(spark, page):
    for n in (1, 4):
        assert _texts(spark, [("https://h.example", page.format(i)) for i in range(n)]) == [
            f"Title {i}\nThe story {i}." for i in range(n)]


def test_the_wrapper_tells_the_frame_from_the_article(spark):
    frame = "<div class=x><p>{1}</p></div><div class=y><h2>Title {0}</h2><p>News {0}.</p></div>"
    pages = [frame.format(i, "We write about all that happens here, every day. " * 3) for i in range(5)]
    assert _texts(spark, [("https://i.example/", p) for p in pages]) == [f"Title {i}\nNews {i}." for i in range(5)]
    assert all("every day" in main_text(p) for p in pages)  # a page alone does not tell


def test_deep_and_broken_pages_take_little_time():
    pages = {"<div>" * 5000 + "deep" + "</div>" * 5000: "deep", "<div " * 200_000: None, "<i>a " * 200_000: None,
             "".join(f"<div class=ad><p>{i}" for i in range(20_000)): None, "<svg>" * 200_000 + "end": "end",
             "<a '\">" * 150_000: None, "<!x" * 300_000: None, "<" * 1_000_000: "<" * 1_000_000}
    for page, text in pages.items():
        began = time.process_time()
        found = main_text(page)
        assert time.process_time() - began < 20 and (text is None or found == text)


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []
