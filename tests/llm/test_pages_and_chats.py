"""Web archives, page text and preference pairs on small made-up pages and chats."""

from __future__ import annotations

import hashlib
import random
import time

import pytest

from seatwise.llm.page_text import extract_pages, extract_text, match_children, parse_page, wrapper_of
from seatwise.llm.preference_pairs import format_preferences
from seatwise.llm.staging import staged
from seatwise.llm.warc import mark_revisits, read_warc, write_warc
from seatwise.session import fresh_folder


@pytest.mark.parametrize("split_bytes", [700, 40_000, 1 << 25])
def test_archives_give_back_every_record(spark, split_bytes):
    rng = random.Random(4)
    bodies = ["".join(chr(rng.randrange(32, 0x2FF)) for _ in range(rng.choice([10, 900, 5000]))) for _ in range(25)] + [None, "", "é" * 500, "WARC/1.1\r\n\r\n" * 90]
    rows = [(i, None if i % 9 == 0 else f"http://h/{i}", bodies[i % len(bodies)]) for i in range(70)]
    pages = spark.createDataFrame(rows, "record_id long, target_uri string, payload string").repartition(3)
    manifest = staged(write_warc(mark_revisits(pages), fresh_folder(spark, "warc-test")), "warc-manifest")
    found = {int(r.record_id.split(":")[-1]): r for r in read_warc(spark, manifest, split_bytes).collect()}
    assert len(found) == len(rows) == read_warc(spark, manifest, split_bytes).count()
    for i, uri, payload in rows:
        data = (payload or "").encode()
        last = max(j for j, _, p in rows if (p or "") == (payload or ""))
        revisit = len(data) >= 1000 and last != i
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].target_uri) == (len(data), hashlib.sha1(data).hexdigest(), uri)
        assert found[i].record_type == ("revisit" if revisit else "response")
        assert found[i].refers_to == (f"urn:page:{last}" if revisit else None)
        assert found[i].payload == (None if revisit else data)


def test_records_without_an_id(spark):
    body = "x" * 1200
    pages = spark.createDataFrame([(None, "u", body), (3, "u", body), (4, "u", body), (None, "u", "short"), (None, "u", "y" * 1200), (None, "v", "y" * 1200)],
                                  "record_id long, target_uri string, payload string")
    manifest = staged(write_warc(mark_revisits(pages), fresh_folder(spark, "warc-test")), "warc-manifest")
    found = sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_bytes) for r in read_warc(spark, manifest).collect())
    assert found == [("urn:page:", "response", "", 5), ("urn:page:", "response", "", 1200), ("urn:page:", "response", "", 1200),
                     ("urn:page:", "revisit", "urn:page:4", 1200), ("urn:page:3", "revisit", "urn:page:4", 1200), ("urn:page:4", "response", "", 1200)]


def test_pages_without_rows(spark):
    pages = spark.createDataFrame([], "record_id long, target_uri string, payload string")
    manifest = staged(write_warc(mark_revisits(pages), fresh_folder(spark, "warc-test")), "warc-manifest")
    assert read_warc(spark, manifest).count() == 0
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def page(i, paragraphs, notice="Read our terms before you post."):
    body = "".join(f"<p>{p}" for p in paragraphs)
    return (f"<!DOCTYPE html><html><head><title>T {i}</title><style>p{{}}</style></head><body><header><h2>Site {i}</h2></header><nav><ul><li><a>Link {i}</a></ul></nav>"
            f"<div class='main-ad ad'>Buy {i}</div><article><h1>Story&nbsp;{i} &amp; more</h1>{body}<p>{notice}</p><div class=\"comments\"><p>I agree {i}</p></div>"
            f"<form><p>Name</p></form><script>var t=\"</p>{i}\";</script></article><aside>See also {i}</aside><footer>&copy; {i}</footer>")


def test_page_text_is_what_varies_in_the_article(spark):
    rows = [(i, "https://a.example/x", page(i, [f"First <b>par</b>t {i}.", *[f"Part {i}.{k}<br>on" for k in range(i % 4)]])) for i in range(20)]
    rows += [(50, "https://b.example/", page(50, ["Only page."])), (51, None, None), (52, "x", ""), (53, "x", "<p>No end"), (54, "x", "plain 1 < 2 text")]
    found = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    for i in range(20):
        parts = [f"Story {i} & more", f"First part {i}.", *[f"Part {i}.{k} on" for k in range(i % 4)]]
        assert found[i].text == " ".join(parts) and found[i].n_chars == len(found[i].text)
    assert found[50].text == "Story 50 & more Only page. Read our terms before you post.", "one page does not tell template from content"
    assert [found[i].text for i in (51, 52, 53, 54)] == ["", "", "No end", "plain 1 < 2 text"]


@pytest.mark.parametrize("script", ["for(i=0;i<n;i++){f(i)}", "if (a<b) { s = '<!--' }", "x = \"<p title='\";", "a</b>c"])
def test_text_after_a_script_is_kept(script):
    page = f"<body><p>Before</p><script>{script}</script><p>After</p><SCRIPT>{script}</SCRIPT ><p>End</p></body>"
    assert extract_text(parse_page(page), None) == "Before After End"


@pytest.mark.parametrize("page", [
    "<html class='no-sidebar'><body class='has-sidebar'><article>{}</article></body>", "<body><div class='layout with-sidebar'><article>{}</article></div></body>",
    "<div class='with-sidebar'><main class='menu-open'><p>{}</p></main></div>", "<main><article class='post has-comments share'>{}</article></main>",
    "<form id=page><div class='widget'><article>{}<article class=comment>I agree</article></article><div class=sidebar>More</div></div></form>",
    "<div>{}</div><div class='sidebar'><article>Read this too</article></div>", "<main><div class='with-sidebar'><article>{}</article></div></main>",
])
def test_names_of_a_layout_do_not_hide_the_article(page):
    text = "A story of some length about nothing at all."
    assert extract_text(parse_page(page.format(text)), None) == text


@pytest.mark.parametrize("page,text", [
    ("<h2 id='share-prices'>Share prices</h2><h3 id='related-work'>Work</h3><section id='social-history'><p>Past</p></section>", "Share prices Work Past"),
    ("<p>Buy<button>Add to cart</button><p>now<select><option>Red<option>Blue</select> please<menu><li>Copy</menu>", "Buy now please"),
    ("<details>x<summary>S</summary>t</details><table><caption>C</caption><tr><td>1</table><center>a</center>b", "x S t C 1 a b"),
    ("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>", "If x=2 holds"),
    ("<p>a</p><!-- no end <p>b</p>", "a"), ("<p>a</p>b <a href=x", "a b"),
])
def test_content_and_controls(page, text):
    assert extract_text(parse_page(page), None) == text


@pytest.mark.parametrize("page,text", [("<div>" * 30_000 + "deep", "deep"), ("<p>a</p>" + "<a " * 60_000, "a"), ("<ul><li>" * 5_000 + "x" + "</ul>" * 5_000 + "y", "x y")])
def test_malformed_pages_take_little_time(page, text):
    start = time.process_time()
    assert extract_text(parse_page(page), ("", None, ())) == text
    assert time.process_time() - start < 20


@pytest.mark.parametrize("paragraphs,levels", [(120, 1), (4, 1_500)])
def test_templates_of_long_and_deep_pages_are_found_whole(spark, paragraphs, levels):
    rng = random.Random(3)
    html, texts = [], []
    for _ in range(12):
        parts = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(999)) for _ in range(12)) for _ in range(paragraphs + rng.randrange(3))]
        half = len(parts) // 2
        blocks = [f"<p>{t}</p>" for t in parts]
        html.append("<article>" + "<div>" * levels + "".join([*blocks[:half], "<h3>Read our terms</h3>", *blocks[half:]]) + "</div>" * levels + "</article>")
        texts.append(" ".join(parts))
    rows = [(i, f"https://long.example/{i}", page) for i, page in enumerate(html)]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert [found[i] for i in range(12)] == texts


def test_children_are_matched_as_well_as_possible():
    rng = random.Random(5)

    def children():
        return wrapper_of(parse_page("".join(f"<{t}>{rng.choice('xyz')}</{t}>" for t in rng.choices(["p", "h2", "ul", "div"], k=rng.randrange(90)))))[2]

    def weight(a, b):
        return 0 if a[0] != b[0] else 6 if a == b else 5 if a[2][-1] == b[2][-1] else 4

    for _ in range(200):
        left, right = children(), children()
        pairs = match_children(left, right)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:])) and all(weight(left[i], right[j]) for i, j in pairs)
        while left and right and weight(left[0], right[0]) > 4:  # equal ends are matched first
            left, right, pairs = left[1:], right[1:], [(i - 1, j - 1) for i, j in pairs[1:]]
        while left and right and weight(left[-1], right[-1]) > 4:
            left, right, pairs = left[:-1], right[:-1], pairs[:-1]
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                w = weight(a, b)
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + w if w else 0)
        assert sum(weight(left[i], right[j]) for i, j in pairs) == best[-1][-1]


def test_very_many_children_are_matched():
    left, right = [wrapper_of(parse_page("".join(f"<p>{i}</p>" for i in numbers)))[2] for numbers in (range(1, 1_500), [0, *range(2, 1_500, 2), 0])]
    pairs = match_children(left, right)
    assert len(pairs) == len(right) and sum(left[i] == right[j] for i, j in pairs) == len(right) - 2


def test_near_copies_keep_their_text_and_numbered_articles_share_a_template(spark):
    rng = random.Random(6)

    def story():
        return " ".join(rng.choice("abcdefgh") + str(rng.randrange(99)) for _ in range(40))

    def article(i, text, changed):
        return f"<article id='post-{i}' class='post post-{i}'><h1>{text[:20]}</h1><p>{text}</p><p>Seen {changed} times</p><p>All rights reserved.</p></article>"

    copied, others = story(), [story() for _ in range(12)]
    rows = [(i, f"https://copies.example/?s={i}", article(7, copied, i)) for i in range(20)]
    rows += [(100 + i, f"https://many.example/{i}", article(i, t, i)) for i, t in enumerate(others)]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert all(found[i] == f"{copied[:20].strip()} {copied} Seen {i} times All rights reserved." for i in range(20))
    assert all(found[100 + i] == f"{t[:20].strip()} {t} Seen {i} times" for i, t in enumerate(others))


def test_preferences_share_their_common_start(spark):
    # The chats are made up.
    def chat(*turns):
        return [dict(role=r, text=t) for r, t in turns]

    start = [("system", "Be kind."), ("user", "Hello")]
    rows = [
        (1, chat(*start, ("assistant", "Hi!"), ("user", "Bye")), chat(*start, ("assistant", "What?"))),
        (2, chat(*start), chat(*start)), (3, None, chat(("user", None))), (4, chat((None, "a")), chat((None, "a"), ("assistant", "b"))),
    ]
    pairs = spark.createDataFrame(rows, "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    found = {r.pair_id: r for r in format_preferences(pairs).collect()}
    assert found[1].prompt == "<|system|>\nBe kind.\n<|user|>\nHello\n" and found[1].n_common == 2
    assert [tuple(s) for s in found[1].chosen_segments] == [("<|assistant|>\nHi!\n", True), ("<|user|>\nBye\n", False)]
    assert found[1].rejected_text == "<|assistant|>\nWhat?\n"
    assert (found[2].chosen_text, found[2].rejected_text, found[2].n_common) == ("", "", 2)
    assert found[3].prompt == "" and found[3].rejected_text == "<|user|>\n\n"
    assert found[4].n_common == 1 and found[4].rejected_text == "<|assistant|>\nb\n"
