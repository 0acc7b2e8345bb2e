"""Secrets, personal data and article text.  All credentials and personal data here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pandas as pd
import pytest

from seatcast.llm import article_text, personal_data, secret_scan
from seatcast.llm.html_blocks import blocks

HEX = "0123456789abcdef" * 2

SECRET_TEXTS = [
    None, "", "nothing here", f"token = \"{HEX}\" and again {HEX}ff", "🙂 Password: 'abcdefgh12' é secret=short",
    "AKIAABCDEFGHIJKL0 AKIASHORT", "password:secret:abcdefgh12", "API_KEY=" + "x1" * 40_000, "api-key=12345678",
    " ".join(f"token=value{i:06d}" for i in range(1200)), "ſecret=abcdefgh1234",
]


def plain_secrets(text):
    kinds = [("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(kinds)
                  for m in re.finditer(pattern, text or "") if len(m[group]) >= least)


def written(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def test_secret_spans_match_plain_search(spark):
    # Python's case folding also accepts the long s, which the pattern does not mean.
    texts = SECRET_TEXTS[:-1]
    rows = [(i, t, "owner") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (11, SECRET_TEXTS[-1], "owner")], "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in secret_scan.scan_secrets(docs).collect()}
    for i, text in enumerate(texts):
        spans = plain_secrets(text)
        assert got[i]["base_sha256"] == hashlib.sha256(written(spans).encode()).hexdigest(), text
        assert [got[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [
            sum(s[3] == k for s in spans) for k in ("assign", "access", "hex")]
    assert got[11]["n_assign"] == 0
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_ownership_tells_live_values_from_examples(spark):
    example, live = "Zx81kQ0pLm29RtYv73Bn", "Qw47eRt90yUi12oPas56"
    rows = [(i, f"see {example} here", f"owner{i}") for i in range(5)]
    rows += [(10, f"use {live} now", "owner1"), (10, f"use {live} now", "owner1"), (None, f"password={example}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [(r["doc_id"], r["spans"], r["n_live"], r["n_copied"]) for r in secret_scan.scan_secrets(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(i, "", 0, 0) for i in range(5)] + [(10, "loose:4:24", 1, 0)] * 2 + [(None, "assign:0:29", 0, 1)], key=str)


def test_a_value_in_many_repositories_of_one_owner_is_copied(spark):
    example, live = "Zx81kQ0pLm29RtYv73Bn", "Qw47eRt90yUi12oPas56"
    rows = [(i, f"token={example}", "owner") for i in range(30)] + [(30, f"token={live}", "owner")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["n_live"], r["n_copied"], r["repositories"], r["owners"])
           for r in secret_scan.scan_secrets(docs).collect()}
    assert got == {**{i: (0, 1, [30], [1]) for i in range(30)}, 30: (1, 0, [1], [1])}


PERSONAL = [
    ("a.b@mail.example.com", "email"), ("x@y", None), ("10.0.255.1", "ip"), ("10.0.256.1", None),
    ("4111 1111 1111 1111", "card"), ("4111 1111 1111 1112", None), ("+1 (437) 555-0689", "phone"), ("+1 23", None),
]


def test_checked_personal_data(spark):
    rows = [(i, f"é {value} end") for i, (value, _) in enumerate(PERSONAL)] + [(50, None), (51, ""), (1, "é x@y end")]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r for r in got.collect()}
    assert got.count() == len(rows)
    for i, (value, kind) in enumerate(PERSONAL):
        assert [k for k in personal_data.KINDS if found[i][f"n_{k}"]] == ([kind] if kind else []), value
        base = f"{kind}:2:{2 + len(value)}" if kind else ""
        assert found[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert base in found[i]["spans"]
    assert found[50]["spans"] == found[51]["spans"] == ""


OTHER_SPELLINGS = {
    "email": ("name (at) host.com", "apples @ 12.50"), "ip": ("10 . 0 . 0 . 1", "10 . 0 . 256 . 1"),
    "card": ("4111/1111/1111/1111", "4111/1111/1111/1112"), "phone": ("(555) 123-4567", "(555) 12-34"),
}


@pytest.mark.parametrize("kind", personal_data.KINDS)
def test_other_spellings_are_judged_by_their_usual_form(kind):
    for value, right in zip(OTHER_SPELLINGS[kind], (True, False)):
        found = [s for s in personal_data.propose(f"see {value}. Then") if s["kind"] == kind]
        assert [(s["start"], s["end"]) for s in found if s["valid"]] == ([(4, 4 + len(value))] if right else [])
        assert not any(s["checked"] for s in found)


def test_other_spellings_are_found_and_near_misses_are_not(spark):
    texts = [f"see {value} now" for pair in OTHER_SPELLINGS.values() for value in pair] + ["call 0049 30 1234567 now"]
    rows = [(i, texts[i % len(texts)]) for i in range(20 * len(texts))]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in got:
        at = row["doc_id"] % len(texts)
        assert bool(row["spans"]) == (at % 2 == 0), (texts[at], row["spans"])


def test_a_rare_kind_is_found_in_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "SAMPLE_SPANS", 60)
    rows = [(i, f"see {OTHER_SPELLINGS['card'][i % 2]} now") for i in range(1200)]
    rows += [(2000, "see name (at) host.com now"), (2001, "see apples @ 12.50 now")]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["spans"] for r in got.filter("doc_id >= 2000").collect()} == {2000: "email:4:22", 2001: ""}


def test_threshold_is_the_lowest_precise_score():
    rows = pd.DataFrame({"score": [0.9] * 19 + [0.8, 0.7, 0.7], "label": [1.0] * 19 + [0.0, 0.0, 0.0]})
    assert personal_data.threshold(rows) == 0.8
    assert personal_data.threshold(rows.assign(label=0.0)) is None


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head>
<body><nav><ul><li><a href="/x">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy this now</div>
<%s><h1>Head &amp; line</h1><p>First  part<br>of it.<p>Second &lt;one&gt; <b title="a>b">bold</b>ly.
<ul><li>Item one<li>Item&nbsp;two</ul><div class="comments"><p>Nice!</p></div></%s>
<footer>&copy; site</footer></body></html>"""
TEXT = "Head & line\nFirst part of it.\nSecond <one> boldly.\nItem one\nItem two"


@pytest.mark.parametrize("tag", ["article", "main", "div class='story s12'"])
def test_articles_of_a_host(spark, tag):
    page = PAGE % (tag, tag.split()[0])
    rows = [(1, "http://a.example/1", page), (2, "http://A.example/2", page), (3, None, None), (4, "x", ""), (5, "y", "a < b"),
            (6, "http://a.example/3", "<p>Only this</p>"), (7, "http://b.example", "<div>" * 3000 + "deep"), (1, None, page)]
    got = article_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {(r["page_id"], r["url"]): r["text"] for r in got}
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    assert texts[1, "http://a.example/1"] == texts[2, "http://A.example/2"] == texts[1, None] == TEXT
    assert (texts[3, None], texts[4, "x"], texts[5, "y"]) == ("", "", "a < b")
    assert (texts[6, "http://a.example/3"], texts[7, "http://b.example"]) == ("Only this", "deep")


def test_blocks_keep_their_containers():
    found = blocks("<body><div class='b a7'><p>One <a>two</a></p></div><td>three")
    assert [(b.path, b.text, b.linked) for b in found] == [(("page", "body", "div.a#.b"), "One two", 3), (("page", "body", "td"), "three", 0)]


@pytest.mark.parametrize("page", [
    "<body class='post right-sidebar'><h1>Title</h1><p>The story.</p><div class='sidebar'>Other</div></body>",
    "<div id='page' class='has-sidebar'><h1>Title</h1><p>The story.</p><div class='sidebar'>Other</div></div>",
    "<div class='has-sidebar'><article><div class='article-header'><h1>Title</h1></div><p>The story.</p></article></div>"
    "<div class='comments'><article>A reply that is far longer than the whole story.</article></div>",
    "<div class='widget'><main><h1>Title</h1><p>The story.</p></main></div><div class='share'>Share</div>",
    "<article><h1>Title</h1><p>The story.</p></article><div class='ad'>An offer longer than the whole story.</div>",
    "<div class='post'><h1>Title</h1><p>The story.</p></div><div id='comments'>A reply longer than the whole story.</div>",
])
def test_layout_names_do_not_exclude_the_article(page):
    assert [b.text for b in blocks(page)] == ["Title", "The story."]


STORY = "A long story. " * 20


@pytest.mark.parametrize("page", [
    f"<article><h1>Title</h1><div class='entry'><div class='text'>{STORY}</div></div></article><div>Site</div>",
    f"<main><h1>Title</h1><article><p>{STORY}</article></main><div>Site</div>",
    f"<body><div class='content'><h1>Title</h1><div><div class='part'>{STORY}</div></div></div><div>Site</div></body>",
    f"<article><p>Title</p><table><tr><td>{STORY}</td></tr></table></article><p>Site</p>",
    f"<body><h1>Title</h1><table><tr><td>{STORY}</td></tr></table></body>",
])
def test_article_keeps_text_beside_its_longest_part(page):
    assert article_text.article(blocks(page), []) == f"Title\n{STORY.strip()}"


def test_checked_spans_equal_plain_search():
    """Random strings of the characters that the formats are made of."""
    rng = random.Random(5)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for kind, letters in (("email", "ab.@_ -"), ("ip", "12.. ")):
        for _ in range(4000):
            text = "".join(rng.choices(letters, k=rng.randrange(30)))
            expected = [m.span() for m in re.finditer(plain[kind], text)]
            assert list(personal_data.strict_spans(kind, text)) == expected, text


@pytest.mark.parametrize("text", ["a" * 1_000_000 + "@b.cd", "7" * 1_000_000, "1." * 500_000, "a@" * 500_000, "+1 " + "(" * 1_000_000])
def test_long_runs_take_seconds(text):
    began = time.process_time()
    spans = [s for s in personal_data.propose(text) if s["checked"] and s["kind"] == "email"]
    assert len(spans) == text.endswith(".cd")
    assert time.process_time() - began < 20


@pytest.mark.parametrize("page", ["<div>a text" * 10_000, "<b" * 100_000, "<b x='" * 100_001, "<div><p>some words" * 5_000])
def test_unclosed_tags_take_seconds(page):
    began = time.process_time()
    assert article_text.article(blocks(page), [])
    assert time.process_time() - began < 20
