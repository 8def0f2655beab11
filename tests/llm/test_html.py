"""Tests for main text extraction from synthetic HTML pages."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import collect_multiset, create_pages_df, generate_prose
from weirline.llm import jobs
from weirline.llm.html_extraction import extract_main_text, extract_page
from weirline.llm.html_page import parse_page

LONG_COMMENT = "A long remark that goes on and on. " * 30


def extract_text(html):
    return extract_page(parse_page(html), winners={})[0]


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("Just text", "Just text"),
        ("<p>a &amp; b &#233;&#x41; &lt;p&gt;\n\t c<P>d<br>e", "a & b éA <p> c\nd\ne"),
        ("<p>un<b>bro</b>ken <a href='x>y'>link</a>, 1 < 2", "unbroken link, 1 < 2"),
        (
            "<title>t</title><script>'</p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p>a",
            "a",
        ),
        ("<article><p><b>a<br><p>b</article><footer>f", "a\nb"),
        ("<article><p>cut off <a hre", "cut off"),
        ("<article>a<script>never closed", "a"),
        ("<nav>menu</nav><div class='ad'>buy</div><footer>end</footer>", ""),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header>a</article>",
            "T\na",
        ),
        (
            f"<article>short text</article><div id='comments'><p>{LONG_COMMENT}</div>",
            "short text",
        ),
        (
            f"<article>a<aside>{LONG_COMMENT}</aside><form>{LONG_COMMENT}</form><p hidden>x</p>b</article>",
            "a\nb",
        ),
        (
            f"<div class='cookieNotice'>{LONG_COMMENT}</div><div class='x has-sidebar'><p>a</div>",
            "a",
        ),
        ("<p>a <span class=ad>buy <b>now</b></span>b<i hidden>left open<p>c", "a b\nc"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<article class='post comments-open'><p>a</article>", "a"),
        ("<main class='left-of-sidebar'><p>a</main>", "a"),
        (
            f"<article>a</article><article class='post comment'>{LONG_COMMENT}</article>",
            "a",
        ),
        (
            "<form><nav>menu</nav><div class='content'><p>in a form</div></form>",
            "in a form",
        ),
        (
            f"<div><h1>T</h1><div>{LONG_COMMENT}</div><div><a href=x>more</a></div></div>",
            f"T\n{LONG_COMMENT[:-1]}",
        ),
        (
            "<div class=part>one</div><div class=promo>x</div><div class=part>two</div>",
            "one\ntwo",
        ),
        (
            f"<div><div>{LONG_COMMENT[:174]}</div><div>{LONG_COMMENT}</div></div>",
            f"{LONG_COMMENT[:174]}\n{LONG_COMMENT[:-1]}",
        ),
        ("<ul><li><a href=/>Home</a></ul><h1>Flat</h1><p>Some text", "Flat\nSome text"),
        (
            "<table><tr><td><a href=/>Home</a><td><p>One<p>Two, longer<td>Aside",
            "One\nTwo, longer",
        ),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_text(html) == text


def test_pathological_markup_parses_in_linear_time():
    assert extract_text("<div>" * 30_000 + "deep") == "deep"
    for fragment in ("<a ", "<!--", '<a b="', "<script ", "</b>", "<b>", "<div></div>"):
        assert extract_text("text" + fragment * 30_000) == "text"


@pytest.mark.parametrize("depth", [63, 64, 200])
def test_removes_boilerplate_at_any_depth(depth):
    boilerplate = (
        "<nav>menu</nav><aside>more</aside><form>search</form><div class=ad>buy</div>"
        f"<p hidden>x</p><div id=comments>{LONG_COMMENT}</div><footer>end</footer>"
    )
    assert (
        extract_text("<div>" * depth + f"<article><p>a</p>{boilerplate}<p>b</article>")
        == "a\nb"
    )


def test_merges_text_from_unclosed_divs():
    parts = [f"Part {i}" + " and so on" * (i % 7) for i in range(200)]
    html = "".join(f"<div class=part><p>{part}<aside>more</aside>" for part in parts)
    assert extract_text(html) == "\n".join(parts)


def test_deep_paths_are_short_and_distinct():
    nested_divs = "<div>" * 1000 + "</div>" * 1000
    paths = [
        c.path
        for c in parse_page(
            f"<main>{nested_divs}</main><article>{nested_divs}</article>"
        ).containers
    ]
    assert len(set(paths)) == 2003
    assert max(map(len, paths)) < 300


def generate_site_pages(rng, num_pages):
    """Yield pages with opaque class names. The first page has more comment text than article text."""
    for page_id in range(num_pages):
        paragraphs = [
            generate_prose(rng, 60 if page_id else 8).replace("\n", " ")
            for _ in range(3)
        ]
        comments = generate_prose(rng, 10 if page_id else 400)
        html = (
            f"<div class='k1'><a href='/'>Home</a></div><div class='m n{page_id}'><p>{paragraphs[0]}"
            f"<div class='q'>Same words on every page.</div><p>{paragraphs[1]}<p>{paragraphs[2]}</div>"
            f"<div class='z'><p>{comments}</div>"
        )
        yield page_id, f"https://Site.example/{page_id}", html, "\n".join(paragraphs)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_host_consensus_corrects_outlier_page(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("weirline.llm.rows.BROADCAST_BYTES", broadcast_bytes)
    rows = list(generate_site_pages(random.Random(1), 8))
    assert extract_text(rows[0][2]) != rows[0][3]
    other_host_html = (
        f"<div class='m n1'>aside</div><div class='z'>{LONG_COMMENT}</div>"
    )
    rows += [
        (n, "http://other.example", other_host_html, LONG_COMMENT[:-1])
        for n in range(10, 16)
    ]
    rare_template = (
        f"<div class='m n1'>A short notice</div><article>{LONG_COMMENT}</article>"
    )
    rows += [(20, "https://site.example/odd", rare_template, LONG_COMMENT[:-1])]
    extracted_df = extract_main_text(create_pages_df(spark, [row[:3] for row in rows]))
    assert collect_multiset(extracted_df.select("page_id", "text")) == Counter(
        (row[0], row[3]) for row in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
@pytest.mark.parametrize("sizes", [[6] * 40, [600, 6]], ids=["many", "uneven"])
def test_host_consensus_is_computed_per_template(
    spark, monkeypatch, sizes, broadcast_bytes
):
    monkeypatch.setattr("weirline.llm.rows.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    rows = [
        (page_id, url, f"<div class='{'t' * template_id}'>{html}</div>", text)
        for template_id, num_pages in enumerate(sizes, 1)
        for page_id, url, html, text in generate_site_pages(rng, num_pages)
    ]
    rows += [rows[0], (None, *rows[1][1:])]
    extracted_df = extract_main_text(create_pages_df(spark, [row[:3] for row in rows]))
    assert collect_multiset(extracted_df.select("page_id", "text")) == Counter(
        (row[0], row[3]) for row in rows
    )


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None, "<p>😀 é", "😀 é"),
        (1, None, "<p>😀 é", "😀 é"),
        (2, "http://a", None, ""),
        (None, "no host", "", ""),
        (
            3,
            "http://a",
            "<article>" + "<p>word " * 50_000,
            "\n".join(["word"] * 50_000),
        ),
    ]
    extracted_df = extract_main_text(
        create_pages_df(spark, [row[:3] for row in rows])
    ).drop("path")
    assert collect_multiset(extracted_df) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert extract_main_text(create_pages_df(spark, [])).count() == 0


def test_removes_boilerplate_from_sample_pages(spark, sample_dir):
    texts = [row.text for row in jobs.page_texts(spark, sample_dir).collect()]
    assert all(text and "©" not in text and "track(" not in text for text in texts)
