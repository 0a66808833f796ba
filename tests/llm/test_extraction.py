"""Tests for article extraction from HTML pages with known content."""

from __future__ import annotations

import html
import re
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmill.llm import alignment, queries
from spendmill.llm.dom import parse
from spendmill.llm.extraction import extract_main_text
from spendmill.llm.wrappers import Slot, extract_articles, simple_tree_matching
from tests.compare import rows_of
from tests.llm.corpus import (
    PAGES_SCHEMA,
    make_df,
    generate_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)


def extract_article_texts(*pages: str) -> list[str]:
    return extract_articles([parse(page) for page in pages])


def make_article_lines(number: int) -> list[str]:
    return [
        f"Title {number}",
        *(generate_text(10 * number + n, 20) for n in range(1 + number % 4)),
    ]


def unmarked_page(number: int) -> str:
    """Build a page with no semantic markup to identify its boilerplate."""
    title, *paragraphs = make_article_lines(number)
    promo = (
        f"<div class=k><span>{generate_text(-number, 3)}</span></div>"
        if number % 3
        else ""
    )
    links = "".join(
        f"<li><a href=/{n}>{generate_text(number + n, 9)}</a>" for n in range(3)
    )
    return (
        f"<div class=t>The Daily Example</div>{promo}<div class=m><h1>{title}</h1>"
        f"<div>Print this page</div><p>{'<p>'.join(paragraphs)}<p>Thanks for reading.</p>"
        f"<ul>{links}</ul></div><div><p>{generate_text(-99, 300)}</p></div>"
    )


def test_constant_nodes_are_template_and_varying_slots_are_content():
    expected = ["\n".join(make_article_lines(n)) for n in range(12)]
    assert extract_article_texts(*map(unmarked_page, range(12))) == expected
    assert "Print this page" in extract_article_texts(unmarked_page(0))[0]


@pytest.mark.parametrize("place", [0, 3, 6, 11])
@pytest.mark.parametrize("sections", [100, 400])
def test_long_page_shares_template_with_short_pages(place, sections):
    pages = [unmarked_page(n) for n in range(12)]
    expected = [make_article_lines(n) for n in range(12)]
    parts = [(f"Part {n}", generate_text(1000 + n, 20)) for n in range(sections)]
    body = "".join(f"<h2>{heading}</h2><p>{text}</p>" for heading, text in parts)
    pages[place] = pages[place].replace(
        "Print this page</div>", f"Print this page</div>{body}"
    )
    expected[place][1:1] = [line for part in parts for line in part]
    assert extract_article_texts(*pages) == ["\n".join(article) for article in expected]


def test_duplicates_near_duplicates_and_coincidental_matches_are_not_template():
    body = "".join(f"<p>{line}</p>" for line in make_article_lines(3))
    assert (
        extract_article_texts(*[f"<article>{body}</article>"] * 20)
        == ["\n".join(make_article_lines(3))] * 20
    )
    near_duplicates = extract_article_texts(
        *(f"<article>{body}<p>{n}</p></article>" for n in range(20))
    )
    assert near_duplicates == [
        "\n".join([*make_article_lines(3), str(n)]) for n in range(20)
    ]
    parts = f"<section>{body}</section><ul><li>item</ul><h2>Last</h2>"
    revisions = extract_article_texts(
        *(f"<article>{parts}<p>{n}</p></article>" for n in range(2))
    )
    assert revisions == [
        "\n".join([*make_article_lines(3), "item", "Last", str(n)]) for n in range(2)
    ]
    overlapping_texts = extract_article_texts(
        *(f"<article><h1>Hi</h1><p>Hi<p>{generate_text(n)}</article>" for n in range(2))
    )
    assert overlapping_texts == [f"Hi\nHi\n{generate_text(n)}" for n in range(2)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;lt; &eacute;&#x1F600;\n\t b<b>c</b><br>d</p>1 < 2",
            "a&lt; é😀 bc d\n1 < 2",
        ),
        (
            '<title>x</title><script>"</p>"</script><!-- <p>x --><P title="a>b">y<style>z',
            "y",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>A</h1>By B</header>C",
            "A\nC",
        ),
        (
            "<main><p>a<div id=comments><article>b</article></div><aside>c</aside></main>d",
            "a",
        ),
        ("<nav><button>menu</nav><p>a", "a"),
        (
            "<div class=col-8><p>long story</div><div class=col-4><p>aside</div>",
            "long story",
        ),
        ("<div><h1>A</h1><p>long story</div><div><p>remark</div>", "A\nlong story"),
        (
            "<section><h1>A</h1><p>long story</section><section><p>end",
            "A\nlong story\nend",
        ),
        ("<form>x<main><p>a</p></main></form>", "a"),
        (
            "<div class='has-sidebar'><p>a<p hidden>b<div class='top-ad'>c</div><p>d",
            "a\nd",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            "a\nb\nc\nd\ne",
        ),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("<div>" * 5000 + "deep &#" + "0" * 5000 + "65;", "deep A"),
    ],
    ids=range(13),
)
def test_single_page_extraction_uses_markup(page, text):
    assert extract_article_texts(page) == [text]


@pytest.mark.parametrize("depth", [120, 5000])
def test_handles_boilerplate_and_end_tags_at_any_depth(depth):
    open_tags = "<div>" * depth
    close_tags = "</div>" * depth
    boilerplate = "<nav>menu</nav><aside>note</aside><div id=comments>remark</div>"
    assert extract_article_texts(
        f"{open_tags}{boilerplate}<p>a</p><footer>end</footer>"
    ) == ["a"]
    assert extract_article_texts(f"{open_tags}outside<article>a</article>outside") == [
        "a"
    ]
    assert extract_article_texts(
        f"<div><article><p>a</p>{open_tags}b{close_tags}<p>c</p></article></div>"
    ) == ["a\nb\nc"]


@pytest.mark.parametrize("depth", [120, 2000])
def test_detects_template_at_any_depth(depth):
    pages = ["<div>" * depth + unmarked_page(n) for n in range(12)]
    assert extract_article_texts(*pages) == [
        "\n".join(make_article_lines(n)) for n in range(12)
    ]


def trees():
    def node_strategy(children):
        return st.builds(Slot, st.just("div"), st.sampled_from("ab"), children)

    return st.recursive(
        node_strategy(st.builds(list)),
        lambda subtrees: node_strategy(st.lists(subtrees, max_size=4)),
    )


@settings(deadline=None, database=None)
@given(trees(), trees())
def test_tree_matching_equals_its_recursive_definition(left, right):
    def match_trees(a: Slot, b: Slot) -> int:
        return 1 + match_forests(a.children, b.children) if a.label == b.label else 0

    def match_forests(a: list[Slot], b: list[Slot]) -> int:
        if not a or not b:
            return 0
        paired_score = match_trees(a[0], b[0]) + match_forests(a[1:], b[1:])
        return max(paired_score, match_forests(a[1:], b), match_forests(a, b[1:]))

    assert simple_tree_matching(left, right, {})[0] == match_trees(left, right)


@pytest.mark.parametrize("held_cells", [50, 1 << 22])
@pytest.mark.parametrize("widths", [(4, 300), (300, 4), (150, 200)])
def test_wide_tree_matching_agrees_with_full_dp_table(monkeypatch, held_cells, widths):
    def make_tree(labels: str, width: int) -> Slot:
        children = [make_tree("ab", rng.randrange(width)) for _ in range(width)]
        return Slot("div", rng.choice(labels), children)

    def reference_score(a: Slot, b: Slot) -> int:
        if a.label != b.label:
            return 0
        row = [0] * (len(b.children) + 1)
        for a_child in a.children:
            prev_row, row = row, [0]
            for j, b_child in enumerate(b.children):
                row.append(
                    max(
                        prev_row[j] + reference_score(a_child, b_child),
                        prev_row[j + 1],
                        row[j],
                    )
                )
        return 1 + row[-1]

    monkeypatch.setattr(alignment, "_HELD_CELLS", held_cells)
    rng = Random(0)
    left, right = (
        Slot(
            "div",
            "a",
            [
                make_tree(label_sets[2 * n // width], rng.randrange(4))
                for n in range(width)
            ],
        )
        for width, label_sets in zip(widths, [("ab", "cd"), ("ef", "ab")])
    )
    score, pairs = simple_tree_matching(left, right, {})
    assert score == reference_score(left, right)
    assert score == 1 + sum(
        reference_score(left.children[i], right.children[j]) for i, j in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_detects_template_in_each_cohort_of_skewed_host(spark):
    hosts = ["calm", "hot", "HOT", "hot", "hot", "hot"]
    rows = [
        (n, f"http://{hosts[n % 6]}.example/{n}", unmarked_page(n)) for n in range(240)
    ]
    extracted_df = extract_main_text(make_df(spark, PAGES_SCHEMA, rows), cohort_size=25)
    assert rows_of(extracted_df, "page_id", "text") == [
        (n, "\n".join(make_article_lines(n))) for n in range(240)
    ]


def test_handles_edge_case_pages(spark):
    blocks = [f"{n} {generate_text(n, 8)}" for n in range(9_000)]
    long_page = "".join(
        f"<h2>{text}</h2>" if n % 3 else f"<p>{text}" for n, text in enumerate(blocks)
    )
    rows = [(None, None, None), (1, "", ""), (2, None, "é😀"), (2, None, "é😀")]
    rows += [
        (3, "http://a.example/", long_page),
        (4, "http://a.example/", long_page.replace(" ", "_")),
    ]
    extracted_df = extract_main_text(
        with_extra_columns(make_df(spark, PAGES_SCHEMA, rows), "text", "site", "slice")
    )
    expected_texts = [
        "",
        "",
        "é😀",
        "é😀",
        "\n".join(blocks),
        "\n".join(blocks).replace(" ", "_"),
    ]
    assert rows_of(extracted_df) == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_sample_page_texts_match_article_elements(spark):
    def get_expected_text(page: str) -> str:
        article_html = "".join(re.findall("(?s)<article>(.*)</article>", page))
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (row["page_id"], get_expected_text(row["html"] or ""))
        for row in read_sample_rows("pages")
    ]
    assert (
        rows_of(queries.page_texts(spark, sample_dir()), "page_id", "text") == expected
    )
