"""Tests for main-text extraction on synthetic pages with known article text."""

import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockflow.llm.html_text import (
    composite_density,
    extract_article,
    extract_main_text,
    compute_densities,
    parse_nodes,
)
from tests.llm.texts import prose, with_conflicting_columns
from tests.support import make_df, collect_sorted

LAYOUTS = {
    "semantic": "<header><h1><a href=/>{short}</a></h1>{menu}</header><div role=dialog>{note}</div><main><article>"
    "<header><h1>{title}</h1></header>{first}<div class='ad-slot'>{note}</div>{rest}<footer>{note}</footer></article>"
    "<section id=comments>{comments}</section></main><aside>{note}{menu}</aside><footer>{note}</footer>",
    "named": "<div class='page has-sidebar'><div id=topNav>{menu}</div><div class=cookie-bar>{note}</div>"
    "<div class=post><h1>{title}</h1><div class=body>{first}{rest}</div><div class=share>{menu}</div></div>"
    "<div class=comment-list>{comments}</div><div class=sidebar>{note}</div></div>",
    "nameless": "<div class=k1>{menu}</div><div class=k2>{note} <a href=#>ok</a></div><div class=k3><div class=k4>"
    "<h1>{title}</h1>{first}{menu}{rest}</div><div class=k5>{comments}</div></div><div class=k6>{note}{menu}</div>",
    "split": "<div>{menu}</div><div><h1>{title}</h1><div class=part>{first}</div><div><a href=#>{note}</a></div>"
    "<div class=part>{rest}</div></div><div>{menu}</div>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{menu}"
    "<tr><td>{short} {menu}</table></form>",
    "lead": "<header><h1>{short}</h1></header>{menu}<div><div class=post-header><h1>{title}</h1></div>{first}"
    "<div><a href=#>{note}</a></div><div class=text><a name=top>{rest}</div></div><div class=site-footer>{note}</div>",
    "nested": "{menu}<article class=comments-open><h1>{title}</h1><section>{first}</section><section>{rest}</section>"
    "<aside><h1>{short}</h1>{note}</aside><article>{comments}</article></article>",
    "untitled": "<div>{menu}</div><div><div><h2>{title}</h2>{first}{rest}</div><div>{short}{menu}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(layout):
    def is_exact_match(rng: random.Random) -> bool:
        title = prose(rng, 6)
        blocks = [
            prose(rng, rng.choice([3, 30, 60, 120])) for _ in range(rng.randint(3, 9))
        ]
        html_blocks = [
            "<p><em>{}</em> <a href=#>{}</a>\n {}</p>".format(*block.split(" ", 2))
            for block in blocks
        ]
        comment_template = "<div><a href=#>{}</a><p>{}</p><a href=#>reply</a></div>"
        page = LAYOUTS[layout].format(
            title=title,
            first="".join(html_blocks[:2]),
            rest="".join(html_blocks[2:]),
            short=prose(rng, 3),
            note=prose(rng, 20),
            menu="<ul>"
            + "".join(f"<li><a href=#>{prose(rng, 2)}</a>" for _ in range(7))
            + "</ul>",
            comments="".join(
                comment_template.format(prose(rng, 1), prose(rng, 40))
                for _ in range(rng.randint(0, 6))
            ),
        )
        return extract_article(page) == "\n".join([title, *blocks])

    assert sum(is_exact_match(random.Random(seed)) for seed in range(100)) >= 97


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><p>a&amp;b &#233;&#x41;&nbsp;<!-- c -->d",
            "a&b éA d",
        ),
        (
            "<article><h1>T</h1><p><b>bold<br><p>un<i>bro</i>ken\n\t text<ul><li>one<li>two</ul>tail",
            "T\nbold\nunbroken text\none\ntwo\ntail",
        ),
        (
            "<div class=ad>A much longer advert than the article.</div><article><p>Hi.</article>",
            "Hi.",
        ),
        (
            "<div><p>seen</p><p hidden>no</p><p style='display: none'>no</p></div>",
            "seen",
        ),
        ("<nav><a href=/>only</a> a menu</nav>", ""),
        ("no markup", "no markup"),
        ("</div><![oops <p>cut <a href='", "cut"),
    ],
)
def test_handles_block_elements_entities_and_malformed_html(html, text):
    assert extract_article(html) == text


def test_links_reduce_density_and_article_has_max_density_sum():
    assert (
        composite_density(100, 4, 0, 0, 0.2) > composite_density(100, 4, 50, 2, 0.2) > 0
    )
    assert composite_density(100, 4, 100, 4, 0.2) == 0
    links = "<a href>some link text</a>" * 30
    paragraphs = "<p>some plain text</p>" * 3
    nodes = parse_nodes(f"<div>{links}</div><section>{paragraphs}</section>")
    compute_densities(nodes)
    assert nodes[0].peak.tag == "section"


FRAGMENTS = "<p> </p> <div> </div> <a/href> <header> <li> <td> <h1> <article> <nav> <![ <!-- & &#9999999; x <".split()


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    assert "\n\n" not in extract_article("".join(fragments))


@pytest.mark.parametrize(
    "piece", ["<div>word ", "<b>word </i>", "<p><b>word<br>", "<div><h1>word</h1>"]
)
def test_deeply_nested_and_long_pages_take_linear_time(piece):
    start_time = time.process_time()
    assert extract_article(f"<article>{piece * 30_000}").split() == ["word"] * 30_000
    assert time.process_time() - start_time < 10


def test_preserves_rows_and_columns(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, "<p>x", "old"),
        (None, "<p>x", "old"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, "page_id long, html string, text string", rows)
    )
    assert collect_sorted(extract_main_text(pages), "page_id", "text") == [
        (None, "x"),
        (None, "x"),
        (1, ""),
        (2, ""),
    ]
    assert extract_main_text(pages).columns == pages.columns
    assert extract_main_text(pages.limit(0)).count() == 0
