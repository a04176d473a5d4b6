"""Tests for training the block labeller and extracting articles from held-out pages."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pytest

from feltlake.llm.html_blocks import parse_page
from feltlake.llm.html_extraction import extract_main_text, fit_block_labeller
from feltlake.llm.lstm import BiLstm
from feltlake.llm.queries import page_texts
from tests.llm.corpus import generate_text, table, with_conflicting_columns

# The opening tags of a menu, a notice, the article, an advert, a comment, a sidebar and a footer.
SEMANTIC_LAYOUT = (
    "nav,div class=cookie,article,div class=ad,section id=comments,aside,footer"
)
CLASS_BASED_LAYOUT = ",".join(
    f"div class={name}"
    for name in "menu notice post-body adBox reply sidebar site-footer".split()
)
PLAIN_DIV_LAYOUT = ",".join(["div"] * 7)


def generate_page(seed: int, style: str) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected article text."""
    rng = random.Random(seed)
    menu, notice, article, advert, comment, sidebar, footer = (
        f"<{tag}>{{}}</{tag.split()[0]}>".format for tag in style.split(",")
    )

    def make_sentence(min_words: int, max_words: int) -> str:
        return (
            generate_text(rng.getrandbits(32), rng.randint(min_words, max_words)) + "."
        )

    def make_links() -> str:
        return (
            "<ul>"
            + "".join(f"<li><a href=/x>{make_sentence(1, 3)}</a>" for _ in range(4))
            + "</ul>"
        )

    blocks = [
        ("h1", make_sentence(3, 8)),
        *(("p", make_sentence(40, 90)) for _ in range(3)),
    ]
    blocks += [
        (rng.choice(["p", "h2", "li", "blockquote"]), make_sentence(2, 60))
        for _ in range(seed % 9)
    ]
    body = [f"<{tag}>{text}</{tag}>" for tag, text in blocks]
    comments_html = ""
    if style != PLAIN_DIV_LAYOUT:
        body.insert(rng.randint(1, len(body)), advert(make_sentence(5, 20)))
        comments_html = comment(f"<p>{make_sentence(10, 150)}</p>" * rng.randint(0, 4))
    boilerplate = sidebar(f"<p>{make_sentence(5, 20)}</p>{make_links()}") + footer(
        make_sentence(4, 12)
    )
    page = f"<body>{menu(make_links())}{notice(make_sentence(5, 15))}{article(''.join(body))}{comments_html}{boilerplate}"
    return page, " ".join(text for _, text in blocks)


def unfamiliar_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page with an unseen layout and its expected article text.

    The article has sections, a link and a table, and is surrounded by boilerplate in plain divs.
    """
    texts = [
        generate_text(100 * seed + size, size)
        for size in (5, 20, 9, 3, 60, 2, 4, 12, 90)
    ]
    page = """<div>{7}</div><main><article><header><h1>{0}</h1></header>
        <section><p>{1} <a href=/x>{2}</a></p></section><section><h2>{3}</h2><div>{4}</div>
        <table><tr><td>{5}<td>{6}</table></section></article></main><div><p>{8}</div>"""
    return page.format(*texts), " ".join(texts[:7])


def pages(spark, htmls: list[str | None]):
    rows = [(n // 2 or None, None, page) for n, page in enumerate(htmls)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


@pytest.fixture(scope="module")
def labeller(spark):
    htmls = [
        generate_page(n, (SEMANTIC_LAYOUT, CLASS_BASED_LAYOUT)[n % 2])[0]
        for n in range(200)
    ]
    return fit_block_labeller(pages(spark, [*htmls, None, "", "<br>"]))


def test_extracts_exact_article_text_from_sample_pages(spark, large_dir):
    def extract_article_text(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in table(large_dir, "pages")
    }
    rows = page_texts(spark, large_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize(
    "style",
    [SEMANTIC_LAYOUT, CLASS_BASED_LAYOUT, PLAIN_DIV_LAYOUT],
    ids=["tags", "classes", "none"],
)
def test_extracts_held_out_articles_with_or_without_semantic_markup(
    spark, labeller, style
):
    htmls, articles = zip(*(generate_page(1000 + n, style) for n in range(60)))
    actual = extract_main_text(pages(spark, htmls), labeller).collect()
    assert sum(row.text == article for row, article in zip(actual, articles)) >= 58


def test_generalizes_to_unseen_layout(spark, labeller):
    htmls, articles = zip(*map(unfamiliar_page, range(20)))
    actual = extract_main_text(pages(spark, htmls), labeller).collect()
    assert tuple(row.text for row in actual) == articles


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [generate_text(n, 30) for n in range(5000)]
    long_page = "<article><h1>Title</h1><p>" + "<p>".join(paragraphs)
    nested_page = "<div>" * 20_000 + "<article><h1>Title</h1><p>" + paragraphs[0]
    htmls = [
        None,
        "",
        "<script>x",
        "<nav><a href=/>Home</a></nav>",
        long_page,
        long_page,
        nested_page,
    ]
    actual = [
        row.text for row in extract_main_text(pages(spark, htmls), labeller).collect()
    ]
    assert actual == [""] * 4 + [" ".join(["Title", *paragraphs])] * 2 + [
        f"Title {paragraphs[0]}"
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = pages(spark, [])
    assert extract_main_text(empty_df, fit_block_labeller(empty_df)).collect() == []


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>un<b>bro</b>ken &amp;lt;\n &#233;<br>next<p>more",
            ["unbroken &lt; é next", "more"],
        ),
        ('<p>a<script>"</p>"</script>b<!-- c --><i hidden><i>d</i>e</i></p>', ["ab"]),
        (
            "</div>x<![odd[ y ]]><table><tr><td>a<td>b</table>1 < 2",
            ["x", "a", "b", "1 < 2"],
        ),
        (
            '<title>t</title><div style="display: none"><p>no</div><div class>yes',
            ["yes"],
        ),
    ],
)
def test_parses_blocks_from_malformed_html(page, texts):
    assert [block.text for block in parse_page(page).blocks] == texts


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = BiLstm(
        *(10 * weights.astype(float) for weights in BiLstm.random(3, 2, rng))
    )
    examples = [
        (rng.normal(size=(n, 3)), rng.choice([0, 1, np.nan], n)) for n in (2, 6, 1, 4)
    ]
    labels = np.concatenate([labels for _, labels in examples])

    def compute_loss() -> float:
        probabilities = np.concatenate(
            network.predict([network.embed(x) for x, _ in examples])
        )
        return -np.nansum(np.log(np.abs(1 - labels - probabilities))) / len(labels)

    for weights, gradients in zip(network, network.gradient(examples)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
