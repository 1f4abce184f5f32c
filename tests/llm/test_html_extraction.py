"""Tests for HTML block parsing, LSTM numerics, and content extraction on unseen pages."""

import html
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    create_input_df,
    preserves_conflicting_columns,
    generate_text,
    with_clashing_columns,
)
from tillgate.llm import html_extraction, jobs
from tillgate.llm.html_blocks import parse
from tillgate.llm.lstm import BiLstm, train

SIMPLE_LAYOUT = (
    "<nav><a>{menu}</a></nav><div class=ad>{noise}</div>"
    "<article><h1>{title}</h1>{body}</article><footer>{noise}</footer>"
)
MENU = (
    "<ul><li><a href=/>{menu}</a><li><a href=/>{menu}</a><li><a href=/>{menu}</a></ul>"
)
SEMANTIC_LAYOUTS = [
    f"<header><h1>{{menu}}</h1>{MENU}</header><div id=cookie-bar><p>{{noise}}</p></div><main>"
    "<h1>{title}</h1>{body}<form><p>{noise}<button>{menu}</button></form></main>"
    "<aside><p>{noise}</aside>",
    "<body class=has-sidebar><form><div class=topMenu>{menu}</div><div class=post-body>"
    "<h1>{title}</h1><div class=advert>{noise}</div>{body}</div><section class=comments>"
    "<article><p>{noise} {noise}</article><article><p>{noise}</article></section></form>",
    "<article><header><h1>{title}</h1></header><p hidden>{noise}</p><section>{body}</section>"
    "<div class='share tools'>{noise}</div><footer>{noise}</footer></article>",
]
MISLEADING_ARTICLES = [
    "<article class='post comments-open'><h1>{title}</h1>{body}</article>",
    "<article><h1>{title}</h1><div class=elementor-widget-container>{body}</div></article>",
    "<article><h1>{title}</h1><section id=binary-search>{body}</section></article>",
    "<article><h2 id=related-work>{title}</h2>{body}</article>",
    "<article><h1>{title}</h1>{body}</article>"
    "<section><article><p>{noise} {noise}</article><article><p>{noise}</article></section>",
    "<main><h1>{title}</h1><div class=page-builder-widget><div class=promo>{noise}</div>{body}"
    "</div></main>",
    "<article><h1>{title}</h1>{body}<section id=comments><p>{noise}<p>{noise}</section></article>",
    "<article><h1>{title}</h1>{body}</article><section id=comments><h2>{menu}</h2><p>{noise}",
    "<div><p>{noise}</div><article><h1>{title}</h1>{body}</article><div><p>{noise}<p>{noise}</div>",
]
NON_SEMANTIC_LAYOUTS = [
    f"<div class=x1>{MENU}</div><div class=x2><h1>{{title}}</h1>{{body}}</div><div>{{noise}}</div>",
    f"<table><tr><td>{MENU}</td><td><h1>{{title}}</h1>{{body}}</td></tr></table>"
    "<div>{noise}</div>",
    f"<div>{{noise}}</div><div>{MENU}</div><div><div><h1>{{title}}</h1>{{body}}</div><div>"
    "<h3>{menu}</h3><div><b>{menu}</b><p>{noise}</div><div><b>{menu}</b><p>{noise}</div>"
    "</div></div>",
]


def page(layout, seed, n_paragraphs=None):
    """Return a generated HTML page and its expected article text."""
    count = n_paragraphs or 2 + seed % 6
    title = generate_text(5, -seed - 1)
    paragraphs = [
        generate_text(10 + (seed + 17 * i) % 60, f"{seed} {i}") + "."
        for i in range(count)
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    markup = layout.format(
        menu=generate_text(1, seed),
        noise=generate_text(12, seed),
        title=title,
        body=body,
    )
    return f"<html><body>{markup}</body></html>", " ".join([title, *paragraphs])


@pytest.fixture(scope="module")
def labeller():
    return html_extraction.train([page(SIMPLE_LAYOUT, seed)[0] for seed in range(60)])


def compute_exact_match_rate(labeller, layout):
    html_pages, articles = zip(
        *(page(layout, seed) for seed in range(100, 140)), strict=True
    )
    extracted = html_extraction.extract_main_blocks(
        [parse(markup) for markup in html_pages], labeller
    )
    return np.mean(
        [
            " ".join(blocks) == text
            for blocks, text in zip(extracted, articles, strict=True)
        ]
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a<b>b</b>c<br>d<p>e", ["abc d", "e"]),
        ("<p> a &amp;amp;\n\t&#233;&#x1F600; &lt;p&gt; </p>", ["a &amp; é😀 <p>"]),
        ('<script>x = "</p><p>no"</script><style>p{}</STYLE>yes', ["yes"]),
        (
            "<title>no</title><!-- <p>no --><p title='a > b'>1 < 2</p><!-- open",
            ["1 < 2"],
        ),
        ("</div></p><ul><li>a<li>b</ul>c<span class=ad>d</span>e", ["a", "b", "cde"]),
        (
            "<p><span class=legal-term>a</span> new <i hidden><b>no</b></i>use",
            ["a new use"],
        ),
        (
            "<p>a <svg><svg/><svg><text>no</text></svg>no</svg> b<p>c<svg>open",
            ["a b", "c"],
        ),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};", ["\ufffd A \ufffd"]),
        ("<p>a<script>never closed", ["a"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("", []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_html_into_blocks(markup, blocks):
    assert [block.text for block in parse(markup).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weight.shape for weight in BiLstm.initial(3, 2, rng).weights]
    network = BiLstm(*(rng.normal(size=shape) for shape in shapes))
    lengths = np.array([2, 0, 4, 1])
    inputs = rng.normal(size=(7, 3))
    labels = rng.integers(0, 2, 7)

    def compute_loss():
        logits = network.logits(inputs, lengths)
        return (np.logaddexp(0, logits) - labels * logits).sum()

    gradients = network.gradients(inputs, lengths, labels)
    for weight, gradient in zip(network.weights, gradients, strict=True):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_batched_logits_match_sequential_reference():
    rng = np.random.default_rng(0)
    shapes = [weight.shape for weight in BiLstm.initial(3, 2, rng).weights]
    network = BiLstm(*(rng.normal(size=shape) for shape in shapes))
    sequences = [rng.normal(size=(length, 3)) for length in (2, 5, 1, 5)]

    def run_lstm(sequence, w_input, w_recurrent, bias, w_output):
        hidden = cell = np.zeros(2)
        for x in sequence:
            input_gate, forget_gate, output_gate, candidate = np.split(
                x @ w_input + hidden @ w_recurrent + bias[0], 4
            )
            cell = cell / (1 + np.exp(-forget_gate)) + np.tanh(candidate) / (
                1 + np.exp(-input_gate)
            )
            hidden = np.tanh(cell) / (1 + np.exp(-output_gate))
            yield hidden @ w_output[:, 0]

    forward_weights, backward_weights = zip(*network.weights, strict=True)
    expected = [
        np.add(
            [*run_lstm(sequence, *forward_weights)],
            [*run_lstm(sequence[::-1], *backward_weights)][::-1],
        )
        for sequence in sequences
    ]
    actual = network.logits(
        np.vstack(sequences), np.array([len(sequence) for sequence in sequences])
    )
    assert actual == pytest.approx(np.concatenate(expected))


def test_learns_labels_that_depend_on_both_ends_of_sequence():
    rng = np.random.default_rng(0)

    def make_example():
        inputs = np.zeros((rng.integers(4, 9), 1), np.float32)
        inputs[[0, -1], 0] = rng.choice([-1, 1], 2)
        return inputs, np.full(len(inputs), inputs[0, 0] > 0 and inputs[-1, 0] > 0)

    network = BiLstm.initial(1, 8, rng)
    train([make_example() for _ in range(128)], network, rng, updates=200)

    for inputs, labels in (make_example() for _ in range(30)):
        assert ((network.logits(inputs, np.array([len(inputs)])) > 0) == labels).all()


@pytest.mark.parametrize("layout", [SIMPLE_LAYOUT, *SEMANTIC_LAYOUTS], ids=range(4))
def test_extracts_exact_articles_from_unseen_semantic_layouts(labeller, layout):
    assert compute_exact_match_rate(labeller, layout) == 1


@pytest.mark.parametrize("layout", NON_SEMANTIC_LAYOUTS, ids=range(3))
def test_extracts_articles_from_unseen_non_semantic_layouts(labeller, layout):
    assert compute_exact_match_rate(labeller, layout) >= 0.9


@pytest.mark.parametrize("article", MISLEADING_ARTICLES, ids=range(9))
def test_extraction_is_robust_to_misleading_attributes_and_tags(labeller, article):
    layout = f"<nav>{MENU}</nav>{article}<footer>{{noise}}</footer>"

    assert compute_exact_match_rate(labeller, layout) == 1


def test_trains_labeller_on_very_long_pages(spark):
    script = f"<script>{'x();' * 60_000}</script>"
    html_pages, articles = zip(
        *(page(SIMPLE_LAYOUT, seed, 300 * (seed == 0)) for seed in range(20))
    )
    pages_df = create_input_df(
        spark,
        "pages",
        [(n, "u", script + markup) for n, markup in enumerate(html_pages)],
    )

    actual = (
        html_extraction.extract(pages_df, html_extraction.fit(pages_df))
        .select("text")
        .collect()
    )

    assert [row.text for row in actual] == list(articles)


def test_handles_edge_case_pages(spark, labeller):
    (short_html, short_text), (long_html, long_text) = page(SIMPLE_LAYOUT, 1), page(
        SIMPLE_LAYOUT, 2, n_paragraphs=3000
    )
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<<<>&"), (None, "u", long_html)]
    pages_df = create_input_df(
        spark, "pages", [*rows, (4, "u", short_html), (4, "u", short_html)]
    )
    pages_df = with_clashing_columns(pages_df).selectExpr("*", "1 AS text")

    actual = html_extraction.extract(pages_df, labeller).collect()

    assert [(row.text, row.n_chars) for row in actual[:2]] == [("", 0), ("", 0)]
    assert [row.text for row in actual[3:]] == [long_text, short_text, short_text]
    assert preserves_conflicting_columns(actual)


def test_labeller_trained_on_empty_input_keeps_all_blocks(spark):
    pages_df = create_input_df(spark, "pages", [])
    untrained_labeller = html_extraction.fit(pages_df)

    assert html_extraction.extract(pages_df, untrained_labeller).collect() == []
    assert html_extraction.extract_main_blocks(
        [parse("<nav>a</nav>b")], untrained_labeller
    ) == [["a", "b"]]


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    actual = collect_by_id(
        jobs.extract_main_text(spark, sample_dir, max_training_pages=50), "page_id"
    )

    for row in jobs.read(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (actual[row.page_id].text, actual[row.page_id].n_chars) == (
            text,
            len(text),
        )
