"""Test block splitting, the LSTM, and text extraction on hand-written pages unseen in training."""

import numpy as np
import pytest

from stockloom.llm.html_blocks import element_features, split_blocks
from stockloom.llm.lstm import BiLstm, Sequences
from stockloom.llm.main_text import extract_main_text, fit_block_labeller
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import generate_text, with_extra_columns
from tests.llm.site_layouts import SITES, STORY

PAGE_SCHEMA = "page_id long, html string"
ARTICLE = "Tides & times The sea rises twice a day. It falls again, as tables show."
HEADLINE = "<h1>Tides &amp; times</h1>"
FIRST = "<p>The sea <b>ris</b>es\n  twice a day."
SECOND_PARAGRAPH = '<p>It falls again,<br>as <a href="/t">tables</a> show.</p>'

# These pages and their reader comments are synthetic test data.
LAYOUTS = [
    f"""<!DOCTYPE html><head><title>Tides</title><script>let p = "</p>";</script></head>
    <body class="has-sidebar"><header><h1>Coast News</h1><nav><a href=/>Home</a></nav></header>
    <main><article>{HEADLINE}{FIRST}<aside><p>Read this other story too.</aside>{SECOND_PARAGRAPH}</article>
    <section id="comments"><h2>Two comments</h2><article><p>What a fine read that was.</p></article>
    </section></main><footer><p>Coast News, since long ago</footer>""",
    f"""<div id="cookieBanner">This site stores cookies. <button>Fine</button></div>
    <div class="top-menu"><ul><li><a href=/a>Sea</a><li><a href=/b>Land</a></ul></div>
    <div class="grid"><div class="post-content">{HEADLINE}{FIRST}<div class="ad-slot">Buy a boat
    today</div>{SECOND_PARAGRAPH}</div><div class="right sidebar"><h3>Weather</h3><p>Rain again.</div></div>
    <form><label>Your address</label><input name=a></form><div id="footer">Imprint</div>""",
    f"""<div class="x1"><a href=/a>Sea</a> <a href=/b>Land</a></div><div class="x2">We use cookies.
    </div><div class="x3">{HEADLINE}{FIRST}{SECOND_PARAGRAPH}</div><div class="x4"><h3>Replies</h3>
    <div><p>Kim<p>What a fine read that was.</div></div><div class="x5">&copy; Coast News</div>""",
    f"<article>{HEADLINE}{FIRST}{SECOND_PARAGRAPH}",
    f"{HEADLINE}{FIRST}{SECOND_PARAGRAPH}",
]


@pytest.fixture(scope="module")
def labeller(spark):
    pages = [(n, f"<p>{generate_text(n, 3 * n)}") for n in range(60)] + [(None, None)]
    return fit_block_labeller(make_df(spark, PAGE_SCHEMA, pages))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a<p>b<i>c</i> <P>d<br/>e</div></p>f", ["a", "bc", "d", "e", "f"]),
        ("1 < 2 &lt;p&gt; &#233;&nbsp;&amp;amp;", ["1 < 2 <p> é &amp;"]),
        ('<p title="a > b">x<!-- <p>no --> y<style>p{}</style>', ["x y"]),
        ("<svg><title/></svg>seen<script src=a />too", ["seentoo"]),
        ("seen<script>never closed <p>", ["seen"]),
        ("seen<p class='never closed", ["seen"]),
    ],
)
def test_split_blocks_handles_malformed_html(html, blocks):
    assert [
        " ".join(block.words) for block in split_blocks(html, lambda *_: 0)
    ] == blocks


def test_block_paths_respect_implied_end_tags():
    tag_bits = {"ul": 1, "li": 2, "p": 4, "div": 8}
    blocks = split_blocks(
        "<ul><li>a<p>b<li>c</ul><p>d<div>e", lambda tag, _: tag_bits[tag]
    )
    assert [block.path for block in blocks] == [3, 7, 3, 4, 8]
    assert element_features("p", ' id="sideBar-2" hidden') == [
        "p",
        ".side",
        ".bar",
        "[hidden]",
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(3, dense=4, hidden=2)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    batch = Sequences(rng.normal(size=(8, 3)), np.array([2, 0, 5, 1]))
    labels = rng.random(8) < 0.5

    def compute_loss():
        return np.logaddexp(0, network.logits(batch) * np.where(labels, -1, 1)).mean()

    for name, gradient in network.gradients(batch, labels).items():
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_network_learns_labels_requiring_bidirectional_context():
    rng = np.random.default_rng(0)

    def make_span_batch():
        positions = np.arange(12)
        starts, ends = np.sort(rng.integers(12, size=(2, 32, 1)), axis=0)
        features = np.stack([positions == starts, positions == ends], axis=2).reshape(
            -1, 2
        )
        in_span = (starts < positions) & (positions < ends)
        return Sequences(features.astype(np.float32), np.full(32, 12)), in_span.ravel()

    network = BiLstm(2)
    network.train((make_span_batch() for _ in range(150)), 150, 0.03)
    batch, labels = make_span_batch()
    assert ((network.logits(batch) > 0) == labels).mean() > 0.99


@pytest.mark.parametrize("html", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, html):
    assert labeller.main_texts([html]) == [ARTICLE]


@pytest.mark.parametrize(
    "changes",
    [
        {"<body>": "<body><form method=post>", "</body>": "</form>"},
        {"<body>": '<body><div class="layout has-sidebar">', "</body>": "</div>"},
        {"<article>": '<article class="post comments-open">'},
        {"<article>": '<article class="post category-social">'},
        {"<article>": "<svg><title/></svg><article>"},
        {
            "</h1>": "</h1><div hidden>You have read all of this month's free articles.</div>"
        },
    ],
    ids=["form", "wrapper", "comments", "category", "icon", "hidden"],
)
def test_extracts_article_despite_boilerplate_classes_and_tags(labeller, changes):
    menu = '<nav><a href=/>Home</a></nav><div class="ad">Buy a boat</div>'
    template = f"<body>{menu}<article><h1>{{}}</h1><p>{{}}</article><footer>Imprint</footer></body>"
    for old, new in changes.items():
        template = template.replace(old, new)
    articles = [
        [generate_text((n, m), 1 + n * m % 50) for m in range(2 + n % 9)]
        for n in range(100)
    ]
    html_pages = [
        template.format(headline, "<p>".join(paragraphs))
        for headline, *paragraphs in articles
    ]
    assert labeller.main_texts(html_pages) == [
        " ".join(article) for article in articles
    ]


def test_extracts_article_across_site_types(labeller):
    extracted_texts = labeller.main_texts(list(SITES.values()))
    assert all(paragraph in text for text in extracted_texts for paragraph in STORY[1:])
    assert extracted_texts.count(" ".join(STORY)) >= 0.7 * len(SITES)


def test_handles_edge_case_pages_and_column_name_collisions(
    spark, labeller, as_on_a_cluster
):
    paragraphs = [generate_text(n, 1 + n % 20) for n in range(5000)]
    long_page = f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End"
    nested_page = "<article>" + "<div>" * 20_000 + f"<p>{paragraphs[19]}"
    html_pages = [None, "", "<p> </p>", LAYOUTS[0], LAYOUTS[0], long_page, nested_page]
    pages_df = with_extra_columns(
        make_df(spark, PAGE_SCHEMA, enumerate(html_pages)), "text"
    )
    expected = ["", "", "", ARTICLE, ARTICLE, " ".join(paragraphs), paragraphs[19]]
    assert collect_sorted(extract_main_text(pages_df, labeller).drop("html")) == list(
        enumerate(expected)
    )


def test_fit_and_extract_handle_empty_input(spark):
    pages_df = make_df(spark, PAGE_SCHEMA, [])
    assert extract_main_text(
        pages_df, fit_block_labeller(pages_df, layouts=20)
    ).isEmpty()
