"""HTML extraction tests. All pages are synthetic, including reader comments and cookie notices."""

from itertools import product
from random import Random

import numpy as np
import pytest

from starwharf.llm.dom import parse_html
from starwharf.llm.html_extraction import (
    PRIOR_MODEL,
    extract_main_text,
    fit_extractor,
    label_by_landmarks,
)
from starwharf.llm.tree_crf import Forest, TreeCrf
from tests.llm.corpora import PAGES_SCHEMA, sample_words
from tests.support import assert_rows_equal

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{other}</title><script>x = "<p>{other}</p>"</script></head>
        <body class="has-sidebar"><header><h1>{short}</h1>{menu}</header><div id="cookieNotice"><p>{other}</p></div>
        <main><article><header><h1>{title}</h1></header>{first}<div class="ad-slot">{other}</div>{rest}
        <footer>{short}</footer><section id="comments">{comments}</section></article>
        <aside><h2>{short}</h2><p>{other}</p></aside></main><form><label>{short}</label><input></form>
        <footer><p>{other}</p></footer>""",
    "named": """<form id="page"><div class="navbar">{menu}</div><div class="content-sidebar-wrap"><div class="post">
        <h1>{title}</h1>{first}<span class="sponsored">{other}</span><div class="text">{rest}</div></div>
        <div class="sidebar"><p>{other}</p></div></div><div class="comment-list">{comments}</div></form>""",
    "nameless": """<div class="k1">{menu}</div><div>{short}</div>
        <div class="k2"><div><h1>{title}</h1>{first}{rest}</div>
        <div><h3>{short}</h3>{menu}<p>{short}</p></div></div><div>{short}</div>""",
    "table": """<table><tr><td colspan=2>{short}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}</table>{short}""",
    "title in a named header": """<div id="header"><h1>{short}</h1>{menu}</div><div class="post">
        <div class="post-header"><h1>{title}</h1></div><div>{first}{rest}</div></div><div id="footer">{other}</div>""",
    "title in a header element": """<header>{menu}</header><div><div><header><h1>{title}</h1></header>
        <div>{first}{rest}</div></div><aside>{other}</aside></div><footer>{short}</footer>""",
    "second-level title": """<div id="header"><h1>{short}</h1>{menu}</div>
        <div><h2>{title}</h2><div>{first}{rest}</div></div><div class="sidebar"><p>{other}</p></div>""",
    "title above the article": """<nav>{menu}</nav><main><h1>{title}</h1><article>{first}{rest}</article>
        <section class="comments">{comments}</section></main><footer>{other}</footer>""",
    "body split by an advert": """<div>{menu}</div><div><div><h1>{title}</h1></div><div>{first}</div>
        <div class="advert">{other}</div><div>{rest}</div></div><div>{short}</div>""",
    "captioned comments": """<nav>{menu}</nav><main><div><h1>{title}</h1>{first}{rest}</div>
        <div><h3>12 Comments</h3>{comments}</div><div><h3>{short}</h3>{menu}</div></main><footer>{short}</footer>""",
    "comments after the last paragraph": """<nav>{menu}</nav>
        <div><h1>{title}</h1>{first}{rest}<h3>Comments (3)</h3>{comments}</div><footer>{short}</footer>""",
    "comments as inner articles": """<nav>{menu}</nav>
        <article><h1>{title}</h1>{first}{rest}<section>{comments}</section></article><footer>{short}</footer>""",
    "teaser": """<nav>{menu}</nav><div><h1>{title}</h1>{first}{rest}</div>
        <div><article><h3><a href=/>{short}</a></h3><p>{short}</p></article></div>""",
    "names of states": """<div class="page menu-closed"><nav>{menu}</nav><div class="story comments-open">
        <h1>{title}</h1>{first}{rest}</div><div class="comments">{comments}</div></div>""",
}


def make_page(rng: Random, layout: str) -> tuple[str, str]:
    """Generate a page with the given layout and return its HTML and expected main text."""

    def make_line(min_words: int, max_words: int) -> str:
        return " ".join(sample_words(rng, rng.randint(min_words, max_words)))

    title = make_line(2, 8)
    paragraphs = [
        make_line(30, 60),
        *(make_line(1, 60) for _ in range(rng.randint(0, 8))),
    ]
    paragraph_templates = ["<p>{}</p>", "<p><b>{}<br></p>", "<ul><li>{}</ul>"]
    html = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(
            rng.choice(paragraph_templates).format(paragraph)
            for paragraph in paragraphs[1:]
        ),
        menu="<ul>"
        + "".join(f"<li><a href=/>{make_line(1, 2)}</a>" for _ in range(5))
        + "</ul>",
        comments="".join(
            f"<article><p>{make_line(20, 90)}</p></article>"
            for _ in range(rng.randint(0, 30))
        ),
        short=make_line(2, 6),
        other=make_line(10, 40),
    )
    return html, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &#x41;&lt;p&gt;<br>d </p>",
            ["a bc &amp; A<p> d"],
        ),
        (
            "<p><b>a<br><p>b</b>c<div>d</div>e</p>f<hr>g",
            ["a", "bc", "d", "e", "f", "g"],
        ),
        ("<b><p>a</b>b</p></span></div>", ["ab"]),
        (
            "a<!-- <p>x --><style>p{}</style><script>'</p>'</script><svg><g/><text>x</text></svg>b",
            ["ab"],
        ),
        (
            "<div hidden><div>x</div>x</div><p style='display: none'>x</p><p title='1 > 0'>1 < 2",
            ["1 < 2"],
        ),
        (
            "<![odd]><![if x]>a<table><tr><td>b<td>c<tr><td>d</table>",
            ["a", "b", "c", "d"],
        ),
        (
            "<P CLASS=x>a<SCRIPT src='x'/>b<br/>c<TITLE><p>x</TITLE ><!-->d<script>x",
            ["ab cd"],
        ),
        pytest.param("a" + "<a " * 300_000, ["a"], id="open tags"),
        pytest.param("a" + "<!--" * 300_000, ["a"], id="open comments"),
        pytest.param("&#" + "9" * 10_000 + ";", ["\ufffd"], id="huge reference"),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [node.text for node in parse_html(html) if node.text] == blocks


def test_message_passing_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 4])
    model = TreeCrf(rng.normal(size=(2, 3)), rng.normal(size=(3, 3)))
    features = rng.normal(size=(6, 2))
    node_weights = np.zeros((6, 3))
    edge_weights = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edge_states = states[parents[1:]], states[1:]
        weight = np.exp(
            (features @ model.weights)[range(6), states].sum()
            + model.couplings[edge_states].sum()
        )
        node_weights[range(6), states] += weight
        np.add.at(edge_weights, edge_states, weight)
    two_tree_forest = Forest.of_trees(
        [6, 6],
        np.tile(parents, 2),
        np.tile([0, 1, 1, 2, 2, 3], 2),
        np.tile(features, (2, 1)),
    )
    marginals, edge_expectations = model.marginals(two_tree_forest)
    assert marginals == pytest.approx(
        np.tile(node_weights, (2, 1)) / node_weights[0].sum()
    )
    assert edge_expectations == pytest.approx(2 * edge_weights / node_weights[0].sum())


def test_training_from_zero_weights_learns_parent_child_coupling():
    states = np.repeat(np.random.default_rng(0).integers(0, 2, 50), 3)
    root_only_features = np.eye(2)[states] * np.tile([1, 0, 0], 50)[:, None]
    forest = Forest.of_trees(
        [3] * 50, np.tile([-1, 0, 1], 50), np.tile([0, 1, 2], 50), root_only_features
    )
    marginals, _ = (
        TreeCrf(np.zeros((2, 2)), np.zeros((2, 2)))
        .fitted(forest, states, pull=0)
        .marginals(forest)
    )
    assert marginals[range(150), states].min() > 0.7


@pytest.mark.parametrize(
    "trained_on", [["semantic"], list(LAYOUTS)], ids=["one layout", "all layouts"]
)
def test_model_trained_on_landmark_labels_generalizes_to_held_out_pages(
    frame, trained_on
):
    rng = Random(0)
    training_pages = frame(
        PAGES_SCHEMA,
        *((n, None, make_page(rng, rng.choice(trained_on))[0]) for n in range(60)),
    )
    model = fit_extractor(label_by_landmarks(training_pages, max_pages=40))
    assert not np.allclose(model.couplings, PRIOR_MODEL.couplings)
    held_out = [
        (layout, *make_page(rng, layout)) for layout in LAYOUTS for _ in range(25)
    ]
    result = extract_main_text(
        frame(
            PAGES_SCHEMA,
            *((n, layout, html) for n, (layout, html, _) in enumerate(held_out)),
        ),
        model,
    )
    assert_rows_equal(
        result.drop("blocks"),
        [(n, layout, text) for n, (layout, _, text) in enumerate(held_out)],
    )


def test_manual_labels_override_prior_weights(frame):
    html = (
        "<div><p>The story, which is the longest text here.</p></div>"
        + "<div>A note.</div>" * 3
    )
    page = frame(PAGES_SCHEMA, (1, None, html))
    labelled = frame(
        "html string, is_main array<boolean>",
        (html, [True] * 4),
        (html, [False]),
        (None, None),
    )
    model = fit_extractor(labelled)
    assert "note" not in extract_main_text(page, PRIOR_MODEL).first().text
    assert extract_main_text(page, model).first().text.count("note") == 3


def test_handles_edge_case_rows(cluttered):
    cases = [
        (1, "u", None, ""),
        (1, "u", "", ""),
        (None, None, "just text", "just text"),
        (None, None, "just text", "just text"),
        (
            2,
            "u",
            "<nav><a>Home</a></nav><div class=ad>Buy it now</div><article></article><footer>Us</footer>",
            "",
        ),
        (
            3,
            "u",
            "<article><p>See</p><p><a href=/>a link on its own</a></p></article>",
            "See\na link on its own",
        ),
        (
            3,
            "u",
            "<div class=modal-closed><article><h1>Title</h1><p>Text</article>Imprint</div>",
            "Title\nText",
        ),
        (
            3,
            "u",
            "<article><p>Syntax<h2>Comments</h2><p>Use #</article>",
            "Syntax\nComments\nUse #",
        ),
        (4, "u", "<div>" * 3000 + "deep", "deep"),
        (5, "u", "<article>" + "<p>line" * 20_000, "\n".join(["line"] * 20_000)),
    ]
    pages = cluttered([case[:3] for case in cases], PAGES_SCHEMA)
    result = extract_main_text(pages, fit_extractor(label_by_landmarks(pages)))
    assert_rows_equal(
        result.drop("blocks"), [(page_id, url, text) for page_id, url, _, text in cases]
    )
