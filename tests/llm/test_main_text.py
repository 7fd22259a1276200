import html
import itertools
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strataloom.llm import queries
from strataloom.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    main_text,
    train_block_classifier,
)
from strataloom.llm.min_cut import min_cut_labels
from tests.llm.support import documents, generate_prose, records, read_records
from tests.support import to_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST, SECOND, NOISE = (f"{generate_prose(seed, 40)}." for seed in range(3))
BODY = f"<h1>A title</h1><p>{FIRST}</p><p>Yes</p><h2>More</h2><ul><li>one<li>two</ul><p>{SECOND}"
BODY_WITHOUT_H1 = BODY.replace("h1>", "h2>")
ARTICLE = f"A title {FIRST} Yes More one two {SECOND}"
LINKS = "<ul>" + '<li><a href="/x">Some other page</a>' * 6 + "</ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOISE}</header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section id="comments"><article><p>{NOISE * 5}</article></section></main>
        <aside>{NOISE}</aside><footer>{NOISE}""",
    "class names": f"""<body class="has-sidebar nav-open"><div class="cookieNotice">{NOISE}</div>
        <div class="post tag-cookies">{BODY}<div class="ad-slot">{NOISE}</div></div>
        <div class="comment"><div class="content">{NOISE}</div></div><div role="contentinfo">{NOISE}</div>""",
    "headline apart": f"""<div class="mainnav">{NOISE}</div><main><div class="entry-header"><h1 id="share">A title</h1>
        </div><div class="entry-content">{BODY[16:]}</div><ol class="commentlist"><li>{NOISE}</ol></main>""",
    "no names": f"<div>{LINKS}</div><div>Sign in</div><div><div>{BODY}</div></div><div>{LINKS}<p>© Someone</div>",
    "tables": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved</table>",
    "one form": f"<form><div id=menu>{LINKS}</div><div id=content>{BODY}</div></form>",
    "named wrapper": f'<div class="content-sidebar-wrap"><article>{BODY_WITHOUT_H1}</article><aside>{NOISE}</aside></div>',
    "form around an article": f"<form>{LINKS}<article>{BODY_WITHOUT_H1}</article></form>",
    "wrapper and an unnamed note": f'<div class="sidebar-layout"><article>{BODY}</article></div><div>{NOISE}</div>',
    "teaser below": f"<main>{BODY}</main><article><p>Read on: one more story, told in few words.</article>",
    "teaser inside": f"<main>{BODY}</p><article><p>Read on: one more story, told in few words.</article></main>",
    "sections named by topic": f"""<article><h1>A title</h1><section id="side-effects"><p>{FIRST}</section>
        <section id="related-work"><p>Yes</section><section id="cookie-recipes"><h2>More</h2></section>
        <ul class="side-by-side"><li>one<li>two</ul><div class="related-posts">{NOISE}</div><p>{SECOND}""",
    "unnamed advert": f"<main><div>{NOISE * 2}</div><article>{BODY}</article></main>",
    "headline above": f"<main><h1>A title</h1><article>{BODY[16:]}</article></main>",
    "long discussion": f"<div>{BODY}</div><div id=comments><h2>Replies</h2>{f'<p>{NOISE}' * 40}</div>",
    "inside the article": f"""<article><header><h1>A title</h1></header><aside>{NOISE}</aside>{BODY[16:]}
        <form><label>Name</label><input><button>Send</button></form><div>{LINKS}</div><p hidden>{NOISE}
        <div style="display: none">{NOISE}</div><footer>{NOISE}</footer></article><div>{NOISE}</div>""",
}


@settings(max_examples=300)
@given(
    st.lists(st.integers(-5, 5), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(1, 4)), max_size=14
    ),
)
def test_min_cut_returns_lowest_cost_labelling_with_fewest_true_labels(gains, edges):
    def compute_cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return cut_weight - sum(itertools.compress(gains, labels)), sum(labels)

    assert tuple(min_cut_labels(gains, edges)) == min(
        itertools.product([False, True], repeat=7), key=compute_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_ambiguous_block_is_classified_by_its_neighbours():
    link = '<p><a href="/x">the report</a></p>'
    assert (
        main_text(f"<div><p>{FIRST}</p>{link}<p>{SECOND}</p></div>")
        == f"{FIRST} the report {SECOND}"
    )
    assert (
        main_text(f"<div><p>{FIRST}</p><p>{SECOND}</p>{link * 4}</div>")
        == f"{FIRST} {SECOND}"
    )


def test_mixed_layouts_require_both_classifier_and_graph_edges(monkeypatch):
    def all_pages_match(weights=PRIOR_WEIGHTS) -> bool:
        return all(
            main_text(page, weights) == text for page, text in expected_by_page.items()
        )

    expected_by_page = dict.fromkeys(LAYOUTS.values(), ARTICLE)
    expected_by_page[
        f'<div><p>{FIRST}<p><a href="/x">the report</a><p>{SECOND}</div>'
    ] = f"{FIRST} the report {SECOND}"
    assert all_pages_match() and not all_pages_match([0.0] * len(PRIOR_WEIGHTS))
    assert not all_pages_match(
        PRIOR_WEIGHTS._replace(log_length=0.0, link_share=0.0, full_stop=0.0)
    )
    monkeypatch.setattr("strataloom.llm.main_text._ties", lambda *args: [])
    assert not all_pages_match()


def test_ambiguous_inline_class_name_does_not_drop_words():
    page = '<article><p>It rose to <span class="share-price">42 euros</span>, un<i class="ad">heard</i> of.</article>'
    assert main_text(page) == "It rose to 42 euros, un of."
    assert (
        main_text(page, PRIOR_WEIGHTS._replace(furniture=10.0))
        == "It rose to 42 euros, unheard of."
    )


def test_strips_markup_decodes_entities_and_collapses_whitespace():
    page = """<title>No</title><script>a="<p>no</p>"</script><article><p> un<b>brok</b>en&nbsp;&amp;lt; &#x1F527;
        <!-- no --><br>next<span class="ad">no <span>no</span> no</span> word<style>p{}</style></i></div><p>1 < 2"""
    assert main_text(page) == "unbroken &lt; 🔧 next word 1 < 2"


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![]-\"'= x9",
                *"<p> </p> <li> <svg> <![ <!--".split(),
                "9" * 5_000,
                "&#",
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_trained_classifier_handles_edge_case_rows(spark):
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, f"<nav>{LINKS}</nav>", ""),
        (3, "<div>" * 20_000 + FIRST, FIRST),
    ]
    cases += [(4, "<article>" + f"<p>{FIRST}" * 5_000, " ".join([FIRST] * 5_000))]
    cases += [
        (
            6,
            f"<article></article><div class=sidebar><h3>Popular</h3><p>{NOISE}</div>",
            "",
        )
    ]
    cases += [(5, page, ARTICLE) for page in LAYOUTS.values()] * 2
    pages = documents(
        spark, [(page_id, None, page) for page_id, page, _ in cases], PAGES_SCHEMA
    )
    weights = train_block_classifier(pages)
    assert weights != PRIOR_WEIGHTS and weights[2] < 0
    assert to_multiset(extract_main_text(pages, weights)) == Counter(
        (page_id, None, text) for page_id, _, text in cases
    )


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages = documents(spark, [], PAGES_SCHEMA)
    assert (
        train_block_classifier(pages) == PRIOR_WEIGHTS
        and records(extract_main_text(pages)) == []
    )


def test_page_main_texts_query_returns_article_element_text(spark, data_dir):
    expected = Counter()
    for page in read_records(data_dir, "pages"):
        article_html = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert to_multiset(queries.page_main_texts(spark, data_dir)) == expected
