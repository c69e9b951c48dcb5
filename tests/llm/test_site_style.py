import re
from html import unescape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from musterroll.llm import queries
from musterroll.llm.page_tree import PageTree
from musterroll.llm.site_style import extract_main_text
from tests.llm.corpus import run_corpus_sql, generate_random_text, with_clashing_columns
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def extract(frame):
    def extract_texts(*pages):
        pages_df = frame(
            PAGES_SCHEMA, *((page_id, *page) for page_id, page in enumerate(pages))
        )
        extracted = extract_main_text(with_clashing_columns(pages_df))
        return [row.text for row in sorted(extracted.collect())]

    return extract_texts


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n\t<b>b</b>c<br>d<P>e", ["a bc d", "e"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x20;&eacute; &am<i>p;", ["<p> &amp; é é &amp;"]),
        (
            '<script>"</p>"</script>a<!-- <p> -->b<style>p{}</style><title>t</title>',
            ["ab"],
        ),
        ("<p title='a>b' x=\"<p>\">1 < 2 > 0</p>", ["1 < 2 > 0"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f", list("abcdef")),
        (
            "<p>a<svg><text>x</text></svg>b<button>x</button><span hidden>x</span>c",
            ["abc"],
        ),
        (
            "<div style='display: none'><p>x</div>a</p>b<hr>c<p>&nbsp;</p>",
            ["a", "b", "c"],
        ),
        ("a<script>never closed <p>x", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(9),
)
def test_html_parsing_matches_browser_behaviour(html, blocks):
    assert [text for _, text in PageTree("host", html).blocks] == blocks


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&! x", *"<div <p> </div> <li> <svg> <!--".split()])
    )
)
def test_parents_precede_children_for_malformed_html(fragments):
    nodes = PageTree("host", "".join(fragments)).nodes
    assert all(node.parent < index for index, node in enumerate(nodes))


def test_query_extracts_article_text_blocks(spark, sample):
    def reference_text(html):
        article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = run_corpus_sql(sample, "SELECT page_id, url, html FROM pages")
    expected = [
        (page_id, url, reference_text(html), len(reference_text(html)))
        for page_id, url, html in pages
    ]
    assert to_multiset(queries.page_main_texts(spark, sample)) == to_multiset(expected)


@pytest.mark.usefixtures("either_join")
def test_entropy_detects_site_template_without_markup_hints(extract):
    rng = Random(0)
    articles = [
        [
            generate_random_text(rng, 5),
            generate_random_text(rng, 60),
            "Thanks for reading.",
        ]
        for _ in range(8)
    ]
    boilerplate = "A long and unchanging account of who we are and what we do. " * 3

    def build_page(page_number, article):
        return (
            f"<div>Welcome to our site</div><div><h2>{article[0]}</h2><p>{article[1]}<p>{article[2]}"
            f"<div>Tell your friends</div></div><div><div>{boilerplate}</div><div>{generate_random_text(rng, 2)}"
            f"</div></div><p class=x>Page {page_number} of 8</p>"
        )

    pages = [
        (f"https://A.example:80{n}/{n}", build_page(n, article))
        for n, article in enumerate(articles)
    ]
    *texts, single_page_text = extract(*pages, ("https://b.example/", pages[0][1]))

    assert texts == ["\n\n".join(article) for article in articles]
    assert single_page_text.startswith("Welcome to our site")


def test_removes_unlabelled_rotating_ads_but_keeps_duplicated_article(extract):
    rng = Random(0)
    ads = [generate_random_text(rng, 12) for _ in range(20)]
    articles = [generate_random_text(rng, 40) for _ in range(100)] + [
        generate_random_text(rng, 40)
    ] * 50
    pages = [
        f"<div>{rng.choice(ads)}</div><div><p>{article}</div>" for article in articles
    ]
    assert extract(*(("http://site.example/", page) for page in pages)) == articles


def test_removes_marked_up_boilerplate_even_when_text_varies(extract):
    def build_page(page_number):
        def build_element(tag):
            return f"<{tag}>{generate_random_text(Random(tag * page_number), 40)}</{tag.split()[0]}>"

        boilerplate_tags = [
            "header",
            "nav",
            "aside",
            "form",
            "footer",
            "div id=cookie-bar",
            "div class=z9",
        ]
        return (
            f"<body class=comments-open><div class='page has-sidebar'>{''.join(map(build_element, boilerplate_tags))}"
            f"<article><header><h1>Title {'x' * page_number}</h1></header><p>Body {'y' * page_number}</p>"
            f"{build_element('div class=ad')}</article><section id=comments>{build_element('article')}</section>"
        )

    texts = extract(
        *(
            (f"http://site.example/{page_number}", build_page(page_number))
            for page_number in (1, 2)
        )
    )
    assert texts == ["Title x\n\nBody y", "Title xx\n\nBody yy"]


def test_handles_edge_case_rows(extract):
    long_text = generate_random_text(Random(0), 200_000)
    url = "http://copies.example/"
    menu = "<ul><li><a href=/>Home</a></ul>"
    pages = [
        (url, None),
        (None, ""),
        (None, "<nav>menu</nav>"),
        (None, f"{menu}<div>one</div>"),
    ]
    pages += [(url, "<div>copied</div>")] * 3
    pages += [
        ("no url", "<div>" * 5000 + long_text),
        (None, "<form><main>wrapped</main></form>"),
    ]
    assert extract(*pages) == ["", "", "", "one", *["copied"] * 3, long_text, "wrapped"]
    assert extract() == []
