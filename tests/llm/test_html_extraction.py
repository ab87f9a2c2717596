"""Test that extraction recovers the articles from synthetic sites, with or without semantic markup."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, text_of, add_conflicting_columns
from tests.support.compare import to_sorted_rows
from tillroll.llm import html_extraction, queries
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.page_furniture import Page
from tillroll.llm.wrapper_induction import Slot, Wrapper, simple_tree_matching
from tillroll.operators import lookups

HTML_FRAGMENTS = "<div> </div> <p> </p> <h1> <li> <td> <a/href> </a> <svg> </svg> <nav> <article> <main> <i/hidden> <br> < & x y"


def extract_texts(*sources: str) -> list[str]:
    pages = [Page.read(source) for source in sources]
    wrapper = Wrapper(pages)
    return ["\n".join(wrapper.extract(page)) for page in pages]


def article(number: int) -> list[str]:
    return [
        text_of(number, 5),
        *(text_of(100 * number + i, 40) for i in range(1, 3 + number % 3)),
    ]


def render_html(blocks: list[str]) -> str:
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])


def nameless_page(number: int) -> str:
    """Build a page with no markup hints for boilerplate. The notice is optional, and the teaser varies per page."""
    notice = "<div class=n>We are closed on Sundays.</div>" * (number % 2)
    return (
        f"<div class=a>{text_of(-1, 300)}</div>{notice}<div class=b><div class=c>{render_html(article(number))}"
        f"<p>Thanks for reading.</p><div class=d>Tell a friend</div></div>"
        f"<div class=e>{text_of(7777 + number, 9)}</div></div>"
    )


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    def build_slot(shape):
        slot = Slot(shape[0])
        slot.children = [build_slot(child) for child in shape[1]]
        return slot

    small = ("a", ())
    large = ("a", (("x", ()), ("y", ())))
    other = ("b", ())
    wrapper = build_slot(("root", (other, small, large)))
    assert simple_tree_matching(wrapper, ("root", (large, other)), {}) == (
        4,
        {0: wrapper.children[2]},
    )


def test_alignment_detects_template_without_semantic_markup():
    assert extract_texts(*map(nameless_page, range(2, 14))) == [
        "\n".join(article(number)) for number in range(2, 14)
    ]
    assert "Tell a friend" in extract_texts(nameless_page(2))[0]


def test_extracts_content_from_table_layout_without_headline():
    layout = "<table><tr><td>Home, shop, about us<td>{}<br>{}<tr><td>Imprint</table>"
    articles = [article(number)[1:3] for number in (1, 2)]
    assert extract_texts(*(layout.format(*blocks) for blocks in articles)) == [
        "\n".join(blocks) for blocks in articles
    ]


def test_removes_boilerplate_identified_by_markup():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><form>
        <header><h1>Site</h1></header><div id="cookieBar">Cookies!</div>
        <div><a href=/>Home</a> <a href=/a>About</a></div>
        <main><article><header><h1>Title</h1></header><p>{text_of(1, 60)}<div class="ad-slot">Buy</div>
        <ul><li><a href=/x>One</a><li>Two</ul><table><tr><td>Cell</table>
        <p hidden>Unseen</p><footer>Tags</footer></article>
        <section id="comments"><article><p>{text_of(2, 40)}</article></section></main><aside>More</aside></form>"""
    assert extract_texts(page) == [f"Title\n{text_of(1, 60)}\nOne\nTwo\nCell"]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600; &copy</p>", "a &lt; b é😀 ©"),
        ("<P> one\n <B>t</B>wo\t</P><p></p><p>1 < 2", "one two\n1 < 2"),
        (
            '<p title="a>b">x<!-- <p>no --><script>"</p>"</script>y<button>Go</button>z',
            "xyz",
        ),
        ("</div>stray<p>cut <a href='", "stray\ncut"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(7),
)
def test_parses_markup_like_a_browser(source, text):
    assert extract_texts(source) == [text]


@pytest.mark.parametrize("depth", [99, 150, 5000])
def test_deeply_nested_end_tags_do_not_close_outer_elements(depth):
    source = f"<div><article><h1>Title</h1>{'<div>' * depth}Deep{'</div>' * depth}<p>Later</article></div>Outside"
    assert extract_texts(source) == ["Title\nDeep\nLater"]


@pytest.mark.parametrize("depth", [99, 150, 5000])
def test_semantic_tags_and_attributes_apply_at_any_depth(depth):
    divs = "<div>" * depth
    boilerplate = f"<div class=advert>{divs}Buy{'</div>' * depth}now</div><aside>More</aside><p class=comment>Nice</p>"
    assert extract_texts(f"{divs}<p>First{boilerplate}<p>Last") == ["First\nLast"]
    source = f"{divs}Before<article><h1>Title</h1>{divs}<p>First{boilerplate}<p>Last</article>After"
    assert extract_texts(source) == ["Title\nFirst\nLast"]
    assert extract_texts(f"<div hidden>{divs}{'</div>' * depth}Unseen</div>Seen") == [
        "Seen"
    ]


def test_aligns_template_nested_in_many_unclosed_elements():
    sources = ["<div>" * 300 + nameless_page(number) for number in range(2, 14)]
    assert extract_texts(*sources) == [
        "\n".join(article(number)) for number in range(2, 14)
    ]


def test_duplicates_and_shared_paragraphs_are_not_treated_as_template():
    near_duplicates = [[*article(1), f"Edition {number}"] for number in range(8)]
    overlapping_articles = [
        [*article(number), "A sentence that they share."] for number in (1, 2)
    ]
    for articles in (near_duplicates, overlapping_articles, [article(1)] * 8):
        assert extract_texts(
            *(f"<article>{render_html(blocks)}</article>" for blocks in articles)
        ) == list(map("\n".join, articles))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS.split())).map("".join),
        min_size=1,
        max_size=7,
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(sources):
    assert all(
        block == block.strip() != ""
        for text in extract_texts(*sources)
        if text
        for block in text.split("\n")
    )


def test_edge_case_rows_and_host_split_across_cohorts(spark, cluster_like):
    long_article = [text_of(number, 8) for number in range(30_000)]
    rows = [
        (number, f"https://user@Big.example:80/{number}", nameless_page(number))
        for number in range(10, 130)
    ]
    rows += [(1, None, None), (2, "no url", ""), (None, None, "<p>nameless"), rows[0]]
    rows.append((3, "http://long.example", render_html(long_article)))
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    expected_texts = {number: "\n".join(article(number)) for number in range(10, 130)}
    expected_texts |= {1: "", 2: "", None: "nameless", 3: "\n".join(long_article)}
    actual = to_sorted_rows(extract_main_text(pages_df, cohort_pages=40))
    assert sorted(actual, key=repr) == sorted(
        ((i, url, expected_texts[i], len(expected_texts[i])) for i, url, _ in rows),
        key=repr,
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_duplicate_rows_and_null_keys_do_not_skew_cohorts(
    spark, cluster_like, monkeypatch
):
    def extract_with_size_limit(cohort):
        # Workers re-import the module, so the call below resolves to the unpatched function.
        if len(cohort) > 100:
            raise MemoryError(f"{len(cohort)} rows in one cohort")
        return html_extraction._extract_cohort(cohort)

    monkeypatch.setattr(html_extraction, "_extract_cohort", extract_with_size_limit)
    page_specs = (
        [(None, None, number) for number in range(10, 130)]
        + [(None, None, 10)] * 1500
        + [(7, None, 7)] * 1500
    )
    rows = [
        (page_id, url, nameless_page(number)) for page_id, url, number in page_specs
    ]
    result_df = extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        cohort_pages=40,
    )
    expected = Counter(
        (page_id, url, "\n".join(article(number)))
        for page_id, url, number in page_specs
    )
    assert Counter(to_sorted_rows(result_df, "page_id", "url", "text")) == expected


def extract_texts_by_host(
    spark, pages_by_host: dict[str, list[str]], **kwargs
) -> dict[str, list[str]]:
    rows = [
        (page_id, f"//{host}", source)
        for host, sources in pages_by_host.items()
        for page_id, source in enumerate(sources)
    ]
    result_df = extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string"), **kwargs
    )
    sorted_rows = sorted(result_df.collect())
    return {
        host: [row.text for row in sorted_rows if row.url == f"//{host}"]
        for host in pages_by_host
    }


def test_extraction_is_unaffected_by_large_or_duplicate_pages_on_host(spark):
    base_pages = [nameless_page(number) for number in range(10)]
    pages_by_host = {
        "heavy.example": [f"{page}<!--{'x' * 2**20}-->" for page in base_pages],
        "giant.example": [f"{base_pages[0]}<!--{'x' * 20 * 2**20}-->", *base_pages[1:]],
        "copies.example": base_pages + base_pages[:1] * 2000,
    }
    expected_texts = ["\n".join(article(number)) for number in range(10)]
    assert extract_texts_by_host(spark, pages_by_host) == dict.fromkeys(
        pages_by_host, expected_texts
    ) | {"copies.example": expected_texts + expected_texts[:1] * 2000}


def test_single_page_cohorts_match_host_level_wrapper(spark, cluster_like, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    pages_by_host = {
        "rotating.example": [
            f"<p>{text_of(i, 30)}<div>{text_of(-1 - i % 3, 30)}</div>"
            for i in range(10, 40)
        ],
        "sharing.example": [
            f"<article>{render_html(article(i))}{'<p>Shared.' * (i < 12)}"
            for i in range(20)
        ],
        "pair.example": [
            nameless_page(1),
            nameless_page(2),
            f"<section>{nameless_page(2)}",
            "",
        ],
    }
    expected = {
        host: extract_texts(*sources) for host, sources in pages_by_host.items()
    }
    assert expected["rotating.example"] == [text_of(i, 30) for i in range(10, 40)]
    sorted_sources = sorted(
        pages_by_host["pair.example"],
        key=lambda source: html_extraction.digest(source.encode()),
    )
    expected["pair.example"] = [
        extract_texts(*sorted_sources)[sorted_sources.index(source)]
        for source in pages_by_host["pair.example"]
    ]
    assert extract_texts_by_host(spark, pages_by_host, cohort_pages=1) == expected


def test_merges_wrappers_across_many_page_structures(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.host_templates.GROUP_SHAPES", 3)
    sources = [
        f"<div class={'z' * i}>Note {i}</div>{nameless_page(i)}" for i in range(1, 13)
    ]
    pages_by_host = {
        "varied.example": sources,
        "plain.example": [nameless_page(i) for i in range(1, 13)],
    }
    expected_texts = ["\n".join(article(i)) for i in range(1, 13)]
    assert extract_texts_by_host(spark, pages_by_host, cohort_pages=2) == dict.fromkeys(
        pages_by_host, expected_texts
    )


def test_extracts_articles_from_sample_pages(spark, sample_shop):
    actual = collect_by_id(queries.page_texts(spark, sample_shop), "page_id")
    for page in queries.read_table(spark, sample_shop, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        cleaned_blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert actual[page.page_id].text == "\n".join(filter(None, cleaned_blocks))
