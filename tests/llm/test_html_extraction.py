"""Tests for wrapper inference and article extraction. All sites and pages are synthetic."""

import random
from functools import reduce
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import wrappers
from tallyhouse.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from tallyhouse.llm.html_tokens import parse_page
from tallyhouse.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of

COOKIE_NOTICE = (
    "We keep small files on your device and assume that you do not mind. " * 12
)
LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><script>a = "</p><p>x";</script></head><body>
        <header><h1>Site</h1></header><nav>{menu}</nav><article><header><h1>{title}</h1></header>{body}
        <div class="ad-slot">{advert}</div><form><label>Mail</label><textarea>Hello</textarea></form></article>
        <section id="comments">{comments}</section><aside>{advert}</aside><footer>{notice}</footer>""",
    "classes": """<body class="has-sidebar"><div id="menu">{menu}</div><div class="cookie-bar">{notice}</div>
        <div class="post post-{number}"><h1>{title}</h1><div class="entry">{body}</div></div>
        <div class="sidebar"><p>{advert}</div><div class="comment-list">{comments}</div>""",
    "nameless": """<div>{menu}</div><div><p>{notice}</p></div><div><h1>{title}</h1>{body}
        <div>Thanks for reading!</div><ul>{menu}</ul><div><h3>Your say</h3>{comments}</div></div>
        <div>{advert}</div>""",
    "table": """<form id="page"><table><tr><td class="l">{menu}<td class="c"><h1>{title}</h1>{body}
        <td class="r">{advert}<tr><td class="b">{notice}</table></form>""",
    "title_apart": """<div class="a"><h1>Site</h1></div><h1>{title}</h1><div class="b">{body}</div>
        <div class="c">{advert}</div><div class="d">{notice}</div>""",
}


def pages(spark, rows):
    return create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def make_page_and_article(layout: str, page_number: int) -> tuple[str, str]:
    rng = random.Random(page_number)

    def make_line(n_words: int) -> str:
        return prose(rng, n_words).replace("\n", " ")

    templates = ["<p>{}</p>"] * 4 + [
        "<p><b>{}<br>",
        "<h2>{}</h2>",
        "<ol><li>{}</ol>",
        "<blockquote>{}</blockquote>",
    ]
    title = make_line(5)
    blocks = [make_line(rng.randint(20, 60)) for _ in range(rng.randint(1, 9))]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(rng.choice(templates).format(block) for block in blocks),
        menu="".join(
            f'<li><a href="/{entry}">{make_line(2)}</a>'
            for entry in range(rng.randint(3, 6))
        ),
        comments="".join(
            f"<article><p>{make_line(80)}</p></article>"
            for _ in range(rng.randint(0, 6))
        ),
        advert=make_line(8),
        notice=COOKIE_NOTICE,
        number=page_number,
    )
    return html, "\n\n".join([title, *blocks])


def induce_wrapper(*htmls: str) -> wrappers.Node:
    return reduce(
        wrappers.merge, (wrappers.build_wrapper(parse_page(html)) for html in htmls)
    )


@pytest.mark.parametrize(
    "htmls, expression",
    [
        (
            ["<h2>Price</h2><h3>1</h3>", "<h2>Price</h2><h3>2</h3>"],
            "<h2>#constant</><h3>#slot</>",
        ),
        (
            ["<h2>a</h2><h4>c</h4>", "<h2>a</h2><h3></h3><h4>c</h4>"],
            "<h2>#constant</>(<h3></>)?<h4>#constant</>",
        ),
        (["<h2>a</h2>", "<h2>b</h2><h2>c</h2>", ""], "(<h2>#slot</>)*"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "((<dt>#slot</>)?(<dd>#slot</>)?)+"),
    ],
    ids=["slot", "optional", "repeated", "repeated pair"],
)
def test_mismatches_generalize_to_slots_optionals_and_repetitions(htmls, expression):
    for ordered in (htmls, htmls[::-1]):
        assert (
            str(wrappers.from_json(wrappers.to_json(induce_wrapper(*ordered))))
            == f"<page>{expression}</>"
        )


def test_extracts_articles_from_all_layouts_with_or_without_markup_hints(spark):
    samples = [
        (layout, *make_page_and_article(layout, i))
        for layout in LAYOUTS
        for i in range(25)
    ]
    rows = [
        (page_id, f"https://{layout}.example/{page_id}", html)
        for page_id, (layout, html, _) in enumerate(samples)
    ]
    actual = rows_of(
        extract_main_text(pages(spark, rows)), "page_id", "text", "n_chars"
    )
    assert_same_rows(
        actual,
        [
            (page_id, article, len(article))
            for page_id, (_, _, article) in enumerate(samples)
        ],
    )


@pytest.mark.parametrize("layout", ["semantic", "classes"])
@pytest.mark.parametrize("copies", [1, 3])
def test_extracts_article_from_single_article_host(layout, copies):
    html, article = make_page_and_article(layout, 0)
    assert (
        extract_page_text(html, induce_wrapper(*[html] * copies))
        == extract_page_text(html, None)
        == article
    )


def test_supports_multiple_layouts_per_host():
    samples = [
        make_page_and_article(layout, i) for i in range(10) for layout in LAYOUTS
    ]
    wrapper = induce_wrapper(*(html for html, _ in samples))
    assert [extract_page_text(html, wrapper) for html, _ in samples] == [
        article for _, article in samples
    ]


def test_decodes_entities_normalizes_whitespace_and_strips_inline_markup():
    html = """<ARTICLE><p title='a > b'> un<i>broken</i>\n\t&amp;amp; 1 &lt; 2 < 3&#x1F69A;<br>next<!-- <p>no --></P>
        <p>seen<span hidden> not <span>at</span> all</span> <a href=x>link</a><button>Buy</button> too<script>never"""
    assert (
        extract_page_text(html, None)
        == "unbroken &amp; 1 < 2 < 3🚚 next\n\nseen link too"
    )


@pytest.mark.parametrize(
    "body, blocks",
    [
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
        (
            '<section id="side-effects"><h2>Side effects</h2><p>None</section>',
            ["Side effects", "None"],
        ),
        ('<section id="reader-comments-area"><h2>Comments</h2><p>First!</section>', []),
        ('<h2><a class="header" href="#use">Use</a></h2>', ["Use"]),
        ('<ul><li><a href="#use">Use</a></ul>', []),
        ("<section><header><h2>Part</h2></header><p>Text</section>", ["Part", "Text"]),
        (
            '<pre><code>x = 1 <span class="token comment"># why</span></code></pre>',
            ["x = 1 # why"],
        ),
        ('<table><tr class="header"><th>Name<tr><td>Value</table>', ["Name", "Value"]),
        (
            "<p>one <my-term>two</my-term> <math><mi>x</mi></math> three",
            ["one two x three"],
        ),
        ("<my-card><p>one</my-card>two", ["one", "two"]),
        (
            '<p>one <svg><path d="x"/><text>icon</text></svg> two <select><option>A<option>B</select>',
            ["one two"],
        ),
        ("<div>one <button><div>Share this</div></button> two</div>", ["one two"]),
        (
            "<div>one <button>never closed</div><p>two <span hidden>never closed",
            ["one", "two"],
        ),
        (
            '<p>one <a class="share" href="/x">Share</a> and all the rest',
            ["one and all the rest"],
        ),
        ("<video><source src=x>Your browser is too old</video>", []),
    ],
)
def test_distinguishes_article_content_from_boilerplate(body, blocks):
    assert extract_page_text(
        f"<article><h1>Title</h1>{body}<p>End</article>", None
    ).split("\n\n") == ["Title", *blocks, "End"]


@pytest.mark.parametrize(
    "start", ['<article class="post tag-social">', '<div class="content has-sidebar">']
)
def test_topic_and_layout_classes_do_not_mark_article_as_boilerplate(start):
    assert (
        extract_page_text(f"<nav>Menu</nav>{start}<h2>Title</h2><p>Text", None)
        == "Title\n\nText"
    )


@pytest.mark.parametrize(
    "margin",
    [
        "<nav>Menu</nav><aside><p>Advert</aside><footer>Foot</footer>",
        '<div class="comments"><div>First!</div>Second!</div><div hidden>Unseen</div>',
        f"<aside>{'<div>' * 2_000}Advert</aside>",
        f"<span hidden>{'<span>' * 100}{'</span>' * 100}Unseen</span>",
    ],
    ids=["tags", "attributes", "deep aside", "deep span"],
)
def test_excludes_boilerplate_at_any_nesting_depth(margin):
    blocks = [f"Block {i}" for i in range(2_000)]
    html = f"<article><h1>Title</h1>{''.join(f'<div>{block}' for block in blocks)}{margin}<p>End</article>"
    wrapper = wrappers.from_json(wrappers.to_json(induce_wrapper(html, html)))
    assert (
        extract_page_text(html, None).split("\n\n")
        == extract_page_text(html, wrapper).split("\n\n")
        == ["Title", *blocks, "End"]
    )


def test_deeply_nested_end_tags_close_matching_elements():
    html = f'<h1>Title</h1><div class="sidebar">{"<div>" * 200}{"</div>" * 200}Advert</div><p>End'
    assert extract_page_text(html, None) == "Title\n\nEnd"


@pytest.mark.parametrize("layout", ["semantic", "classes", "nameless", "table"])
def test_extracts_articles_nested_in_hundreds_of_unclosed_elements(layout):
    htmls, articles = zip(*(make_page_and_article(layout, i) for i in range(10)))
    htmls = ["<div>" * 300 + html for html in htmls]
    wrapper = induce_wrapper(*htmls)
    assert tuple(extract_page_text(html, wrapper) for html in htmls) == articles


def test_keeps_constant_heading_only_above_variable_text():
    template = """<article><h1>{0}</h1><h2>Method</h2><p>Boil the {0}.</p><h4>Advertisement</h4><div class="ad">{0}</div>
        <blockquote>Fine {0}!</blockquote><h3>More</h3><ul><li><a href="/">{0}</a></ul></article>"""
    actual = extract_page_text(
        template.format("rice"),
        induce_wrapper(*map(template.format, ["rice", "yam", "beans"])),
    )
    assert actual.split("\n\n") == ["rice", "Method", "Boil the rice.", "Fine rice!"]


def test_handles_malformed_long_and_duplicate_pages(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    blocks = [f"Block {i}" for i in range(20_000)]
    cases = [
        ("https://a.example/", None, ""),
        ("https://a.example/", "", ""),
        ("https://a.example/", "<nav>Menu</nav><footer>Foot</footer>", ""),
        (None, "no markup", "no markup"),
        ("not a URL", "<p>cut <a href='", "cut"),
        ("https://b.example/", f"&#{'9' * 5_000};&#{'0' * 5_000}65;", "\ufffdA"),
        ("https://deep.example/", "<div>" * 5_000 + "bottom", "bottom"),
        (
            "https://long.example/",
            "".join(f"<h2>{a}<p>{b}" for a, b in zip(blocks[::2], blocks[1::2])),
            "\n\n".join(blocks),
        ),
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)] * 2
    result_df = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "Text", "wrapper")
    )
    assert_same_rows(
        rows_of(result_df, "page_id", "text"),
        [(page_id, cases[page_id][2]) for page_id, _, _ in rows],
    )
    assert_conflicting_columns_preserved(result_df)


def test_skewed_host_wrapper_includes_all_pages_and_layouts(spark):
    unique_html_expr = "concat('<div class=', translate(string(id), '0123456789', 'ghijklmnop'), '>', id, '</div>') AS html"
    pages_df = spark.range(3_000, numPartitions=4).selectExpr(
        "id", "'//HOT.example:80/' AS url", unique_html_expr
    )
    wrappers_df = infer_wrappers(pages_df)
    ((host, wrapper_json),) = wrappers_df.collect()
    assert (host, wrappers.from_json(wrapper_json).pages) == (
        "hot.example",
        3_000,
    ) and wrapper_json.count("div") == 3_000
    assert (
        extract_main_text(pages_df, wrappers_df).filter("text = string(id)").count()
        == 3_000
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_extracts_rare_layout_on_host_with_large_wrapper(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    class_names = ["".join(letters) for letters in product("ghijklmnopqr", repeat=3)]
    common = [
        "".join(f"<div class={name}>Offer {i}</div>" for name in class_names)
        for i in range(12)
    ]
    rare, articles = zip(*(make_page_and_article("nameless", i) for i in range(10)))
    full_wrapper = induce_wrapper(*common, *rare)
    expected = [extract_page_text(html, full_wrapper) for html in [*common, *rare]]
    assert expected[len(common) :] == list(articles)

    site_pages = [("//large.example/", html) for html in [*common, *rare]] + [
        ("//small.example/", html) for html in rare
    ]
    rows = [
        (page_id, *page)
        for page_id, page in enumerate(
            [*site_pages, ("//large.example/", None), (None, "no host")]
        )
    ]
    result_df = extract_main_text(pages(spark, rows))
    assert_same_rows(
        rows_of(result_df, "page_id", "text"),
        list(enumerate([*expected, *articles, "", "no host"])),
    )


def test_wrapper_ignores_content_of_boilerplate_elements():
    assert induce_wrapper(
        "<nav><ul><li>Home<li>News</ul></nav><p>Text"
    ) == induce_wrapper("<nav></nav><p>Text")


html_fragments = st.sampled_from(
    "<p> </p> <div> </div> <h1> <li> <ul> <td> <nav> <b> < x y".split()
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(html_fragments), min_size=1))
def test_alignment_and_extraction_handle_arbitrary_tag_soup(fragment_lists):
    htmls = ["".join(fragments) for fragments in fragment_lists]
    wrapper = induce_wrapper(*htmls)
    assert wrapper.pages == len(htmls) and all(
        isinstance(extract_page_text(html, wrapper), str) for html in htmls
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
