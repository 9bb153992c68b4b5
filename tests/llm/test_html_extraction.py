"""Tests for template inference and main-text extraction. All sites and pages are synthetic."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldgrant.llm.html_extraction import infer_templates, extract_main_text
from fieldgrant.llm.html_pages import ROOT_TOKEN, read_page
from fieldgrant.llm.html_slots import Template, extract_article_text
from fieldgrant.llm.queries import page_main_text
from tests.llm.corpora import prose, sample_rows, with_clashing_columns
from tests.tables import collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
TAG_OR_TEXT = r"</?(p|b|a|div|li|td|tr|h1|nav|svg|article)/?>|[x <&]"
SHARED_LINE = "Many of our articles end in this same sentence."

# Layouts by host. From "opaque" onward, neither tags nor class names identify the boilerplate.
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{first}<div class="ad-slot">{blurb}</div>{rest}<footer>{blurb}
        </footer></article><section id="comments">{comments}</section></main><aside>{aside}</aside>
        <form><label>Mail</label><input></form><footer>{blurb}</footer>""",
    "named": """<form id="all"><div class="page has-sidebar"><div class="topMenu">{menu}</div><div
        class="post post-{number}"><h1>{title}</h1><div class="entry">{first}{rest}<div
        class="share">Share this</div></div></div><div id="sidebar">{aside}</div></div></form>""",
    "opaque": """<div class="k1"><h1>The Site</h1>{menu}</div><div class="k2">{notice}</div><div
        class="k3"><div class="k4"><h2>{title}</h2>{first}<div class="k5"><i>Paid for</i><p>{blurb}
        </p></div><div class="k6">{slogan}</div>{rest}<p>{notice}</p>{menu}{comments}</div><div
        class="k7">{aside}</div></div><div class="k8">{blurb}</div>""",
    "bare": """<div>{menu}</div><div>{notice}</div><div><h1>{title}</h1>{first}{rest}</div>
        <div><h3>What readers say</h3>{comments}</div><div>{blurb}</div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td class=l>{menu}{blurb}<td class=r><h1>
        {title}</h1>{broken}<tr><td>{blurb}</table>""",
    "parts": """<div class="a">{menu}</div><div class="b"><h1>{title}</h1><div class="c">{first}
        </div><div class="d">{notice}</div><div class="c">{rest}</div></div><div>{blurb}</div>""",
    "talkative": """<h1>{title}</h1><div class="with-sidebar">{first}{rest}</div>
        <div class="f">{aside}{aside}{aside}{aside}{aside}{aside}{aside}{aside}{aside}</div>""",
    "rows": """<div class="a">{menu}</div><div class="b"><h1>{title}</h1>{divided}</div>
        <div class="e">{comments}</div>""",
}


def make_page(layout, page_number, article_seed=None):
    """Return a synthetic page's HTML and its expected main text."""
    article_rng = random.Random(page_number if article_seed is None else article_seed)
    boilerplate_rng = random.Random(-page_number)

    def random_text(rng, min_words, max_words):
        return prose(rng.getrandbits(32), rng.randint(min_words, max_words))

    title = random_text(article_rng, 3, 8)
    lines = [
        random_text(article_rng, 2, article_rng.choice([4, 150]))
        for _ in range(article_rng.randint(2, 7))
    ]
    lines += [SHARED_LINE] * (article_rng.random() < 0.4)
    comment = '<div class="z"><b>{}</b> <span>{}</span><p>{}</p></div>'
    links = "".join(
        f"<li><a href=/x>{random_text(boilerplate_rng, 1, 3)}</a>" for _ in range(5)
    )
    markup = LAYOUTS[layout].format(
        number=page_number,
        title=title,
        first=f"<p>{lines[0]}",
        rest="".join(f"<p>{line}</p>" for line in lines[1:]),
        broken="<br><br>".join(lines),
        divided="".join(f"<div>{line}</div>" for line in lines),
        menu=f"<ul>{links}</ul>",
        blurb=random_text(boilerplate_rng, 5, 20),
        aside=f"<p>{random_text(boilerplate_rng, 20, 40)}</p>",
        notice=prose(1, 120),
        slogan=prose(page_number % 3, 9),
        comments="".join(
            comment.format(
                random_text(boilerplate_rng, 1, 2),
                random_text(boilerplate_rng, 2, 3),
                random_text(boilerplate_rng, 10, 90),
            )
            for _ in range(boilerplate_rng.randint(0, 6))
        ),
    )
    return f"<html><head><title>{title}</title></head><body>{markup}", "\n".join(
        [title, *lines]
    )


def extract_single_page(markup):
    return extract_article_text(read_page(markup), Template())


def extract_site_pages(spark, html_pages):
    rows = [(n, f"https://one.test/{n}", markup) for n, markup in enumerate(html_pages)]
    return [
        text
        for *_, text in collect_sorted_rows(
            extract_main_text(spark.createDataFrame(rows, SCHEMA))
        )
    ]


@pytest.fixture(scope="module")
def extracted(shuffling_spark):
    """Return (site, expected, extracted) per page. A third of each layout's pages share an article."""
    sites = {
        name: [(name, n, None if n % 3 else 0) for n in range(36)] for name in LAYOUTS
    }
    sites["mirror"] = [("named", n, 5) for n in range(8)]
    pages = [
        (site, *make_page(*page_args)) for site in sites for page_args in sites[site]
    ]
    rows = [
        (n, f"https://{site}.test/{n}", markup)
        for n, (site, markup, _) in enumerate(pages)
    ]
    results = collect_sorted_rows(
        extract_main_text(shuffling_spark.createDataFrame(rows, SCHEMA))
    )
    return [
        (site, expected, text)
        for (site, _, expected), (*_, text) in zip(pages, results, strict=True)
    ]


@pytest.mark.parametrize("layout", [*LAYOUTS, "mirror"])
def test_extracts_only_article_text(extracted, layout):
    for site, expected, text in extracted:
        assert site != layout or text == expected


@pytest.mark.parametrize("section", ["<section>{}</section>", "<div>{}</div>", "{}"])
def test_preserves_sections_with_headings_shared_by_all_articles(spark, section):
    sizes = {"Abstract": 40, "Methods": 150, "Results": 90, "Funding": 5}
    html_pages, expected = [], []
    for n in range(6):
        title = prose(n, 6)
        texts = {name: prose(1000 * size + n, size) for name, size in sizes.items()}
        parts = [f"<h2>{name}</h2><p>{text}</p>" for name, text in texts.items()]
        parts[-1] += f'<div class="k"><i>Paid for</i><p>{prose(100 + n, 8)}</p></div>'
        body = "".join(map(section.format, parts))
        links = f"<h2>Read on</h2><ul><li><a href=/x>{prose(200 + n, 4)}</a></ul>"
        html_pages.append(f"<article><h1>{title}</h1>{body}{links}</article>")
        expected.append("\n".join([title, *map("\n".join, texts.items())]))
    assert extract_site_pages(spark, html_pages) == expected


def test_preserves_article_split_into_small_captioned_boxes(spark):
    articles = [[prose(100 * n + i, 12) for i in range(9)] for n in range(6)]
    box = '<div class="{0}"><b>Part {0}</b><p>{1}</p></div>'
    html_pages = [
        f"<article><h1>{title}</h1>{''.join(map(box.format, 'abcdefgh', texts))}</article>"
        for title, *texts in articles
    ]
    assert extract_site_pages(spark, html_pages) == list(map("\n".join, articles))


@pytest.mark.parametrize(
    ("copies", "size", "tag", "edited"),
    [
        (10, 184, "p", False),
        (10, 184, "p", True),
        (10, 3, "li", False),
        (400, 2, "p", False),
    ],
)
def test_preserves_duplicate_articles_with_short_lines(
    spark, copies, size, tag, edited
):
    articles = [
        ("p", [prose(n, 6), prose(100 + n, 200), prose(200 + n, 200)])
        for n in range(20)
    ]
    for n in range(copies):
        lines = [f"verse {i}" + " again" * (edited and i == n) for i in range(size)]
        articles.append((tag, ["A poem", *lines]))
    html_pages = [
        f"<nav>{prose(300 + n, 5)}</nav><article><h1>{title}</h1>"
        + "".join(f"<{line_tag}>{line}</{line_tag}>" for line in lines)
        + f'<div class="k">Slogan {n % 3}</div></article>'
        for n, (line_tag, (title, *lines)) in enumerate(articles)
    ]
    assert extract_site_pages(spark, html_pages) == [
        "\n".join(lines) for _, lines in articles
    ]


# Article body fragments that resemble boilerplate. All of their text must be preserved.
CONTENT_FRAGMENTS = {
    "steps": "<p>{0}<ol><li><b>{1}</b> <i>{2}</i> {3}</li><li><b>{4}</b> <i>{5}</i> {6}</li></ol>",
    "boxed-steps": "<p>{0}" + "<div class=s><b>{1}</b> <i>{2}</i><p>{3}</p></div>" * 2,
    "links": "<p>{0}<ul><li><a href=/a>{1}</a><li><a href=/b>{2}</a></ul><p>{3}",
    "last-links": "<p>{0}<ul><li><a href=/a>{1}</a><li><a href=/b>{2}</a></ul>",
    "discussion": "<p>{0}<section id=discussion><h2>Discussion</h2><p>{1}</section>",
    "search": "<p>{0}<section id=binary-search><p>{1} {2} {3}<p>{4} {5} {6}</section>",
    "anchors": "<h2 id=side-effects>{0}</h2><section id=cookies><h2>Cookies</h2><p>{1}</section>",
    "topic": "<section id=comments><h2>Comments</h2><p>{0}</section><p>{1}",
    "code": "<p>{0}<pre>{1} <span class=hljs-comment>{2}</span> <b class=comment>{3}</b></pre>",
    "headers": "<header><p>{0}</header><section><header><h2>{1}</h2></header><p>{2}</section>",
    "quote": "<p>{0}<blockquote><p>{1}<footer>{2}</footer></blockquote>",
}
ADVERTS = (
    "<div class=ad-slot>{0}</div><div class=k><i>Advertisement</i><p>{1}</p></div>"
)
COMMENTS = "<section id=comments><h2>2 comments</h2><p>{0}<p>{1}</section>"


def test_preserves_boilerplate_like_content_on_small_and_large_hosts(spark):
    rows, expected = [], []
    for name, fragment in CONTENT_FRAGMENTS.items():
        for container_tag, num_pages in (
            ("article", 3),
            ("article", 8),
            ("div", 3),
            ("div", 8),
        ):
            for _ in range(num_pages):
                title, *texts = (prose(100 * len(rows) + i, 12) for i in range(10))
                content = fragment.format(*texts)
                boilerplate = texts[7:]
                body = f"<h1>{title}</h1>{ADVERTS.format(*boilerplate)}{content}{COMMENTS.format(*boilerplate)}"
                markup = f"<nav>{boilerplate[0]}</nav><{container_tag} class=x>{body}</{container_tag}><footer>Imprint"
                blocks = re.split(
                    "<[^>]*>", re.sub(r"</?(a|b|i|span)\b[^>]*>", "", content)
                )
                rows.append(
                    (
                        len(rows),
                        f"https://{name}.{container_tag}{num_pages}.test/",
                        markup,
                    )
                )
                expected.append(
                    (*rows[-1][:2], "\n".join([title, *filter(None, blocks)]))
                )
    assert (
        collect_sorted_rows(extract_main_text(spark.createDataFrame(rows, SCHEMA)))
        == expected
    )


def test_preserves_small_callout_text_within_article(spark):
    articles = [[prose(n, 6), prose(10 + n, 200), prose(20 + n, 5)] for n in range(8)]
    layout = (
        "<article><h1>{}</h1><p>{}<div class=k><b>Good to know</b><p>{}</div></article>"
    )
    html_pages = [layout.format(*article) for article in articles]
    assert extract_site_pages(spark, html_pages) == list(map("\n".join, articles))


def test_drops_unlabelled_comments_as_optional_class_nested_in_article(spark):
    comment = "<div class=z><b>{}</b> <span>{}</span><p>{}</p></div>"
    articles = [[prose(n, 6), prose(10 + n, 200)] for n in range(12)]
    html_pages = [
        "<div class=a><h1>{}</h1><p>{}".format(*article)
        + "".join(
            comment.format(*(prose(99 * n + i, k) for k in (2, 3, 9)))
            for i in range(n % 4)
        )
        for n, article in enumerate(articles)
    ]
    assert extract_site_pages(spark, html_pages) == list(map("\n".join, articles))
    assert extract_single_page(html_pages[3]) != "\n".join(articles[3])


def test_equivalence_classes_and_nesting_match_python_reference(spark):
    html_pages = [make_page("opaque", n)[0] for n in range(20)]
    pages = list(map(read_page, html_pages))
    counts = [Counter(page.tokens) for page in pages]
    parent_by_token = {
        token: parent.token for page in pages for token, parent in page.holders.items()
    }
    classes = defaultdict(list)
    for token in parent_by_token:
        occurrence_vector = tuple(count[token] for count in counts)
        if sum(map(bool, occurrence_vector)) >= 4:
            classes[occurrence_vector].append(token)
    class_by_token = {
        token: min(tokens) for tokens in classes.values() for token in tokens
    }
    tags = set(class_by_token) - {
        block.token for page in pages for block in page.blocks
    }

    rows = [(n, "https://one.test/", markup) for n, markup in enumerate(html_pages)]
    template_df = infer_templates(spark.createDataFrame(rows, SCHEMA)).filter(
        "kind <> 'text'"
    )
    assert collect_sorted_rows(
        template_df, "token", "class_id", "parent_class"
    ) == sorted(
        (tag, class_by_token[tag], class_by_token[parent_by_token[tag]]) for tag in tags
    )


def test_opaque_layout_requires_template():
    markup, expected = make_page("opaque", 1)
    assert extract_single_page(markup) != expected


def test_tokens_with_same_occurrence_vector_form_class_nested_in_root(spark):
    rows = [(n, f"http://Bare.test:80/{n}", make_page("bare", n)[0]) for n in range(20)]
    template_rows = infer_templates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.site for row in template_rows} == {"bare.test"}
    assert [row.class_id for row in template_rows if row.kind == "text"] == [
        ROOT_TOKEN
    ] * 2
    comment_rows = sorted(
        (row for row in template_rows if row.kind == "record"), key=lambda r: r.position
    )
    assert len(comment_rows) == 4
    assert len({row.class_id for row in comment_rows}) == 1
    assert [row.parent_class == row.class_id for row in comment_rows] == [
        False,
        True,
        True,
        True,
    ]


def test_extracts_article_element_text_from_sample_pages(spark, sample_data):
    expected = []
    for page in sample_rows(sample_data, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_main_text(spark, sample_data)) == sorted(expected)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain, 1 < 2 &amp;&amp; 3 > 2", "plain, 1 < 2 && 3 > 2"),
        ("<P>a\n\t b&nbsp;<B>c</B>d<p>e<br/>f", "a b cd\ne\nf"),
        ("&lt;p&gt; &#x1F600;&eacute;", "<p> 😀é"),
        (
            '<p title="a > b">x<script>"</p><p>y"</SCRIPT ><!-- <p>z -->w<style>p{}',
            "xw",
        ),
        (
            "<p>a <a href=/b/>link</a><button>Go</button><span hidden>no</span> b",
            "a link b",
        ),
        (
            "<div><h1>T</h1><p>some words<ul><li>one<li>two</ul></div>",
            "T\nsome words\none\ntwo",
        ),
        ("<article><p>a b c<table><tr><td>1<td>2</table></article><p>d", "a b c\n1\n2"),
        (
            "<article><p>before<p><a href=x>only a link</a></article>",
            "before\nonly a link",
        ),
        (
            "<a name=top><div><p>after an anchor that never ends",
            "after an anchor that never ends",
        ),
        (
            "<div><div>Advertisement</div><p>the text after a label</div>",
            "the text after a label",
        ),
        ("<nav>menu</nav><footer>imprint</footer>", ""),
        ("</div></p>stray<p", "stray"),
        (f"&#{'9' * 5000};", "\ufffd"),
        (f"&#{'0' * 5000}65;", "A"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_markup_and_character_references(markup, text):
    assert extract_single_page(markup) == text


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.from_regex(TAG_OR_TEXT, fullmatch=True)))
def test_malformed_html_yields_trimmed_lines(parts):
    text = extract_single_page("".join(parts))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_null_long_deeply_nested_and_duplicate_rows(spark):
    lines = [f"line {number}" for number in range(50_000)]
    rows = [
        (None, "u", "<p>no id"),
        (1, None, "<p>no url"),
        (2, "http://a.test/", None),
    ]
    rows += [
        (3, "http://a.test/", ""),
        *[(4, "http://b.test/", "<nav>x</nav><p>same")] * 5,
    ]
    rows += [(5, "http://a.test/", "<p>".join(lines))]
    rows += [(6, "http://a.test/", "<div><b>" * 20_000 + "x")]
    result_df = extract_main_text(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA), "text")
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (None, "no id"),
        (1, "no url"),
        (2, ""),
        (3, ""),
        *[(4, "same")] * 5,
        (5, "\n".join(lines)),
        (6, "x"),
    ]


def test_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []
