"""All sites and pages in this file are synthetic test data."""

import html
import re

import pyarrow.parquet as pq
import pytest

from reelfactor.llm import queries
from reelfactor.llm.html_slots import TemplateToken, check_nesting, main_text
from reelfactor.llm.html_templates import (
    TemplateSettings,
    infer_templates,
    extract_main_text,
)
from reelfactor.llm.html_tokens import PageParser
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_prose,
    table,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def anonymous_page(number):
    """Return the HTML of a page without semantic markup, and its expected article text."""
    title = f"Story {number}"
    paragraphs = [
        generate_prose(100 * number + part, 20) for part in range(2 + number % 4)
    ]
    if number == 3:
        paragraphs = ["Just this."]
    comments = "".join(
        f"<li>{generate_prose(9000 + number + n, 8)}" for n in range(number % 2 * 2)
    )
    source = f"""<html><body><div class=k1><div>The Daily Example</div>
        <a href=/a>{generate_prose(7000 + number, 2)}</a> <a href=/b>Weather</a></div>
        <div class=k2><div class=k3><h1>{title}</h1><p>Printed on recycled electrons.</p>
        {"".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)}<div class=k4>Tell a friend!</div></div>
        <div class=k5>{generate_prose(8000 + number, 9)}</div><div class=k6><ul>{comments}</ul></div></div>
        <div class=k7>{generate_prose(1, 400)}</div></body></html>"""
    return source, " ".join([title, *paragraphs])


def site(spark, sources, host="news.test"):
    rows = ((i, f"https://{host}/{i}", source) for i, source in enumerate(sources))
    return table(spark, rows, PAGES_SCHEMA)


def collect_texts(df):
    return [row["text"] for row in collect_sorted_by_id(df, "page_id")]


@pytest.mark.parametrize("plan", ["spark", "large_tables"])
def test_template_extracts_articles_without_semantic_markup(spark, request, plan):
    request.getfixturevalue(plan)
    sources, articles = zip(*map(anonymous_page, range(12)), strict=True)
    assert collect_texts(extract_main_text(site(spark, sources))) == list(articles)
    assert main_text(PageParser().parse(sources[0]), {}) != articles[0]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><div>{menu}</div><div><h1>{title}</h1>{body}</div><div><p>{remarks}</div></div>",
        "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{remarks}</table>",
    ],
)
def test_extracts_article_from_unlabeled_containers_despite_longer_comments(
    spark, layout
):
    bodies = [
        [generate_prose(10 * n + part, 25) for part in range(1 + n % 3)]
        for n in range(8)
    ]
    sources = [
        layout.format(
            menu="Welcome to our site.",
            title=f"Story {n}",
            body="".join(f"<div>{paragraph}</div>" for paragraph in body),
            remarks=generate_prose(500 + n, 80),
        )
        for n, body in enumerate(bodies)
    ]
    expected = [" ".join([f"Story {n}", *body]) for n, body in enumerate(bodies)]
    assert collect_texts(extract_main_text(site(spark, sources))) == [
        " ".join(text.split()) for text in expected
    ]


def test_template_classes_nest_and_apply_only_to_pages_of_same_host(spark):
    templates = infer_templates(
        site(spark, [anonymous_page(n)[0] for n in range(12)])
    ).cache()
    classes = {row.class_id: row for row in templates.collect()}
    (root,) = (row for row in classes.values() if row.parent_class is None)
    children = sorted(
        (row.support, row.size) for row in classes.values() if row is not root
    )
    assert (root.support, children) == (12, [(6, 2), (12, 2)])
    assert {row.parent_class for row in classes.values()} == {None, root.class_id}

    source, article = anonymous_page(50)
    same_host_df, other_host_df = (
        site(spark, [source], host) for host in ("NEWS.test:80", "other.test")
    )
    assert collect_texts(extract_main_text(same_host_df, templates)) == [article]
    assert collect_texts(extract_main_text(other_host_df, templates)) != [article]


@pytest.mark.parametrize("plan", ["spark", "large_tables"])
def test_removes_boilerplate_for_each_layout_of_a_host(spark, request, plan):
    request.getfixturevalue(plan)
    layouts = [0] * 40 + [1 + n // 5 for n in range(35)]
    pages, articles = zip(*map(anonymous_page, range(len(layouts))), strict=True)
    sources = [
        page.replace("class=k", f"class=v{layout}k").replace(
            "recycled", f"grade {layout}"
        )
        for page, layout in zip(pages, layouts, strict=True)
    ]
    assert collect_texts(extract_main_text(site(spark, sources))) == list(articles)


def test_near_duplicates_sharing_rare_element_are_not_treated_as_layout(spark):
    bodies = [[generate_prose(n, 40)] for n in range(40)]
    near_duplicates = [[f"Version {n}.", generate_prose(99, 10)] for n in range(5)]
    sources = [
        "<div><p>" + "<blockquote>".join(body) for body in bodies + near_duplicates
    ]
    expected = [" ".join(" ".join(body).split()) for body in bodies + near_duplicates]
    assert collect_texts(extract_main_text(site(spark, sources))) == expected


def test_preserves_duplicate_content_and_common_lines_in_articles(spark):
    bodies = [
        [generate_prose(n, 20), *["A line that many articles quote."] * (n % 2)]
        for n in range(10)
    ]
    near_duplicates = [
        [generate_prose(1, 20), generate_prose(2, 20), f"Version {n // 2}."]
        for n in range(10)
    ]
    rows = [
        (i, f"http://{i // 10}.test/", "<div><p>" + "<p>".join(body))
        for i, body in enumerate(bodies + near_duplicates)
    ]
    expected = [" ".join(body) for body in bodies + near_duplicates]
    assert (
        collect_texts(extract_main_text(table(spark, rows, PAGES_SCHEMA))) == expected
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a &amp;amp; b&#33; &lt;p&gt;  c\n\td</p><p> e<br>f",
            "a &amp; b! <p> c d e f",
        ),
        ("<P TITLE='a > b'>un<b>broken</B><!-- <p>no</p> -->word", "unbrokenword"),
        ('<title>T</title><script>x="</p><p>no"</script><style>p{}</style>yes', "yes"),
        ("<nav>no</nav><header><h1>no</h1></header><p>yes<footer>no</footer>", "yes"),
        (
            "<p>yes<span class='x ad-box'>no</span><div hidden>no</div><form>no</form>",
            "yes",
        ),
        ("<article><header><h1>T</h1>by</header><p>yes<div id=comments><p>no", "T yes"),
        (
            "<article><p>see <a href=x>this</a> too<ul><li><a href=y>Elsewhere</a>",
            "see this too",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>whole page</div></form>",
            "T whole page",
        ),
        ("<article><p>yes<section><article><p>no</article></section></article>", "yes"),
        (
            "<div class=post-header><h1>T</h1>by</div><div class=text><p>yes</div>",
            "T yes",
        ),
        (
            "<p>Run<pre>go() <span class=hljs-comment># twice</span></pre>",
            "Run go() # twice",
        ),
        ("<p>one<h2 class=section-header>Part two</h2><p>two", "one Part two two"),
        ("<article><table><tr class=header><th>Year<tr><td>1999</table>", "Year 1999"),
        ("<div class=ad>nothing else</div><article></article>", ""),
        ("1 < 2 </div></p> and <b", "1 < 2 and"),
        pytest.param("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep", id="deep"),
        pytest.param("a&#" + "9" * 5000 + ";b", "a\ufffdb", id="absurd reference"),
    ],
)
def test_extracts_main_text_without_template(source, text):
    assert main_text(PageParser().parse(source), {}) == text


def test_summary_next_to_headline_is_not_mistaken_for_article():
    title = generate_prose(1, 7)
    summary = generate_prose(2, 23)
    body = generate_prose(3, 70).replace("\n", " ")
    source = f"<div class=top><h1>{title}</h1><p>{summary}</div><div class=rest><p>{body}</div>"
    text = main_text(PageParser().parse(source), {})
    assert text.startswith(title) and text.endswith(body)


@pytest.mark.parametrize(
    "layout",
    [
        "<h1>T</h1><div class=a><p>{long}</div><div class=b><p>{short}</div>",
        "<h1>T</h1><div class=a><p>{short}</div><h2>{more}</h2><div class=b><p>{long}</div>",
        "<h1>T</h1><div class=w><div><p>{long}</div><div><section><p>{short}</section></div></div>",
        "<div class=z><p>no</div><h1>T</h1><div class=a><p>{long}</div><div class=c>no</div>"
        "<div class=b><p>{short}</div><div class=comments><p>no</div><div><ul><li><p>no</ul></div>",
    ],
)
def test_extracts_full_body_split_across_containers(layout):
    texts = {
        "long": " ".join(["first"] * 100),
        "short": " ".join(["other"] * 66),
        "more": "More",
    }
    expected = ["T", *(texts[name] for name in re.findall("{(.*?)}", layout))]
    assert main_text(PageParser().parse(layout.format(**texts)), {}) == " ".join(
        expected
    )


def test_unordered_and_crossing_classes_are_invalid():
    members = {1: "ABC", 2: "xy"}
    classes = {
        ord(name): TemplateToken(ord(name), class_id, rank, len(names), 5, 0, 0)
        for class_id, names in members.items()
        for rank, name in enumerate(names)
    }

    def check(tokens):
        return check_nesting(list(map(ord, tokens)), classes)

    assert check("A.xy.xyBC") == {1: (True, None), 2: (True, 1)}
    assert check("AxByC") == {1: (True, None), 2: (False, 1)}
    assert [valid for valid, _ in check("ACBxy").values()] == [False, True]


def test_handles_null_malformed_and_very_long_pages(spark):
    paragraphs = [generate_prose(n, 20) for n in range(5000)]
    rows = [
        (0, None, "<p>hostless"),
        (1, "not a url", None),
        (2, "//a.test", "<p>".join(paragraphs)),
    ]
    rows += [(3 + i, "//b.test", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    texts = collect_texts(extract_main_text(table(spark, rows, PAGES_SCHEMA)))
    assert texts[:7] == ["hostless", "", " ".join(paragraphs), "", "", "", ""]


@pytest.mark.parametrize("hints", [True, False])
def test_text_extracted_from_supplied_pages_matches_article_element(
    spark, supplied, hints
):
    pages = pq.read_table(f"{supplied('sf0.01')}/pages.parquet").sort_by("page_id")
    articles = (
        re.split("</?article>", source)[1] for source in pages["html"].to_pylist()
    )
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    no_hint_settings = TemplateSettings(hints=False)
    actual_df = (
        queries.page_texts(spark, supplied("sf0.01"))
        if hints
        else extract_main_text(
            queries.read_pages(spark, supplied("sf0.01")), deduction=no_hint_settings
        )
    )
    assert collect_texts(actual_df) == expected
