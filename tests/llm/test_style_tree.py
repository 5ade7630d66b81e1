import html
import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    generate_text,
    read,
    with_conflicting_columns,
)
from tillhouse.llm.page_tree import parse_page
from tillhouse.llm.queries import page_texts
from tillhouse.llm.style_tree import extract_main_text

MARKUP_FRAGMENTS = [
    "<a href>",
    *"<p> </p> <div> </div> <li> <svg> <!-- <![x < &#x110000; </body> x".split(),
]


def pages(spark, rows):
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def texts(spark, rows, **options):
    return [
        row.text
        for row in extract_main_text(pages(spark, rows), **options)
        .orderBy("page_id")
        .collect()
    ]


def make_non_semantic_page(n):
    """Build a page whose tags and classes do not distinguish content from boilerplate."""
    return (
        f"<div class=a1><h1>The Site</h1><a href=/>{generate_text(-n, 2)}</a></div><div class=a2>{generate_text(900, 200)}</div>"
        f"<div class=a3 id=item-{n}><h1>{generate_text(n + 100, 5)}</h1><div class=a4><p>{generate_text(n)}<p>Thanks."
        f"<div class=a5>Read {n} times. Tell a friend.</div><ul><li>{generate_text(n + 200, 4)}</ul></div></div>"
        f"<div class=a6><div class=a7><p>{generate_text(n + 300, 12)}</div></div><div>Founded in 19{n:02}</div>"
    )


def test_detects_site_template_from_entropy_alone(spark_in_pieces):
    rows = [
        (f"https://user@Site.example:{n + 1}/x", make_non_semantic_page(n))
        for n in range(12)
    ]
    boilerplate_page = (
        "//site.example/none",
        f"<div class=a2>{generate_text(900, 200)}</div>",
    )
    other_host_page = ("http://other.example", boilerplate_page[1])
    articles = [
        f"{generate_text(n + 100, 5)} {generate_text(n)} Thanks. {generate_text(n + 200, 4)}"
        for n in range(12)
    ]
    assert texts(
        spark_in_pieces, [*rows, boilerplate_page, other_host_page], trust_markup=False
    ) == [*articles, "", generate_text(900, 200)]


def test_uses_semantic_markup_for_single_page_host(spark):
    page = (
        "<title>t</title><body class=has-sidebar><form><header><h1>Site</h1></header><nav>Home</nav>"
        "<div id=cookieNotice>Accept</div><main><article><header><h1>A&nbsp;title</h1>By someone</header>"
        "<p>One <b>bo</b>ld\n\tword &amp; <a href=/>a link</a><br>more<script>var p='</p>'</script><p hidden>no</p>"
        "<div class='ad wide'>Buy</div><table><tr><td>1<td>2</table><p>&#8364;&lt;b&gt;<form><p>Mail</form></article>"
        f"<section class=comments><article><p>{generate_text(1)}</article></section></main><aside>{generate_text(2)}</aside>"
        "<footer>Legal</footer></form>"
    )
    assert texts(spark, [("http://a.example", page)]) == [
        "A title One bold word & a link more 1 2 €<b>"
    ]


def test_handles_edge_case_pages(spark):
    long_page = "<p>" + generate_text(1, 200_000)
    duplicate_page = (
        "http://copies.example",
        f"<div>Menu</div><div><p>{generate_text(2)}</div>",
    )
    rows = [
        (None, None),
        ("", ""),
        ("x", "just text"),
        ("y", long_page),
        ("z", "<div>" * 3000 + "deep"),
    ]
    rows += [
        duplicate_page,
        duplicate_page,
        ("http://menu.example", "<nav>Home</nav><footer>Legal</footer>"),
    ]
    result = (
        extract_main_text(with_conflicting_columns(pages(spark, rows)))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "",
        "",
        "just text",
        long_page[3:],
        "deep",
        generate_text(2),
        generate_text(2),
        "",
    ]
    assert all(row[name] == "mine" for row in result for name in CONFLICTING_COLUMNS)


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=20))
def test_parses_arbitrary_markup(fragments):
    tree = parse_page("host", "".join(fragments))
    assert all(node.parent < index for index, node in enumerate(tree.nodes))


def test_sample_page_text_matches_article_element(spark, data_root):
    result = {
        row.page_id: (row.text, row.n_chars)
        for row in page_texts(spark, f"{data_root}/sf0.01").collect()
    }
    for page in read(f"{data_root}/sf0.01", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert result[page["page_id"]] == (text, len(text))
