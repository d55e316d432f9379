"""Test exact article extraction from synthetic sites, with and without semantic markup."""

import pytest

from quayside.llm.extraction import extract_main_text, main_text
from quayside.llm.markup import Page
from quayside.llm.templates import infer_templates, build_class_tree
from tests.compare import assert_rows
from tests.llm.samples import prose

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOTICE = prose("notice", 200)
SHARED = prose("shared", 15)

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><div class="ad">{advert}</div>
        <article><h1>{title}</h1>{body}<form>Sign up</form></article><aside>{advert}</aside>
        <section id="comments"><p>{comment}</p></section><footer>{notice}</footer>""",
    "nameless": """<div>{notice}</div><div>{links}</div><div><h1>{title}</h1>{body}
        <p>Tell your friends</p>{offer}</div><div class="k">{advert}</div>""",
    "obscure": """<div class="a1"><div class="q">{notice}</div><h1>{title}</h1>
        <div class="t{number} u{number}">{body}<ul>{links}</ul></div>
        <div class="z"><div><p>{comment}</p></div></div></div>""",
    "tables": """<table><tr><td class=l>{links}<td class=m><h1>{title}</h1>{body}
        <tr><td class=b>{notice}</table>""",
}


def site(layout: str, count: int) -> list[tuple[str, str, str]]:
    """Generate (URL, HTML, article text) per page. Some articles are tiny, some share a passage."""
    pages = []
    for index in range(count):
        title = prose(f"{layout} title {index}", 4)
        paragraphs = [prose(f"{layout} {index} {n}", 40) for n in range(index % 5)] or [
            "Short."
        ]
        paragraphs += [SHARED, SHARED.upper()] if index % 3 == 1 else []
        body = LAYOUTS[layout].format(
            number=index,
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            links="".join(
                f'<li><a href="/{n}">{prose(index + n / 9, 3)}</a>' for n in range(4)
            ),
            advert=prose(f"advert {index}", 25),
            comment=prose(f"comment {index}", 30),
            notice=NOTICE,
            offer=(
                "<div class='o'><p>Half price this week</p></div>" if index % 2 else ""
            ),
        )
        url = f"https://{layout.upper() if index % 2 else layout}.example:80/{index}"
        pages.append(
            (url, f"<html><body>{body}</body></html>", "\n".join([title, *paragraphs]))
        )
    return pages


def test_extracts_exact_article_text_from_all_layouts(table):
    pages = [page for layout in LAYOUTS for page in site(layout, 12)]
    pages_df = table(
        [(i, url, html) for i, (url, html, _) in enumerate(pages)], PAGE_SCHEMA
    )
    expected = [(i, article) for i, (*_, article) in enumerate(pages)]
    assert_rows(extract_main_text(pages_df).select("page_id", "text"), expected)


def test_removing_unlabeled_boilerplate_requires_template(table):
    *train_pages, (url, html, article) = site("nameless", 11)
    assert main_text(Page(html), set(), {}) != article
    templates = infer_templates(
        table([(0, *page[:2]) for page in train_pages], PAGE_SCHEMA)
    )
    unseen_df = table([(1, url, html)], PAGE_SCHEMA)
    assert extract_main_text(unseen_df, templates).first().text == article


def test_class_tree_nests_classes_and_splits_spurious_class():
    def make_class(*pairs):
        return [{"token": token, "parent": parent} for token, parent in pairs]

    classes = [
        make_class(("page", None), ("motto", "item")),
        make_class(("item", "page")),
        make_class(("box", "page")),
        make_class(("in item", "item"), ("in box", "box")),
    ]
    nodes = {
        path: [member["token"] for member in node]
        for path, node in build_class_tree(classes).items()
    }
    assert nodes == {
        (0,): ["page", "motto"],
        (0, 1): ["item"],
        (0, 2): ["box"],
        (0, 1, 3): ["in item"],
        (0, 2, 3): ["in box"],
    }


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a &amp;lt; &#233;&#x1F642;\n\t<b>b</b>c&nbsp;d </p>", "a &lt; é🙂 bc d"),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><P>yes',
            "yes",
        ),
        ("<p>a<!-- <p>no --> b<p><b>c<br><p>d</i></div> e < f", "a b\nc\nd e < f"),
        (
            '<p title="a > b">x<span hidden>no</span><svg><text>no</text></svg><svg/>y',
            "xy",
        ),
        (
            "<div><p>a<noscript><p>no</p></noscript>b<button>never closed</p><p>c</div>",
            "ab\nc",
        ),
        (
            "<article><header><h1>T</h1><p>me</p></header><ul><li>a<li>b</ul></article>",
            "T\na\nb",
        ),
        (
            "<article><p>story</p><article><p>a longer reply</p></article></article>",
            "story",
        ),
        (
            "<div><section><p>one</p></section><section><p>two</p></section></div>",
            "one\ntwo",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>text</p></div></form>',
            "T\ntext",
        ),
        ('<article><p><a href="/">only a link</a></p></article>', "only a link"),
        (
            '<nav>menu</nav><div class="cookieBanner">notice</div><article></article>',
            "",
        ),
        (
            "<div>" * 5000 + "deep &#" + "9" * 5000 + "; <a href='",
            "deep \N{REPLACEMENT CHARACTER}",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_template(html, text):
    assert main_text(Page(html), set(), {}) == text


def test_handles_edge_case_rows(table):
    paragraphs = [prose(seed, 5) for seed in range(20_000)]
    cases = [
        ((1, "https://a.example/", None), ""),
        ((2, None, ""), ""),
        ((None, "no address", "plain text"), "plain text"),
        (
            (4, "//b.example", "<p>".join(["<article>", *paragraphs])),
            "\n".join(paragraphs),
        ),
        *[((5, "https://c.example/", "<h1>Only</h1><p>story</p>"), "Only\nstory")] * 4,
    ]
    extracted_df = extract_main_text(table([row for row, _ in cases], PAGE_SCHEMA))
    assert_rows(extracted_df, [(*row, text) for row, text in cases])
