"""Test that full articles are extracted without boilerplate, with or without semantic markup."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import urlparse

import pytest

from spokecast.llm import page_templates, queries
from spokecast.llm.html_tokens import tokenise
from spokecast.llm.page_slots import ClassMember
from spokecast.llm.page_templates import (
    find_invalid_classes,
    find_equivalence_classes,
    extract_main_text,
    parse_pages,
)
from tests.llm.corpus import prose, table, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav><a>Home</a></nav></header><div class="cookie-notice">We bake.</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{noise}</div></article>
        <section id="comments">{comments}</section><form><label>Name</label></form></main>
        <aside>{noise}</aside><footer>{noise}</footer>""",
    "meaningless-names": """<div class="w"><div class="a"><a>Home</a> <a>{noise}</a></div><div class="b">{noise}</div>
        <div class="c"><h1>{title}</h1>{body}<p class="z">Tell all your friends.</p>
        <div class="d">{comments}</div></div>
        <div class="e">Made with care. {noise}</div></div>""",
    "no-names": "<div>{noise}</div><div><h1>{title}</h1></div><div>{body}</div><div>{noise}</div>",
    "tables": "<table><tr><td><a>Home</a><br>{noise}<td><h1>{title}</h1>{body}<tr><td>{noise}</table>",
    "wrapped": """<form><div class="layout-with-sidebar"><div class="post"><h1>{title}</h1>{body}</div>
        <div class="sidebar">{noise}</div></div></form>""",
    "blocks": """<div class="top">{noise}</div><div class="story"><h1>{title}</h1>{boxed}</div>
        <div class="after">{comments}</div>""",
}


def make_page(layout, page_num):
    """Return a page's HTML and article text. Many articles share a first paragraph, which still counts as content."""
    paragraphs = [
        prose(page_num % 2, 20),
        *(prose(f"{page_num} {i}", 40) for i in range(1 + page_num % 4)),
    ]
    comment_template = '<div class="r"><div class="u">{}</div><p>{}</p></div>'
    html = LAYOUTS[layout].format(
        title=f"Title {page_num}",
        body="".join(
            f"<p>{paragraph}" + "</p>" * (i % 2)
            for i, paragraph in enumerate(paragraphs)
        ),
        boxed="".join(
            f'<div class="text"><p>{paragraph}</p></div>' for paragraph in paragraphs
        ),
        noise=prose(f"noise {page_num}", 12),
        comments="".join(
            comment_template.format(prose(i, 1), prose(f"{i} {page_num}", 25))
            for i in range(page_num % 5)
        ),
    )
    return html, "\n".join([f"Title {page_num}", *paragraphs])


def extract_texts(spark, rows):
    pages_df = add_conflicting_columns(
        table(spark, [(page_id, *row) for page_id, row in enumerate(rows)], PAGE_SCHEMA)
    )
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a\n <b>b</b>c&nbsp;&amp;amp; &#x41;<br>d<p>1 < 2",
            ["a bc &amp; A", "d", "1 < 2"],
        ),
        (
            '<script>x="</p>"</script><!-- <p>no --><P title="a>b">yes</P><style>p{}',
            ["yes"],
        ),
        ("<ul><li>a<li>b</ul></div></b>c", ["a", "b", "c"]),
        ('<p>a<span class="ad">buy</span> b<i hidden>c</i><svg/> d', ["a b d"]),
        ("<div>" * 20_000 + "deep" + '<a "' * 20_000, ["deep"]),
    ],
    ids=["references", "scripts", "unclosed", "hidden", "hostile"],
)
def test_tokenise_parses_html_like_a_browser(html, texts):
    assert list(filter(None, tokenise(html).texts)) == texts


@pytest.mark.parametrize(
    "tokens, broken",
    [
        ([1, 3, 4, 3, 4, 2], set()),
        ([1, 4, 3, 2], {3}),
        ([1, 3, 2, 4], {3}),
        ([3, 1, 4, 2], {3}),
    ],
)
def test_equivalence_class_must_be_ordered_and_nested_in_more_frequent_classes(
    tokens, broken
):
    outer = ClassMember(1, 0, 2, 10, True)
    inner = ClassMember(3, 0, 2, 5, False)
    members = {
        1: outer,
        2: outer._replace(place=1),
        3: inner,
        4: inner._replace(place=1),
    }
    assert find_invalid_classes(tokens, members) == broken


@pytest.mark.parametrize("broadcast_entries", [10**6, 0], ids=["broadcast", "joined"])
def test_removes_template_for_every_host(spark, monkeypatch, broadcast_entries):
    monkeypatch.setattr(page_templates, "_BROADCAST_ENTRIES", broadcast_entries)
    pages = [
        (f"https://{layout}.example/{n}", *make_page(layout, n))
        for layout in LAYOUTS
        for n in range(20)
    ]
    assert extract_texts(spark, [row[:2] for row in pages]) == [row[2] for row in pages]


def make_page_with_class(page_num, css_class):
    html, article = make_page("meaningless-names", page_num)
    return html.replace('class="c"', f'class="{css_class}"'), article


def assert_extracts_articles_for_host(spark, pages):
    rows = [
        (f"https://large.example/{page_num}", html)
        for page_num, (html, _) in enumerate(pages)
    ]
    assert extract_texts(spark, rows) == [article for _, article in pages]


@pytest.mark.parametrize("broadcast_entries", [10**6, 0], ids=["broadcast", "joined"])
def test_infers_layout_used_by_one_percent_of_pages(
    spark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(page_templates, "_BROADCAST_ENTRIES", broadcast_entries)
    assert_extracts_articles_for_host(
        spark, [make_page_with_class(n, "k" if n < 10 else "c") for n in range(1000)]
    )


def test_handles_host_with_only_rare_layouts(spark):
    assert_extracts_articles_for_host(
        spark, [make_page_with_class(n, f"k{n // 10}") for n in range(500)]
    )


def test_extracts_articles_from_one_off_layouts_and_duplicates_in_large_host(spark):
    template = '<div class="w"><div class="a"></div><div class="b">{0}</div>{1}<div class="e">{0}</div></div>'
    pages = [make_page_with_class(n, "c") for n in range(200)]
    long_text = prose("long", 400)
    for tag in ("article", "section"):
        text = prose(tag, 80)
        pages.append(
            (
                template.format(
                    prose(tag, 12), f"<{tag}><h1>A</h1><p>{text}</p></{tag}>"
                ),
                f"A\n{text}",
            )
        )
    html, article = make_page_with_class(200, "c")
    pages.append(
        (
            html.replace(
                '<p class="z">', f'<div class="box">{long_text}</div><p class="z">'
            ),
            f"{article}\n{long_text}",
        )
    )
    html, article = make_page_with_class(201, "c")
    pages.append(
        (
            html.replace(
                '<div class="e">', f'<div class="x">{long_text}</div><div class="e">'
            ),
            article,
        )
    )
    html, article = make_page_with_class(220, "c")
    pages += [
        (
            html.replace('<p class="z">', '<pre>quoted</pre><p class="z">'),
            f"{article}\nquoted",
        )
    ] * 3
    pages += [
        (
            template.format("", f'<div class="k"><h1>B</h1><p>{long_text}</p></div>'),
            f"B\n{long_text}",
        )
    ] * 3
    assert_extracts_articles_for_host(spark, pages)


def test_handles_single_page_hosts_duplicates_and_malformed_pages(spark):
    long_text = prose(1, 200_000)
    pages = [
        (f"http://lone-{layout}.example", *make_page(layout, 3))
        for layout in ("semantic", "wrapped", "blocks")
    ]
    pages += [("http://copies.example", *make_page("semantic", 0))] * 4
    pages += [
        ("http://short.example", "<article><h1>A</h1><p>b</p></article>", "A\nb")
    ] * 4
    pages += [
        (None, None, ""),
        ("::", "", ""),
        (None, "plain text", "plain text"),
        ("x", f"<p>{long_text}", long_text),
    ]
    assert extract_texts(spark, [row[:2] for row in pages]) == [row[2] for row in pages]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = table(spark, [(None, "u", "<p>a"), (None, "u", "<p>a")], PAGE_SCHEMA)
    assert extract_main_text(pages_df).collect() == [(None, "u", "a")] * 2
    assert extract_main_text(pages_df.limit(0)).count() == 0


ARTICLE_MARKUP_CASES = {
    "wrapper-name": (
        '<div class="content-sidebar-wrap"><article><h1>{0}</h1><p>{1}<p>{2}</article></div>',
        (),
    ),
    "furniture-name": ('<div class="sidebar"><h1>{0}</h1><p>{1}<p>{2}</div>', ()),
    "state-name": (
        '<article class="post comments-open"><h1>{0}</h1><p>{1}<p>{2}</article>',
        (),
    ),
    "section-name": (
        '<article><h1>{0}</h1><p>{1}<section id="related-work"><p>{2}</section></article>',
        (),
    ),
    "closing-box": ("<article><h1>{0}</h1><p>{1}<div>{2}</div></article>", ()),
    "closing-table": (
        "<article><h1>{0}</h1><p>{1}<table><tr><td>Sum<td>{2}</table></article>",
        ("Sum",),
    ),
    "standing-heading": (
        "<article><h1>{0}</h1><p>{1}<h2>Conclusion</h2><p>{2}</article>",
        ("Conclusion",),
    ),
}


def make_page_with_boilerplate(page_num, markup, static_texts):
    title = f"Title {page_num}"
    first_paragraph = prose(f"first {page_num}", 90)
    last_paragraph = prose(f"last {page_num}", 20)
    header = f'<div class="t">{prose(page_num, 8)}</div>'
    footer = f'<div class="u">{prose("terms", 150)}</div>'
    return header + markup.format(
        title, first_paragraph, last_paragraph
    ) + footer, "\n".join([title, first_paragraph, *static_texts, last_paragraph])


def test_keeps_full_article_despite_misleading_names_trailing_blocks_and_static_headings(
    spark,
):
    pages = [
        (f"//{host}/{n}", *make_page_with_boilerplate(n, *ARTICLE_MARKUP_CASES[host]))
        for host in ARTICLE_MARKUP_CASES
        for n in range(20)
    ]
    assert extract_texts(spark, [row[:2] for row in pages]) == [row[2] for row in pages]


def test_extracts_articles_from_near_duplicates_regardless_of_host_size(spark):
    pages = []
    for n_words in (12, 300):
        body = prose("copied", n_words)
        duplicate_template = f'<article class="longform"><h1>Copied</h1><p>{body}</p></article><div class="t">Served {{}}</div>'
        for host_size in (3, 10, 60, 61):
            host_pages = [
                (duplicate_template.format(n), f"Copied\n{body}") for n in range(3)
            ] + [make_page("blocks", n) for n in range(host_size - 3)]
            pages += [
                (f"//host-{n_words}-{host_size}/{n}", *row)
                for n, row in enumerate(host_pages)
            ]
    assert extract_texts(spark, [row[:2] for row in pages]) == [row[2] for row in pages]


def test_duplicate_rows_form_no_template_and_ties_resolve_to_first_slot(spark):
    pages_df = table(
        spark,
        [(1, "//tie/1", '<div class="a">one</div><div class="b">two</div>')] * 5,
        PAGE_SCHEMA,
    )
    assert find_equivalence_classes(
        page_templates.deduplicate_pages(parse_pages(pages_df)), min_pages=2
    ).isEmpty()
    assert [row.text for row in extract_main_text(pages_df).collect()] == ["one"] * 5


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    rows = [
        (n, f"//{layout}/{n}", make_page(layout, n)[0])
        for layout in LAYOUTS
        for n in range(12)
    ]
    expected = defaultdict(set)
    actual = defaultdict(set)
    for layout in LAYOUTS:
        streams = [tokenise(make_page(layout, n)[0]).tokens for n in range(12)]
        for token in set().union(*streams):
            if (
                sum(
                    map(
                        bool, vector := tuple(stream.count(token) for stream in streams)
                    )
                )
                >= 3
            ):
                expected[layout, vector].add((layout, token))
    for row in find_equivalence_classes(
        parse_pages(table(spark, rows, PAGE_SCHEMA)), min_pages=3
    ).collect():
        actual[row.host, row.leader].add((row.host, row.token))
    assert set(map(frozenset, actual.values())) == {
        frozenset(members) for members in expected.values() if len(members) > 1
    }


class ArticleParser(HTMLParser):
    """Reference parser that extracts the text blocks of a page's ``article`` element with the standard library."""

    def __init__(self, html):
        super().__init__()
        self.inside, self.blocks = False, [""]
        self.feed(html)
        self.text = "\n".join(
            filter(None, (" ".join(block.split()) for block in self.blocks))
        )

    def handle_starttag(self, tag, attributes):
        self.inside |= tag == "article"
        self.blocks += [""] * (tag in ("h1", "p", "br"))

    def handle_endtag(self, tag):
        self.inside &= tag != "article"

    def handle_data(self, data):
        self.blocks[-1] += data * self.inside


def test_sample_pages_match_reference_parser(spark, medium_dir):
    pages = sorted(queries.read_corpus_table(spark, medium_dir, "pages").collect())
    texts = [ArticleParser(row.html).text for row in pages]
    expected = [
        (row.page_id, row.url, text, len(text)) for row, text in zip(pages, texts)
    ]
    assert sorted(queries.page_texts(spark, medium_dir).collect()) == expected


def test_sample_pages_without_semantic_markup_require_template_inference(
    spark, medium_dir
):
    pages_by_host = defaultdict(list)
    for row in queries.read_corpus_table(spark, medium_dir, "pages").collect():
        pages_by_host[urlparse(row.url).netloc].append(row)
    pages = [
        row
        for host_pages in pages_by_host.values()
        if len(host_pages) >= 3
        for row in host_pages
    ]
    boilerplate = f'<body><div class="x">{prose("terms", 400)}</div>'
    stripped_html = [
        re.sub(r"<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>", row.html)
        for row in pages
    ]
    pages_df = table(
        spark,
        [
            (*row[:2], html.replace("<body>", boilerplate))
            for row, html in zip(pages, stripped_html)
        ],
        PAGE_SCHEMA,
    )
    expected = {(*row[:2], ArticleParser(row.html).text) for row in pages}
    assert set(map(tuple, extract_main_text(pages_df).collect())) == expected
    assert (
        len(
            expected
            - set(map(tuple, extract_main_text(pages_df, min_pages=10**9).collect()))
        )
        > len(expected) / 4
    )
