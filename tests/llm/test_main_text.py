"""Test main text extraction on synthetic web pages."""

import html
import re
import time

import pytest

from keepline.llm.jobs import page_articles
from keepline.llm.main_text import LineBlockRules, extract_main_text
from keepline.runtime import create_local_dataframe
from tests.llm.corpus import sort_rows, prose, collect_sorted_rows
from tests.support import read_arrow_table

extract = LineBlockRules().extract

BLOCKS = [
    "A title",
    *(
        " ".join(prose(seed, n_words).split())
        for seed, n_words in enumerate((60, 1, 2, 1, 1, 45, 2))
    ),
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
TEXT = "\n".join(BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(8))
    + "</ul>"
)
BOILERPLATE_HTML = f"<p>{prose(20, 200)}</p><p>{prose(21, 200)}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{LINKS}</nav><article>{BODY}</article><footer>&copy; Site</footer>",
        f"<div>We use cookies</div><main>{BODY}</main><aside>{BOILERPLATE_HTML}</aside><div>Imprint</div>",
        f"<div>{LINKS}</div><div>Buy two!</div><div>{BODY}</div><div><p>About us</p>{LINKS}<p>Imprint</p></div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<td>Weather: fine</table>",
        f"<body>{LINKS}{BODY}{LINKS}Imprint</body>",
        f'<div class="page has-sidebar"><div>{BODY}</div><div id="userComments">{BOILERPLATE_HTML}</div></div>',
        f'<article>{BODY}<section class="comments"><article>{BOILERPLATE_HTML}</article></section></article>',
        f"<article><p>A teaser.</p></article><article>{BODY}</article><article><p>Another.</p></article>",
        f"<div>{BODY}</div><article><h2>Next</h2><p>A teaser.</p></article>",
        f"<form><input name=q><article>{BODY}<form><label>Mail</label><button>Go</button></form></article></form>",
        f"<article>{BODY.replace('</p>', '</p><div class=ad>Buy</div><span hidden>x</span>')}</article>",
        f"<ARTICLE><header><h1><a href=/>{BLOCKS[0]}</a></h1></header>{'<P>'.join(['', *BLOCKS[1:]])}",
        f'<script>"<article>"</script><!-- <p>old</p> --><style>p{{}}</style><div title="a > b">{BODY}</div>',
        f"<div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div><div role=contentinfo>{BOILERPLATE_HTML}</div>",
        f"<div>{LINKS}</div><h1>{BLOCKS[0]}</h1><div>{'<br>'.join(BLOCKS[1:])}</div><div>Imprint</div>",
    ],
    ids=lambda page: page[:20],
)
def test_extracts_article_from_various_layouts(page):
    assert extract(page) == TEXT


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content-sidebar-wrap"><div>{BODY}</div><div class="sidebar">{BOILERPLATE_HTML}</div></div><p>Imprint',
        f'<div id="nav-offset"><article class="post comments-open">{BODY}<div class="comments">{BOILERPLATE_HTML}</div>',
        f'<form id="page"><div>{LINKS}</div><div>{BODY}</div><footer>{BOILERPLATE_HTML}</footer></form>',
        f'<div class="header"><h1>Site</h1></div><div class="ad-free"><article>{BODY}</article></div>',
    ],
    ids=lambda page: page[:20],
)
def test_extracts_article_inside_boilerplate_like_wrapper(page):
    assert extract(page) == TEXT


@pytest.mark.parametrize(
    "furniture",
    [
        '<div class="header"><h1>Site</h1></div>',
        f"<aside><h1>More</h1>{BOILERPLATE_HTML}</aside>",
        f"<div hidden><h1>Draft</h1>{BOILERPLATE_HTML}</div>",
    ],
    ids=lambda page: page[:20],
)
def test_removes_boilerplate_containing_title(furniture):
    assert extract(f"{furniture}<div>{BODY.replace('h1', 'h2')}</div>") == TEXT
    assert extract(furniture) == ""


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{BODY}</div><div><h3>Comments</h3>{BOILERPLATE_HTML}</div>",
        f"<main><div>{BODY}</div><section><h2>Related <b>articles</b></h2>{BOILERPLATE_HTML}</section></main>",
        f"<article>{BODY}<h3>12 comments</h3>{BOILERPLATE_HTML}<article>{BOILERPLATE_HTML}</article></article>",
        f"{BODY}<h4>Leave a Reply:</h4>{BOILERPLATE_HTML}",
    ],
    ids=lambda page: page[:20],
)
def test_detects_comments_and_teasers_by_heading(page):
    assert extract(page) == TEXT


def test_comments_chapter_or_byline_comment_count_does_not_truncate_article():
    chapter = "<section><h2>Comments</h2><p>They start with a hash.</p></section>"
    assert (
        extract(f"<article>{BODY}{chapter}</article>")
        == f"{TEXT}\nComments\nThey start with a hash."
    )
    assert extract(f"<article><h6>3 comments</h6>{BODY}</article>").endswith(TEXT)


def test_entities_are_decoded_once_and_inline_tags_do_not_split_text():
    page = "<article><p> A&amp;B\n\t&lt;p&gt; &amp;lt; caf&#233; un<b>bro</b>ken <a href=x>link</a>. 1 < 2 </p>"
    assert extract(page) == "A&B <p> &lt; café unbroken link. 1 < 2"


def test_keeps_text_but_drops_link_list_between_dense_blocks():
    page = f"<div>{BODY}</div><div><p>Short</p><p>aside</p></div><div>{LINKS}</div><div>{BODY}</div><div>End</div>"
    assert extract(page) == f"{TEXT}\nShort\naside\n{TEXT}"


def make_paragraph(n_chars):
    return " ".join(prose(n_chars, n_chars).split())[:n_chars].strip()


@pytest.mark.parametrize("title", [[], ["A title"]])
@pytest.mark.parametrize(
    "section",
    [
        "<section><h2>{}</h2><p>{}</p></section>",
        "<div><h2>{}</h2><p>{}</p></div>",
        "<div><div><h2>{}</h2><p>{}</p></div></div>",
        "<section><section><h2>{}</h2><p>{}</p></section></section>",
    ],
)
def test_keeps_all_sections_of_unequal_length(section, title):
    parts = [
        ("Introduction", make_paragraph(300)),
        ("Findings", make_paragraph(2000)),
        ("Conclusion", make_paragraph(500)),
    ]
    body = "".join(
        [
            *(f"<h1>{line}</h1>" for line in title),
            *(section.format(*part) for part in parts),
        ]
    )
    blurb = f"<div><p>About us</p><p>{make_paragraph(200)}</p></div>"
    expected = "\n".join([*title, *(line for part in parts for line in part)])
    assert extract(body) == extract(f"{blurb}<div>{body}</div>{blurb}") == expected


@pytest.mark.parametrize(
    ("tag", "n_chars"),
    [("article", 1000), ("article", 20), ("main", 1000), ("div", 1000)],
)
def test_embedded_link_list_does_not_truncate_article(tag, n_chars):
    blocks = [
        make_paragraph(n_chars),
        make_paragraph(3000),
        make_paragraph(n_chars + 1),
    ]
    assert extract(
        f"<{tag}>{LINKS.join(f'<p>{block}</p>' for block in blocks)}</{tag}>"
    ) == "\n".join(blocks)


def test_keeps_title_before_byline_and_drops_dense_teaser():
    text = make_paragraph(2000)
    body = f"<h1>A title</h1><p>By the editors</p><div><h2>Findings</h2><p>{text}</p></div>"
    with_teaser = (
        f"<article>{body}</article><article><p>{make_paragraph(200)}</p></article>"
    )
    assert (
        extract(body)
        == extract(with_teaser)
        == f"A title\nBy the editors\nFindings\n{text}"
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script ",
        "<script>",
        "<div>",
        "</p>x",
        "<li>a",
        "<h1>",
    ],
)
def test_parses_malformed_html_in_linear_time(piece):
    start = time.process_time()
    extract(piece * 100_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_rows(spark):
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        "plain",
        "plain",
        f"<article>{BODY * 2000}</article>",
    ]
    expected = ["", "", "", "plain", "plain", "\n".join([TEXT] * 2000)]
    pages_df = create_local_dataframe(
        spark,
        [(None, page, "mine") for page in pages],
        "page_id bigint, html string, text string",
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df), "html", "text"
    ) == sort_rows(zip(pages, expected, strict=True))
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_job_extracts_article_element_from_each_page(spark, medium_dir):
    expected = []
    for page in read_arrow_table(medium_dir, "pages").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_articles(spark, medium_dir), "*") == sort_rows(
        expected
    )
