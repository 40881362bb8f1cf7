"""Test article extraction from markup, with a fallback to text heuristics for unmarked pages."""

import pytest

from crewledger.llm.main_text import extract_main_text, main_text
from tests.support import make_df, collect_sorted_rows

ENGLISH_PARAGRAPH = (
    "The council met on a wet evening to decide what should be done with the old mill, which has "
    "stood empty by the river for as long as most of the people in the town can remember."
)
GERMAN_PARAGRAPH = (
    "Die Mühle soll nach dem Willen der Mehrheit zu einem Museum werden, und die Arbeiten an dem "
    "Dach beginnen im Herbst, wenn das Wetter es zulässt und das Geld von der Stadt kommt."
)
MEDIUM_PARAGRAPH = (
    "It is not yet known who will pay for the work on the wheel and on the weir."
)
KEYWORDS = "mill museum council river roof funding heritage tourism planning autumn weather vote"
LINKS = '<div><a href="/">Home</a> | <a href="/news">News</a> | <a href="/sport">Sport</a></div>'


def to_html_paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            LINKS
            + to_html_paragraphs(ENGLISH_PARAGRAPH, "She agreed.", GERMAN_PARAGRAPH)
            + LINKS,
            [ENGLISH_PARAGRAPH, "She agreed.", GERMAN_PARAGRAPH],
        ),
        (
            to_html_paragraphs(ENGLISH_PARAGRAPH, "Back to top") + LINKS,
            [ENGLISH_PARAGRAPH],
        ),
        (
            LINKS
            + to_html_paragraphs("Log in", MEDIUM_PARAGRAPH)
            + LINKS
            + to_html_paragraphs(ENGLISH_PARAGRAPH),
            [ENGLISH_PARAGRAPH],
        ),
        (
            to_html_paragraphs(ENGLISH_PARAGRAPH, "Costs", MEDIUM_PARAGRAPH) + LINKS,
            [ENGLISH_PARAGRAPH, "Costs", MEDIUM_PARAGRAPH],
        ),
        (
            f"{LINKS}<h1>Mill saved</h1>{to_html_paragraphs('Yes.', ENGLISH_PARAGRAPH)}",
            ["Mill saved", "Yes.", ENGLISH_PARAGRAPH],
        ),
        (
            to_html_paragraphs(ENGLISH_PARAGRAPH, KEYWORDS, GERMAN_PARAGRAPH),
            [ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH],
        ),
        (
            to_html_paragraphs(
                f"<a href='/more'>{ENGLISH_PARAGRAPH}</a>", GERMAN_PARAGRAPH
            ),
            [GERMAN_PARAGRAPH],
        ),
    ],
)
def test_extracts_text_from_pages_without_landmarks(html, expected):
    assert main_text(html).split("\n") == expected


def test_removes_boilerplate_around_marked_article():
    html = f"""<!DOCTYPE html><html><head><title>{ENGLISH_PARAGRAPH}</title><style>p {{ margin: 0 }}</style>
        <script>document.write("</p><p>{ENGLISH_PARAGRAPH}")</script></head><body class="has-sidebar">
        <header><h1>The Gazette</h1></header><nav>{LINKS}</nav>
        <div id="cookie-notice">{ENGLISH_PARAGRAPH}</div><!-- {ENGLISH_PARAGRAPH} -->
        <main><article><h1>Mill saved</h1><p>Yes.<div class="ad-slot">{GERMAN_PARAGRAPH}</div>
        <p>{KEYWORDS}<span class="share">Share</span></p>{LINKS}<p>{ENGLISH_PARAGRAPH}</p>
        <form><label>{MEDIUM_PARAGRAPH}</label></form><p hidden>{GERMAN_PARAGRAPH}</p><p>The end</p></article>
        <section id="comments"><article><p>{GERMAN_PARAGRAPH}</p></article></section></main>
        <aside>{ENGLISH_PARAGRAPH}</aside><div>{GERMAN_PARAGRAPH}</div><footer>{ENGLISH_PARAGRAPH}</footer>"""
    assert main_text(html).split("\n") == [
        "Mill saved",
        "Yes.",
        KEYWORDS,
        ENGLISH_PARAGRAPH,
        "The end",
    ]


@pytest.mark.parametrize(
    "mark", ['class="entry-content"', 'id="main"', 'itemprop="articleBody"']
)
def test_detects_article_by_html_attribute(mark):
    assert (
        main_text(
            f"<p>Log in<div {mark}><p>Yes.<p>{ENGLISH_PARAGRAPH}</div><p>{GERMAN_PARAGRAPH}"
        )
        == f"Yes.\n{ENGLISH_PARAGRAPH}"
    )


def test_ignores_teaser_article():
    assert (
        main_text(
            f"<article>Next up</article>{LINKS}{to_html_paragraphs(ENGLISH_PARAGRAPH)}"
        )
        == ENGLISH_PARAGRAPH
    )


@pytest.mark.parametrize(
    "content, expected",
    [
        ("a &amp; b &lt;p&gt; &#233;&#x20AC;", "a & b <p> é€"),
        ("&amp;amp; &copy; &bogus;", "&amp; © &bogus;"),
        (" one\n\ttwo&nbsp; three ", "one two three"),
        ("un<b>bro</b>ken <i>words</i> <em>stay</em>", "unbroken words stay"),
        ("one<br>line<br> <br/>two", "one line\ntwo"),
        ("<p><b>never closed<br><p>next</P></i></div>", "never closed\nnext"),
        ("<p class=ad>buy<p>read<ul><li class=promo>buy<li>on</ul>", "read\non"),
        ("1 < 2 <![odd]> and &#" + "9" * 5000 + ";", "1 < 2 and �"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda text: text[:20],
)
def test_parses_markup_and_normalizes_whitespace(content, expected):
    assert main_text(f"<article>{content}</article>") == expected


def test_handles_null_empty_and_very_long_pages(spark):
    long_html = (
        f"<article>{to_html_paragraphs(*[ENGLISH_PARAGRAPH] * 10_000)}</article>"
    )
    pages = make_df(
        spark,
        enumerate([None, "", "<", LINKS, long_html]),
        page_id="bigint",
        html="string",
    )
    texts = [
        text for _, text in collect_sorted_rows(extract_main_text(pages).drop("html"))
    ]
    assert texts == ["", "", "", "", "\n".join([ENGLISH_PARAGRAPH] * 10_000)]
