"""Main-text extraction on small made-up pages."""

import pytest

from resalelens.llm.html_text import extract_text, main_text

PROSE = "The storm had passed by the time that we came to the harbour, and it was quiet on the quay. " * 3
PROSE = PROSE.strip()

CASES = {
    None: "", "": "", "just words": "just words", "<p>&lt;b&gt; in the open": "<b> in the open",
    "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Yes.</p></article><footer>by us</footer>": "A & B\n\nYes.",
    f"<article><p>{PROSE}<p>No.<div class='ad box'>Buy the best of the best now</div><p>x<br>y  \n z</article>": f"{PROSE}\n\nNo.\n\nx y z",
    f'<main><p>{PROSE}</p><section id="comments"><p>{PROSE}</p></section><form><p>Your name</p></form><p>End</p></main>': f"{PROSE}\n\nEnd",
    f"<div class=cookie-notice>{PROSE}</div><div><h2>Head</h2><p>{PROSE}</p><p>Short.</p></div><ul><li><a href=x>One</a><li><a href=y>Two</a></ul>": f"Head\n\n{PROSE}\n\nShort.",
    f'<script>var t="</p><article>";</script><!-- <p>no</p> --><article><p>a<b>b</b>c &eacute;&#233;&nbsp;d</p><style>p{{}}</style><aside>{PROSE}</aside></article>': "abc éé d",
    '<article><header><h1 title="a > b">Title</h1></header><p>if a < b then</p><p hidden': "Title\n\nif a < b then",
    f"<header><p>{PROSE}</p></header><article>only text": "only text",
    f'<body class="no-sidebar header-fixed"><div class="content-sidebar-wrap"><main id=search><article class="post tag-social"><p>{PROSE}</p></article></main>'
    f'<div class="sidebar"><p>{PROSE}</p></div></div>': PROSE,
    f'<div class="content-sidebar"><article><p>{PROSE}</p></article><div id="comments"><article><p>{PROSE}</p></article></div></div>': PROSE,
    f'<article><p>{PROSE}</p><article class="comment-body"><p>{PROSE}</p></article></article>': PROSE,
    f'<body class="content-sidebar"><div><p>{PROSE}</p></div>': PROSE,
}


@pytest.mark.parametrize("page", CASES)
def test_main_text(page):
    assert main_text(page) == CASES[page]


def test_every_page_has_a_row(spark):
    rows = [(k, "http://x", page, 1) for k, page in enumerate([*CASES, "<article>again", "<article>again", "<article>" + "<div>" * 3000 + "deep"])]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, n_chars int")
    got = {r["page_id"]: r for r in extract_text(pages).collect()}
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) and r["text"] == main_text(rows[i][2]) for i, r in got.items())
    assert got[len(rows) - 1]["text"] == "deep" and extract_text(pages.limit(0)).count() == 0


LANGUAGES = {  # made-up prose
    "en": "The ship left the harbour in the morning and sailed to the north with all of its crew on the deck. " * 3,
    "pt": "O navio saiu do porto de manhã e navegou para o norte com toda a tripulação no convés. " * 3,
    "ru": "Корабль вышел из гавани утром и поплыл на север со всей командой на палубе. " * 4,
    "zh": "船在早晨离开港口，带着全体船员向北航行。" * 12,
}
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/c>Contact</a></ul>"


@pytest.mark.parametrize("language", LANGUAGES)
def test_pages_without_an_article_tag(language):
    text = " ".join(LANGUAGES[language].split())
    assert main_text(f"<body>{MENU}<div><p>{text}</p><p>{text}</p></div><div class=footer>Imprint</div>") == f"{text}\n\n{text}"


def test_short_pages_keep_their_text():
    assert main_text(f"<body>{MENU}<h1>Closed</h1><p>We are back on Monday.</p><footer>Imprint</footer>") == "Closed\n\nWe are back on Monday."
    assert main_text("<p>" + LANGUAGES["en"][:190]) == LANGUAGES["en"][:190].strip()


def test_linked_headlines_and_paragraphs_belong_to_an_article():
    text = LANGUAGES["en"].strip()
    page = f"<article><h1><a href=/x>The ship</a></h1><p>{text}</p><p><a href=/y>{text}</a> More.</p><p>{text}</p>{MENU}</article>"
    assert main_text(page) == f"The ship\n\n{text}\n\n{text} More.\n\n{text}"
