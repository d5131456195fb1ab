"""Main text of pages made up here."""

from ledgerlens.llm.html_text import extract_main_text, main_text

SENTENCE = "A sentence of the article that goes on for a while, with some more words. "


def test_parts_around_an_article_go():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar">
      <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">{SENTENCE * 5}</div>
      <article><header><h1>Title &amp; more</h1></header><p>One  <b>two</b>
      three<br>four&nbsp;five.<p>Sec<i>on</i>d</p><script>var t = "</p>";</script><div class="ad">Buy</div>
      <ul><li>first<li>second</ul><form>Name <input></form><section id="comments"><p>{SENTENCE * 9}</p></section></article>
      <aside>{SENTENCE * 5}</aside><footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == "Title & more\n\nOne two three four five.\n\nSecond\n\nfirst\n\nsecond"


def test_density_finds_the_text_without_an_article_element():
    links = "".join(f'<li><a href="/{i}">A link to another page {i}</a></li>' for i in range(30))
    page = f"""<body><div><ul>{links}</ul></div><div><div><p>{SENTENCE * 3}</p><p>{SENTENCE}</p><p>{SENTENCE * 2}</p></div>
      <div><a href="/x">More pages</a> <a href="/y">and more</a></div></div></body>"""
    assert main_text(page) == "\n\n".join((SENTENCE * n).strip() for n in (3, 1, 2))


def test_names_that_only_contain_another_part_keep_their_text():
    text = SENTENCE.strip()
    widget = '<div class="elementor-widget elementor-widget-text-editor"><p>{}</p></div>'
    links = "".join(f'<a href="/{i}">Another page</a> ' for i in range(9))
    parts = f"""<h2 class="section-header"><a href="#a">Part</a></h2>{widget.format(text)}{widget.format(text)}
      <div class="elementor-widget">{links}</div><div class="cookie-notice">{text}</div><div class="comment-list">{text * 9}</div>"""
    want = f"Part\n\n{text}\n\n{text}"
    assert main_text(f"<body><article>{parts}</article></body>") == want
    assert main_text(f'<body><article class="post comments-open">{parts}</article></body>') == want
    for name in ("has-sidebar", "page widget", "sidebar-left"):
        assert main_text(f'<body><div class="{name}"><p>{text * 3}</p><p>{text}</p></div></body>') == f"{text * 3}\n\n{text}"


def test_odd_pages(spark):
    pages = {None: "", "": "", "plain &lt;text&gt;": "plain <text>", "<p></p>": "", "<div>" * 3000 + "deep": "deep",
             "<article><p>" + SENTENCE * 20_000: (SENTENCE * 20_000).strip(), "<nav>menu only</nav>": "",
             "</p></div>stray<br>ends</b>": "stray ends", "<article><p>cut off &am": "cut off &am"}
    rows = [(i, None, html, "x") for i, html in enumerate([*pages, "<p></p>"])]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert [(r.text, r.n_chars) for r in got.orderBy("page_id").collect()] == [(t, len(t)) for t in [*pages.values(), ""]]
    assert extract_main_text(got.selectExpr("page_id", "url", "text as html").where("false")).count() == 0


def test_sections_of_an_article_stay_whatever_their_topic():
    text = SENTENCE.strip()
    for name in ("related-work", "social-history", "share-price-analysis", "login-guide", "sidebar-note"):
        for section in (f'<section id="{name}"><h2 id="{name}">Part</h2><p>{text}</p></section>',
                        f'<section class="{name}"><h2>Part</h2><p>{text}</p></section>'):
            page = f"""<body><article><p>{text * 4}</p>{section}<div class="social-share">Share <b>this</b></div>
              <div class="comment-list">{text * 9}</div><div class="cookie-notice">{text}</div>
              <div class="sidebar">{text}</div></article></body>"""
            assert main_text(page) == f"{text * 4}\n\nPart\n\n{text}", name
