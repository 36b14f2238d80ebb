import pytest

from effectlab.llm.main_text import extract_main_text, main_text

STORY = "This is the first paragraph of the story, and it is long enough to be told by its words."


def _page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{body}</body></html>"


def test_article_without_its_surroundings():
    html = _page(f"""<header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>
      <!-- <p>old text</p> --><div class="ad">Buy the best of the things that are in the shop for you and for all.</div>
      <div id="cookie-notice">We use cookies.</div><article><header><h1>Fish &amp; chips</h1></header><p><b>Short.<br><p>{STORY}</p><p>a<br>b
      \t c&nbsp;d</p><p>To.</p><ul><li>x &lt; y</li></ul></article><aside>Other</aside><section class="comments"><p>{STORY}</p></section>
      <form><p>Mail</p></form><footer>&copy; 2020</footer>""")
    assert main_text(html) == f"Fish & chips\nShort.\n{STORY}\na b c d\nTo.\nx < y"


def test_blocks_without_names():
    links = "".join(f'<div><a href="/{i}">Read number {i}</a></div>' for i in range(4))
    html = _page(f"{links}<div>More</div>{links}<div>Title</div><div>{STORY}</div><div>End</div>{links}")
    assert main_text(html) == f"Title\n{STORY}\nEnd"


@pytest.mark.parametrize("start", ['div class="overflow-hidden"', 'section style="overflow:hidden"', 'div aria-hidden="false"', 'div class="content with-sidebar"',
                                   'div class="elementor-widget"', 'div class="sidebar"', 'form id="page"', 'div class="page widget"'])
def test_regions_that_hold_the_article(start):
    end = f"</{start.split()[0]}>"
    links = '<div class="menu"><a href="/">Home</a></div>'
    assert main_text(_page(f"{links}<{start}><article><p>{STORY}</p></article>{end}")) == STORY
    assert main_text(_page(f"{links}<{start}><main><p>{STORY}</p></main>{end}")) == STORY
    text = f"<p>{STORY}</p>" * 4
    assert main_text(_page(f"{links}<{start}><h1>Title</h1>{text}<div class='comments'>{text[:-100]}</div>{end}<p>{STORY}</p>")) == "\n".join(["Title", *[STORY] * 5])


def test_regions_beside_the_article():
    article, more = f"<article><p>{STORY}</p></article>", f"<p>{STORY} It is told again.</p>"
    for start in ("div hidden", "div hidden=''", "div style='color:red; display: none'", "article hidden"):
        assert main_text(_page(f"{article}<{start}>{more * 9}</{start.split()[0]}>")) == STORY
    for name in ("site-footer", "comments-area", "cookie-notice", "widget widget-2", "related-posts"):
        assert main_text(_page(f"{article}<div class='{name}'><article>{more}</article></div>")) == STORY
    assert main_text(f"<html><head><title>T</title><body><p>{STORY}</p>") == STORY


def test_damaged_pages():
    assert main_text(None) == main_text("") == main_text("<nav><a href='x'>only") == main_text("<") .strip("<") == ""
    assert main_text("plain text, 1 < 2 &am") == "plain text, 1 < 2 &am"
    assert main_text(_page(f"<nav><ul><li>Menu<article><p>{STORY}</article>")) == STORY
    assert main_text(f"<article><p>{STORY}</p><p cla") == STORY
    assert main_text("<article><p>x</p>" + "<div>" * 3000 + "y") == "x\ny"


def test_articles_in_other_languages_and_of_short_lines():
    links = "<ul>" + "".join(f'<li><a href="/{i}">Page number {i}</a></li>' for i in range(5)) + "</ul>"
    russian = "Сегодня утром в городе открылась новая библиотека, и многие жители пришли посмотреть на неё."
    recipe = ["Pancakes", "2 eggs", "Flour, 200 g", "Milk", "Whisk everything.", "Fry."]
    assert main_text(_page(f"{links}<article><p>{russian}</p></article>{links}")) == russian
    assert main_text(_page(f"{links}<article>{''.join(f'<p>{line}</p>' for line in recipe)}</article>{links}")) == "\n".join(recipe)
    assert main_text(_page(f"{links}<div>{russian * 4}</div>{links}")) == russian * 4
    linked = f"<article><p>{STORY}</p><p><a href='/x'>The whole report</a></p><p>{STORY}</p>{links}</article>"
    assert main_text(_page(linked)) == f"{STORY}\nThe whole report\n{STORY}"


def test_quotes_inside_tags():
    assert main_text(f"""<article><p>{STORY}<img alt="5" screen"></p><p title=it's>One.</p><p data-x = "a > b">Two's</p></article>""") == f"{STORY}\nOne.\nTwo's"


def test_rows(spark):
    rows = [(1, "u", f"<p>{STORY}</p>", "x"), (1, "u", f"<p>{STORY}</p>", "x"), (None, None, None, None), (2, "v", "<p>é</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(str, map(tuple, extract_main_text(pages).collect())))
    assert got == sorted(map(str, [(1, "u", STORY, len(STORY))] * 2 + [(None, None, "", 0), (2, "v", "é", 1)]))
    assert extract_main_text(pages.limit(0)).count() == 0
