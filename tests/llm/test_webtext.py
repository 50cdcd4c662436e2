import time
from html.parser import HTMLParser

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwise.llm.webtext import extract, main_text

# All pages and texts here are made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies, please accept. All of them.</div>
<div id="content"><h2>Mills &amp; rivers</h2><p>The river ran   past the <b>old</b> mill.<br>It was late, and cold.
<p>Nobody minded&#8212;not even the miller, who slept.<p>Ok.<ul><li>One<li>Two</ul></div>
<aside>Related: more mills, more rivers, and more millers!</aside>
<section class="comments"><p>Great article, really, I loved it. Thanks, and more of this, please!</p></section>
<form>Name <input name=n><button>Send</button></form><footer>&copy; 2020, all rights reserved.</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == ("Mills & rivers\nThe river ran past the old mill. It was late, and cold.\n"
                               "Nobody minded—not even the miller, who slept.\nOk.\nOne\nTwo")


def test_all_content_paths_are_kept():
    lead, body = ("The mill stood by the river, and it was old. " * n for n in (8, 12))
    page = (f"<body><div class=links><a href=/a>More mills</a></div><h1>Mills</h1><div class=lead><p>{lead}</div><div class=by>By a miller</div>"
            f"<div class=links><a href=/b>More rivers</a></div><div class=body><p>{body}<p>{body}</div><div class=end>Top</div></body>")
    assert main_text(page) == "\n".join(["Mills", lead.strip(), "By a miller", body.strip(), body.strip()])


def test_names_inside_an_article_do_not_remove_its_text():
    text = "The mill stood by the river, and it was old. " * 5
    parts = [f'<p>{text}</p>', '<h2 id="related-work">Related work</h2>', f'<section id="discussion"><h2>Discussion</h2><p>{text}</p><ul><li>One</ul></section>',
             '<h2 id="search-trees">Search trees</h2>', '<p id="ad-hoc">Ad hoc.</p>', '<p title="a hidden mill">See <a href="/hidden/">there</a>.</p>']
    share, unseen = '<div class="share">Share this</div>', f'<p hidden>{text}</p><p style="display: none">{text}</p>'
    expected = [text.strip(), "Related work", "Discussion", text.strip(), "One", "Search trees", "Ad hoc.", "See there."]
    assert main_text(f"<article>{''.join(parts)}{share}{unseen}</article>") == "\n".join(expected)


PROSE = "The mill stood by the river, and it was old."


def test_comments_and_side_columns_inside_an_article_go():
    other = "I liked this mill, really, and the river too. More of this, please!"
    beside = [f'<div class="sidebar"><p>{other}</p></div>', f'<section class="comments"><p>{other}</p><p>{other}</p></section>',
              f'<div id="comments"><ol><li class="comment"><p>{other}</p></ol></div>', f'<div class="newsletter-box"><p>{other}</p></div>']
    code = '<pre><span class="comment"># grind</span> mill()</pre>'
    section = f'<section id="comments"><h2 id="comments">Comments</h2><p>{PROSE}</p></section>'
    for tag in ("article", "main"):
        page = f"<body><{tag}><h1>Mills</h1>{beside[0]}<p>{PROSE}</p>{code}{section}{''.join(beside)}</{tag}></body>"
        assert main_text(page) == f"Mills\n{PROSE}\n# grind mill()\nComments\n{PROSE}"


def test_forms():
    inner = '<form><p>Search: <input name=q></p><button>Go</button></form>'
    text = f"<h1>Mills</h1><p>{PROSE}</p><p>{PROSE}</p>"
    expected = f"Mills\n{PROSE}\n{PROSE}"
    assert main_text(f"<body><form id=page><nav><a href=/>Home</a></nav>{inner}<div>{text}</div></form></body>") == expected
    assert main_text(f"<body><form id=page><div>{text}</div></form></body>") == expected
    assert main_text(f"<body><article>{text}{inner}</article></body>") == expected
    assert main_text(f"<body>{inner}</body>") == ""


def test_drawings_and_formulas():
    assert main_text(f"<p>{PROSE} <svg class=\"icon\"/>{PROSE}</p><p>{PROSE}</p>") == f"{PROSE} {PROSE}\n{PROSE}"
    assert main_text(f"<p>{PROSE} <svg><text>Icon</text></svg>{PROSE}</p>") == f"{PROSE} {PROSE}"
    formula = "<math><semantics><mrow><mi>a</mi><mspace/><mo>=</mo><mn>2</mn></mrow><annotation>a = 2</annotation></semantics></math>"
    assert main_text(f"<p>{PROSE} Here {formula} holds.</p>") == f"{PROSE} Here a=2 holds."


def test_unclosed_tags_take_linear_time():
    for tag in ("font", "div", "a", "center", "td", "li", "b", "form"):
        start = time.process_time()
        main_text(f"<{tag}>A mill, and a river. " * 20_000)
        assert time.process_time() - start < 4, tag


class Paragraphs(HTMLParser):
    """A plain parser: the text of every p element."""

    def __init__(self, page):
        super().__init__()
        self.found = []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self.found.append("")

    def handle_data(self, data):
        self.found[-1] += data


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["mill", "<b>old</b>", "&amp;", "&lt;p&gt;", "r&eacute;al", "\n", "river,", "<i class='x'>by", "</i>", "1&nbsp;km."]),
                         min_size=1), min_size=1))
def test_simple_pages_agree_with_a_plain_parser(paragraphs):
    page = "".join(f"<p>{' '.join(words)}</p>" for words in paragraphs)
    texts = [" ".join(x.split()) for x in Paragraphs(page).found]
    assert main_text(f"<body><article>{page}</article></body>") == "\n".join(filter(None, texts))


def test_cut_off_and_odd_pages():
    assert main_text("<article><p>One &amp; two.</p><p>Three <b>fo") == "One & two.\nThree fo"
    assert main_text("<article><p>One.</p><p cla") == "One."
    assert main_text("plain text, no tags") == "plain text, no tags"
    for page in (None, "", "<", "</", "<!--", "<script>", "<nav>x</nav>", "<a href='", "<p></p>" * 1000):
        assert main_text(page) == ""
    assert len(main_text("<div>" * 3000 + "deep")) == 4
    assert len(main_text("<p>" + "word " * 200_000)) == 999_999


def test_table(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "u", "<p>Hi.")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(3))
    got = extract(pages).collect()
    assert [r.n_chars for r in got] == [len(main_text(r[2])) for r in rows] and got[2].text == ""
    assert extract(pages.limit(0)).count() == 0
