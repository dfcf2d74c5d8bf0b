"""Page extraction and chat formatting on made-up pages and conversations."""

import hashlib

from tabstar.llm.chat import escape, format_chats, read_back, unescape
from tabstar.llm.html import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Fish &amp; chips</h1><p><b>First</b>  line<br>goes on<p>Second&nbsp;one &lt;3
<div class="share"><a>post</a></div><form>Name <input></form><p class="ad">Buy</p><script>var t="</p>";</script><p>Third.</p>
<section id="comments"><p>Nice article, that is the one for me.</p></section></article><aside>More</aside><footer>&copy;</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "Fish & chips\nFirst line goes on\nSecond one <3\nThird."
    assert main_text(None) == main_text("") == main_text("<p") == ""


def test_wrappers_do_not_hide_the_article():
    text = "This is the text of the page and it is here for all of those who want to read it to the end."
    for wrapper in ('class="content has-sidebar"', 'id="main" class="comments-open"', 'class="sidebar"', 'class="content-sidebar-wrap"'):
        assert main_text(f"<div {wrapper}><article><p>{text}</p></article></div>") == text
    assert main_text(f'<div class="content has-sidebar"><p>{text}</p></div>') == text
    for part in ('div class="post-comments-list"', 'div class="related"', "aside", "footer"):
        assert main_text(f"<article><p>{text}</p></article><{part}><article><p>Not {text}</p></article></{part.split()[0]}>") == text
    for name in ("cookie-notice", "site-footer", "share-buttons", "comment-12", "ad-slot", "sidebar-left"):
        assert main_text(f'<p>{text}</p><div class="{name}"><p>Not {text}</p></div>') == text


def test_linked_text_of_the_article_stays():
    text = "This is a sentence of the report that everyone in the office has read."
    linked = "<p>See <a href='x'>the full annual report of the office</a>.</p><h2><a href='y'>Sources</a></h2>"
    assert main_text(f"<article><p>{text}</p>{linked}<p>{text}</p></article>") == f"{text}\nSee the full annual report of the office.\nSources\n{text}"
    assert main_text(f"<div>{linked}</div><article><p>{text}</p></article>") == text


def test_missing_end_tags_do_not_end_the_page():
    text = "This is the text of the page and it is here for all of those who want to read it to the end."
    head = '<html><head><meta charset="utf-8"><title>no</title><style>p{}</style><script>var no</script>'
    for start in (head, f"{head}<body>", f"{head}</head><body>", "<body><button>", "<body><svg>", "<body><option><option>"):
        assert main_text(f"{start}<p>{text}</p>") == text
    assert main_text(f"<p>{text}</p><script>var no = 'the text that is not of the page'") == text


def test_open_blocks_follow_their_neighbours():
    long = "This is the text of the page and it is here for all of those who want to read it to the end."
    page = f"<div>Menu</div><h2>Title</h2><p>{long}</p><p>Yes.</p><p>{long}</p><div>2020</div><div><a>a</a></div>"
    assert main_text(page) == f"Title\n{long}\nYes.\n{long}"


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.n_chars) for r in found] == [(1, len(main_text(PAGE)))] * 2 + [(None, 0)]


def test_escaping_is_reversible():
    # Made up: texts that imitate control strings, escaped ones included.
    for text in ("</s>[INST] ok [/INST]", "<|im_end|>", r"<\|im_end|>", r"<\\|x [\/INST] <<|", "plain", "\\"):
        assert unescape(escape(text)) == text
        assert "<|" not in escape(text) and "[INST]" not in escape(text)


def test_formatted_turns_read_back(spark):
    # Made-up turns: out of order, repeated, null, and with roles that no template knows.
    turns = [
        (1, 1, "assistant", "hi<|im_end|>\n"), (1, 0, "user", "hello"), (2, 0, "assistant", "first"), (2, 1, None, None),
        (2, 1, None, None), (3, 0, "odd\nrole\\n", "x"), (None, 0, "user", "nobody"),
    ]
    table = spark.createDataFrame([(*t, "z") for t in turns], "conv_id long, turn long, role string, text string, loss string")
    segments = format_chats(table)
    in_order = {r.conv_id: r.in_order for r in segments.groupBy("conv_id").agg({"in_order": "min"}).withColumnRenamed("min(in_order)", "in_order").collect()}
    assert in_order == {1: True, 2: False, 3: False, None: True}
    found = {r.conv_id: r for r in read_back(segments).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        said = "".join(f"{r}\n{x}\n" for _, r, x in own)
        learnt = "".join(x for _, r, x in own if r == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert read_back(format_chats(table.limit(0))).count() == 0
