"""Main text of web pages by two passes of block rules.

A page is cut into blocks of text. The first pass decides clear cases by where a block stands, its
share of linked characters, its length and its share of stop words. The second gives each block
left open the label of its nearest decided neighbours on both sides.

Defined results: null and empty pages give an empty text; repeated rows each give a row; a tag cut
off at the end of a page is dropped; an unread element that never ends loses only its tag, but a script
or style sheet runs to the end of the page, as in browsers. Blocks are joined by newlines and hold no other white space
than single spaces.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")

# Elements whose content is never text of the page. The head isn't one, since its end tag may be left out:
# all that can stand in it is unread or has no text.
UNREAD = frozenset("script style title noscript template textarea select option button iframe object svg canvas audio video".split())
# Elements that hold no part of the article.
APART = frozenset("nav footer aside form menu dialog".split())
ARTICLE = frozenset("article main".split())
# Elements that may hold blocks, so that their end matters.
HOLDERS = APART | ARTICLE | frozenset("html body div section header ul ol dl table figure details center".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id and role attributes that name parts beside the article, or the article itself.
APART_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted"
    " recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Parts that may hold articles of their own: readers' comments, teasers of other pages, advertisements.
OTHER_ARTICLES = frozenset("ad ads advert advertisement advertising comment comments disqus promo promoted recommended related replies reply respond sponsor sponsored".split())
OTHER_ELEMENTS = frozenset("nav footer aside menu dialog".split())
# Names such as "has-sidebar", "comments-open" and "content-sidebar" tell how a whole page is laid out, not what a part is.
LAYOUT_WORDS = frozenset("active closed content disabled enabled has hide is layout no not open opened show visible with without".split())
ARTICLE_WORDS = frozenset("article content entry post story".split())
# Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be been by for from had has have he her his i in is it not of on or she that the their they this to was we were which with you"
    " als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht sich sie sind und von war wie wird zu zum zur"
    " au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas pour que qui sa se son sur un une vous"
    " al como con del el era esta este fue ha la las lo los más no o para pero por que se ser si sin su sus también un una y ya".split()
)
SHORT, LONG = 70, 200
MOST_LINKED = 0.33
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.1, 0.2


class Block(NamedTuple):
    """Text of a block, its linked characters, where it stands (apart, in the article or neither), and whether it is a heading."""

    text: str
    linked: int
    apart: bool
    in_article: bool
    heading: bool = False


def _part_words(names: str) -> set[str]:
    """The words of those class, id and role names that can tell what a part is."""
    parts = [set(re.findall("[a-z]+", name)) for name in names.split()]
    return set().union(*[p for p in parts if len(p) == 1 or not p & LAYOUT_WORDS])


def _place(name: str, attributes: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether an element stands apart from the article, whether it is (in) the article, and whether articles inside it are others."""
    found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
    names = " ".join(found.get(k, "") for k in ("class", "id", "role")).lower()
    words, meant = set(re.split(r"[^a-z]+", names)), _part_words(names)
    hidden = found.get("aria-hidden") == "true" or re.search(r"(?:^|\s)hidden(?:\s|=|$)|display:\s*none", attributes)
    if name in ARTICLE:
        # A reader's comment is often marked as an article inside the article's comment section.
        beside = bool(meant & {"comment", "comments", "reply"})
        return beside, True, beside
    apart = name in APART or name == "header" and not in_article or name not in ("html", "body") and bool(meant & APART_WORDS or hidden)
    others = name in OTHER_ELEMENTS or apart and bool(meant & OTHER_ARTICLES or hidden)
    return apart, in_article or name in ("div", "section") and not apart and bool(words & ARTICLE_WORDS), others


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order."""
    found, parts, linked = [], [], 0
    holders = [("", False, False, False)]
    in_link = aside = heading = False
    at, end = 0, len(page)
    endless = set()

    def close():
        nonlocal parts, linked, aside
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, holders[-1][1] or aside, holders[-1][2], heading))
        parts, linked, aside = [], 0, False

    while at < end:
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else end]
        parts.append(text)
        linked += len(text) * in_link
        if not tag:
            break
        at = tag.end()
        ending, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in UNREAD and not ending:
            over = None if name in endless else re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            if over:
                at = over.end()
            elif name in ("script", "style"):
                at = end
            else:
                endless.add(name)
        elif name == "a":
            in_link = not ending
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close()
            heading = not ending and name in HEADINGS
            if name not in HOLDERS:
                aside = not ending and bool(tag[3]) and _place(name, tag[3], holders[-1][2])[0]
            elif not ending:
                _, around, in_article, others = holders[-1]
                apart, article, own = _place(name, tag[3], in_article)
                # The page's article is read wherever it stands, save in parts that hold other articles.
                around = around and (others or name not in ARTICLE)
                holders.append((name, around or apart, article, others or own))
            else:
                depth = next((i for i in range(len(holders) - 1, 0, -1) if holders[i][0] == name), None)
                if depth:
                    del holders[depth:]
    close()
    return found


def _first_label(block: Block, has_article: bool) -> bool | None:
    """True for text, False for the rest, None where the rules leave it open."""
    if block.apart or has_article and not block.in_article:
        return False
    size = len(block.text)
    # Inside the article, linked headings, references and lists of sources are text like any other.
    if block.linked > MOST_LINKED * size and not block.in_article:
        return False
    words = block.text.lower().split()
    stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    if size >= SHORT and stops >= MANY_STOP_WORDS or size >= LONG and stops >= FEW_STOP_WORDS:
        return True
    # Inside the article a block without stop words may be a name, a list or another language.
    return None if size < SHORT or stops >= FEW_STOP_WORDS or block.in_article else False


def main_text(page: str | None) -> str:
    """The page's article, one line per block."""
    found = blocks(page or "")
    has_article = any(b.in_article and not b.apart for b in found)
    labels = [_first_label(b, has_article) for b in found]
    # Both ends of a page count as no text.
    before, after = [False, *labels], [*labels, False]
    for i in range(1, len(before)):
        before[i] = before[i - 1] if before[i] is None else before[i]
    for i in range(len(after) - 2, -1, -1):
        after[i] = after[i + 1] if after[i] is None else after[i]
    kept = []
    for block, label, left, right in zip(found, labels, before, after[:-1]):
        # An open block of the article stays; elsewhere both sides must be text, or the part below a heading.
        if label or label is None and (block.in_article or right and (left or block.heading)):
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length in code points for every page."""

    def run(batches):
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
