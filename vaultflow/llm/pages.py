"""Main text of web pages by a site style tree.

The pages of one host are merged into a tree of branches: tag and class names
on the way from the root. A branch matters if its pages lay it out differently
or fill it with different texts; menus and notices repeat both. Importance is
one minus the entropy, over the host's pages, of the layouts and of the texts
that the branch shows; hosts with few pages lean on the tree of all hosts.
Branches of low importance are cut from every page of the host, also within an
element marked as the article, where it takes more pages to show that a text is
only repeated. Pages with equal texts count once, so an article that was
published many times is not taken for a notice.

Names decide alone only where repetition can't tell: navigation, forms, scripts,
and boxes called after adverts or reader comments. Within the article such a name
has to say nothing else, so that headings and sections named after their own
words ("related-work", "share-price") stay. Elements wrapped around the page's
article are never cut.

The tree holds one row for each branch of a host and grows with the number of
templates; ids, which often differ from page to page, are no part of a branch.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.columns import flat_text, row_blocks
from vaultflow.session import WorkFolder

LEAST_IMPORTANCE = 0.25
PAGES_TO_TRUST = 20  # with so many pages a host counts as much as all hosts together

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^>]*(?:>|\Z)|<\Z|</\Z", re.S)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# elements that never hold article text
CUT_TAGS = frozenset("head nav footer aside button select textarea label legend datalist script style noscript template iframe object svg canvas audio video dialog menu".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HEAD_TAGS = frozenset("head title meta link base script style noscript template".split())  # all others end the head
RAW_TAGS = frozenset("script style textarea title noscript iframe".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# elements within a line of text; all others end a block
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# words in class, id and role that name menus, adverts, notices and reader comments
CUT_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer masthead menu nav navbar "
                      "navigation newsletter notice notices popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# words that may stand beside them and add no meaning of their own
PLAIN_NAMES = frozenset("area article articles bar block bottom box button buttons center container feed form group icon icons inner item items left link links list main "
                        "module outer page panel post posts reader readers right row section signup site slot stories thread tools top unit user users wrap wrapper".split())
ARTICLE_NAMES = frozenset("article main".split())
IN_ARTICLE = "*"  # ends the name of an element marked as the article


def host_of(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def text_pieces(page: str) -> list[tuple[str, str]]:
    """(branch, text) of every stretch of text, in page order.

    A piece is a line break or the end of a block if its text is one space.
    Elements that never hold article text are left out, but not those around the
    page's article, whatever their names. Without a marked article, a form that
    holds at least half of the text is taken to be wrapped around the page.
    """
    articles: list[Article] = []
    forms: dict[int, int] = {}
    found = list(_walk(page, frozenset(), None, articles, forms))
    around = frozenset(main_article(articles, len(page)).path if any(a.hidden for a in articles) else ())
    total = sum(len(text) for _, text in found) if forms else 0
    wrapped = around | {start for start, held in forms.items() if (any(start in a.path for a in articles) if articles else 2 * held >= total)}
    return list(_walk(page, around, wrapped, [], {})) if around or forms.keys() - wrapped else found


def unwanted_name(names: list[tuple[str, str]], in_article: bool) -> bool:
    """Whether an element is called after a menu, an advert, a notice or comments.

    Ids, and all names within the article, must consist of such words and plain ones.
    """
    for kind, name in names:
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if words & CUT_NAMES and (kind != "id" and not in_article or words <= CUT_NAMES | PLAIN_NAMES):
            return True
    return False


@dataclass
class Article:
    path: tuple[int, ...]  # where the elements around it and itself start
    hidden: bool  # in an element that is cut
    end: int | None = None


def main_article(articles: list[Article], size: int) -> Article:
    """The longest marked article, or the one within it that makes up most of it."""
    def length(a: Article) -> int:
        return (size if a.end is None else a.end) - a.path[-1]

    best, *others = sorted(articles, key=length, reverse=True)
    for other in others:
        if best.path[-1] in other.path and 2 * length(other) >= length(best):
            best = other
    return best


def _walk(page: str, spared: frozenset[int], wrapped: frozenset[int] | None, articles: list[Article], forms: dict[int, int]) -> Iterator[tuple[str, str]]:
    """The pieces of text. Elements that start at ``spared`` are not cut by name, nor forms at ``wrapped`` (None: none outside articles).

    ``articles`` receives the marked articles, and ``forms`` where each form outside them starts and how much text it holds.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, branch, cut
    begun = [0]  # where the elements on the stack start
    open_articles: dict[int, Article] = {}
    open_forms: list[int] = []
    at, size = 0, len(page)
    while at < size:
        token = TOKEN.search(page, at)
        end = token.start() if token else size
        tag = token[2].lower() if token and token[2] else ""
        if stack[-1][0] == "head" and (tag and not token[1] and tag not in HEAD_TAGS or page[at:end].strip()):
            del stack[-1:], begun[-1:]  # its end tag may be left out
        _, branch, cut = stack[-1]
        if end > at and not cut:
            text = html.unescape(page[at:end])
            for start in open_forms:
                forms[start] += len(text)
            yield branch, text
        if not token:
            return
        at = token.end()
        if not tag:
            continue
        if tag not in INLINE_TAGS and not cut:
            yield branch, " "
        if token[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    for start in begun[depth:] if open_articles or open_forms else ():
                        if start in open_articles:
                            open_articles.pop(start).end = at
                        if start in open_forms:
                            open_forms.remove(start)
                    del stack[depth:], begun[depth:]
                    break
            continue
        if tag in VOID_TAGS:
            continue
        in_article = IN_ARTICLE in branch
        names = [(kind.lower(), name) for kind, *value in NAMES.findall(token[3]) for name in "".join(value).lower().split()] if token[3] else []
        named = bool(names) and tag not in ("html", "body") and tag not in HEADING_TAGS and unwanted_name(names, in_article)
        if token.start() not in spared:
            cut = cut or tag in CUT_TAGS or named or tag == "header" and not in_article
        if tag == "form" and not cut:
            if in_article or wrapped is not None and token.start() not in wrapped:
                cut = True
            elif not open_forms:  # forms hold no other forms
                forms[token.start()] = 0
                open_forms.append(token.start())
        if tag in RAW_TAGS:
            close = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = close.end() if close else size
            continue
        if tag in INLINE_TAGS and not cut:
            stack.append((tag, branch, False))
            begun.append(token.start())
            continue
        if tag in ("p", "li") and stack[-1][0] == tag:  # their end tags may be left out
            stack.pop()
            begun.pop()
            branch = stack[-1][1]
        begun.append(token.start())
        words = {w for _, name in names for w in re.split(r"[^a-z]+", name) if w}
        called = bool(words & ARTICLE_NAMES)
        if tag in ARTICLE_NAMES or called and not named and tag not in CUT_TAGS:
            articles.append(Article(tuple(begun[1:]), cut))
            open_articles[token.start()] = articles[-1]
        marked = tag in ARTICLE_NAMES or called and tag not in ("html", "body")
        classes = sorted({w for kind, name in names if kind != "id" for w in re.split(r"[^a-z]+", name) if w})
        stack.append((tag, f"{branch}/{'.'.join([tag, *classes])}{IN_ARTICLE if marked else ''}", cut))


def page_branches(page: str) -> dict[str, str]:
    """The text of every branch, with white space evened out."""
    found: dict[str, list[str]] = {}
    for branch, text in text_pieces(page):
        found.setdefault(branch, []).append(text)
    return {b: t for b, parts in found.items() if (t := " ".join("".join(parts).split()))}


def main_text(page: str, cut_branches: frozenset[str]) -> str:
    """The page's text without the branches that its site's tree marks as unimportant."""
    return " ".join("".join(text if branch not in cut_branches else " " for branch, text in text_pieces(page)).split())


def site_style_tree(pages: DataFrame) -> DataFrame:
    """(host, branch, importance) over all pages; pages of a host with equal texts count once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: set[tuple[str, int, str, int, int]] = set()
            for url, page in _pages(batch):
                branches = page_branches(page)
                whole = hash_text("\n".join(branches.values()))
                rows.update((host_of(url), whole, branch, hash_text(text), text.count(" ").bit_length()) for branch, text in branches.items())
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row)) for row in rows], kinds)

    kinds = pa.schema([("host", pa.string()), ("page", pa.int64()), ("branch", pa.string()), ("text", pa.int64()), ("layout", pa.int32())])
    shown = (pages.select("url", "html").mapInArrow(run, "host string, page long, branch string, text long, layout int")
             .groupBy("host", "branch", "text", "layout").agg(F.count_distinct("page").alias("pages")))
    shown = WorkFolder(pages.sparkSession, "pages").keep(shown, "branches")
    own, everywhere = _importance(shown, ["host", "branch"]), _importance(shown, ["branch"])
    trust = F.col("pages") / (F.col("pages") + PAGES_TO_TRUST)
    # text of the article matters until enough pages repeat it
    general = F.when(F.col("branch").contains(IN_ARTICLE), 1 - trust * (1 - F.col("importance"))).otherwise(F.col("importance"))
    return (own.join(everywhere.select("branch", general.alias("general")), "branch")
            .select("host", "branch", (trust * F.col("importance") + (1 - trust) * F.col("general")).alias("importance")))


def _importance(shown: DataFrame, keys: list[str]) -> DataFrame:
    """One minus the mean entropy of a branch's texts and layouts, relative to its number of pages."""
    def entropy(column: str) -> DataFrame:
        each = shown.groupBy(*keys, column).agg(F.sum("pages").alias("n"))
        return each.groupBy(*keys).agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeated"))

    texts, layouts = entropy("text"), entropy("layout").select(*keys, F.col("repeated").alias("laid_out"))
    share = (F.col("repeated") * 0.75 + F.col("laid_out") * 0.25) / (F.col("pages") * F.log("pages"))
    return texts.join(layouts, keys).select(*keys, "pages", F.when(F.col("pages") > 1, 1 - share).otherwise(1.0).alias("importance"))


def hash_text(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _pages(batch: pa.RecordBatch) -> Iterator[tuple[str | None, str]]:
    _, offsets = flat_text(batch.column("html"))
    for first, end in row_blocks(offsets):
        part = batch.slice(first, end - first)
        yield from zip(part.column("url").to_pylist(), [x or "" for x in part.column("html").to_pylist()])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page, from its whole html.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow in page order, joined by one space. Null or empty
    html gives an empty text; a null url counts as a host of its own; markup that
    breaks off at the end of a page is dropped; every row gives one row.
    """
    tree = site_style_tree(pages)
    cut = (tree.filter(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(F.sort_array(F.collect_set("branch")).alias("cut")))
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [frozenset(x or ()) for x in batch.column("cut").to_pylist()]
            texts = [main_text(page, own) for (_, page), own in zip(_pages(batch), cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    cut = WorkFolder(pages.sparkSession, "pages").keep(cut, "cut")
    return (pages.select("page_id", "url", "html", host.alias("host")).join(cut, "host", "left").drop("host")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
