"""Main text of web pages, by the distribution of text over their blocks.

The markup is stripped in one pass, which cuts a page into lines, one for
each block element.  Lines inside menus, headers, footers, sidebars, forms,
scripts, styles, adverts, notices and reader comments count as length zero.
Text lengths are summed over sliding windows of lines; the core of the main
text starts where the sum surges above a share of the page's median and ends
where it last dives below it.  Text next to the core belongs to it, also
beyond a short gap of boilerplate.  Lines that are nothing but links make no
core, and a long run of them is a menu, which ends the text.

A page that marks its article (<article>, <main> or an equivalent role) needs
no such search: every line inside the mark that is not boilerplate belongs to
the text.

Class, id and role values name boilerplate only as whole words of the value.
They are hints: an element that holds the marked article or most of the
text stays, whatever it is called.

Defined results: null or empty html gives an empty text; unclosed elements
end with their parent; broken markup is read as text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A tag, a comment or a declaration; quoted attribute values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

WORD = re.compile(r"\w")

# Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "object", "svg", "math", "canvas"}
# Elements that hold boilerplate.
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
# Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run on within a line; every other one starts a new line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that an opening tag of the same kind ends, and the element that holds them together.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
            "option": "option"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Class, id and role values that name texts of others beside the article; these may be marked as articles themselves.
OTHER_TEXTS = set("""
    ad ads advert advertisement adverts advertising ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle
    sponsor sponsored sponsored-content promo promotion related related-articles related-content related-links
    related-posts related-stories recommended recommended-articles recommended-posts comment comments comment-form
    comment-list comment-section comments-area comments-list comments-section disqus disqus-thread replies respond
    reply""".split())
# All values that name boilerplate.
BOILERPLATE_NAMES = OTHER_TEXTS | set("""
    banner popup modal overlay nav navbar navigation nav-bar nav-links nav-menu main-nav main-menu main-navigation
    site-nav site-navigation top-nav menu breadcrumb breadcrumbs pagination pager sidebar side-bar left-sidebar
    right-sidebar sidebar-left sidebar-right aside complementary contentinfo header page-header site-header masthead
    footer page-footer site-footer cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice consent
    consent-banner gdpr notice notification alert newsletter newsletter-form newsletter-signup subscribe subscription
    signup signup-form login login-form search search-bar search-box search-form share share-bar share-buttons
    share-links sharing social social-icons social-links social-media social-share form toolbar widget
    widget-area""".split())
ARTICLE_ROLES = {"article", "main"}
MAIN_ROLE = re.compile(r"""(?i)\brole\s*=\s*["']?\s*main\b""")

WINDOW_LINES = 3    # lines summed around each line
SURGE_SHARE = 0.25  # of the page's median sum
GAP_LINES = 10      # boilerplate or links that text may go on after
LINK_LINES = 3      # lines of links at either end that still belong to the text
RESULT = "page_id long, url string, text string"


def _marks(tag: str, attributes: str) -> tuple[bool, set[str], bool]:
    """Whether an element is boilerplate, the names that call it so, and whether it marks the article."""
    values: dict[str, str] = {}
    if attributes and not attributes.isspace():
        for name, *value in ATTRIBUTE.findall(attributes):
            values.setdefault(name.lower(), "".join(value).lower())
        if ("hidden" in values or values.get("aria-hidden", "").strip() == "true"
                or re.search(r"display\s*:\s*none", values.get("style", ""))):
            return True, set(), False
    article = tag in ARTICLE_ROLES or values.get("role", "").strip() in ARTICLE_ROLES
    if tag in BOILERPLATE or article or tag == "body":
        return tag in BOILERPLATE, set(), article
    # Ids of headings are made from their words.
    named = " ".join(values.get(name, "") for name in ("class", "role", "id") if name != "id" or tag not in HEADINGS)
    words = {word.strip("-0123456789") for word in named.replace("_", "-").split()}
    return False, words & BOILERPLATE_NAMES, False


class _Holders:
    """Elements of one kind on a page, each with the one around it and the text that it holds."""

    def __init__(self) -> None:
        self.around: list[int] = []

    def add(self, around: int) -> int:
        self.around.append(around)
        return len(self.around) - 1

    def sizes(self, owners: list[int], lengths: list[int]) -> list[int]:
        """Text of each element, from the innermost element and the length of every line."""
        sizes = [0] * len(self.around)
        for owner, length in zip(owners, lengths):
            if owner >= 0:
                sizes[owner] += length
        for at in range(len(sizes) - 1, -1, -1):
            if self.around[at] >= 0:
                sizes[self.around[at]] += sizes[at]
        return sizes


def page_lines(page: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The lines of a page, which are boilerplate, which a marked article holds, and which are only links."""
    lines, boilerplate, in_named, in_article, links = [], [], [], [], []
    named, articles = _Holders(), _Holders()
    others: list[bool] = []  # for each named element, whether it holds texts of others
    places: list[tuple[str, int]] = []  # for each article, its kind and the named element around it
    nowhere = (False, -1, -1)
    stack: list[tuple[str, bool, int, int]] = []  # open elements: name, in boilerplate, named element, article
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    unlinked = False  # whether the line has words outside links
    state = nowhere
    at = 0

    def add(part: str) -> None:
        nonlocal unlinked
        parts.append(part)
        unlinked = unlinked or not still_open["a"] and WORD.search(part) is not None

    def end_line() -> None:
        nonlocal unlinked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(text)
            boilerplate.append(state[0])
            in_named.append(state[1])
            in_article.append(state[2])
            links.append(not unlinked)
        unlinked = False

    while found := MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        inherited = state
        if tag not in INLINE:
            end_line()
        if closing:
            while still_open[tag]:
                name = stack.pop()[0]
                still_open[name] -= 1
                if name == tag:
                    break
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else (len(page) if tag in ("script", "style") else at)
        elif tag not in VOID and not attributes.endswith("/"):
            ends = SIBLINGS.get(tag, "").split()
            while stack and (stack[-1][0] in ends or ends and stack[-1][0] in INLINE):
                still_open[stack.pop()[0]] -= 1
            hidden, name, article = stack[-1][1:] if stack else nowhere
            is_boilerplate, names, is_article = _marks(tag, attributes)
            if names:
                others.append(bool(names & OTHER_TEXTS) or name >= 0 and others[name])
                name = named.add(name)
            if is_article:
                places.append(("main" if tag == "main" or MAIN_ROLE.search(attributes) else "article", name))
                article = articles.add(article)
            still_open[tag] += 1
            stack.append((tag, hidden or is_boilerplate, name, article))
        state = stack[-1][1:] if stack else nowhere
        if state != inherited and parts:
            state, after = inherited, state
            end_line()
            state = after
    add(page[at:])
    end_line()

    lengths = [0 if left_out else len(line) for line, left_out in zip(lines, boilerplate)]
    sizes = articles.sizes(in_article, lengths)
    filled = [k for k, size in enumerate(sizes) if size]
    own = [k for k in filled if places[k][1] < 0 or not others[places[k][1]]]
    stays = [False] * len(others)
    for kind in ("main", "article"):
        if same := [k for k in own or filled if places[k][0] == kind]:
            holder = places[max(same, key=sizes.__getitem__)][1]
            while holder >= 0:
                stays[holder], holder = True, named.around[holder]
    if filled:
        lengths = [length if k >= 0 else 0 for length, k in zip(lengths, in_article)]
    removed, total = [], sum(lengths)
    for k, size in enumerate(named.sizes(in_named, lengths)):
        most = 2 * size > total and not (own and others[k])
        removed.append(not (stays[k] or most) or named.around[k] >= 0 and removed[named.around[k]])
    boilerplate = [left_out or k >= 0 and removed[k] for left_out, k in zip(boilerplate, in_named)]
    return lines, np.array(boilerplate, bool), np.array(in_article, int) >= 0, np.array(links, bool)


def _reach(text: np.ndarray, lengths: np.ndarray, last: int) -> int:
    """The last line of the main text, looking on from the last line of its core."""
    for at in np.flatnonzero(text[last + 1:]) + last + 1:
        if at - last - 1 > GAP_LINES:
            break
        last = int(at)
    end = last + 1
    while end < len(lengths) and lengths[end]:
        end += 1
    return end - 1 if end - 1 - last <= LINK_LINES else last


def main_text(page: str | None) -> str:
    """The lines of the main text, joined by newlines."""
    lines, boilerplate, marked, links = page_lines(page or "")
    lengths = np.where(boilerplate, 0, [len(line) for line in lines]) if lines else np.empty(0, int)
    start, end = 0, len(lines)
    if (lengths * marked).any():
        lengths = lengths * marked
    elif (lengths * ~links).any():
        texts = lengths * ~links
        sums = np.convolve(texts, np.ones(WINDOW_LINES, int))[WINDOW_LINES // 2:][:len(texts)]
        core = np.flatnonzero((sums >= SURGE_SHARE * np.median(sums[texts > 0])) & (texts > 0))
        start = len(lines) - 1 - _reach(texts[::-1], lengths[::-1], len(lines) - 1 - int(core[0]))
        end = _reach(texts, lengths, int(core[-1])) + 1
    return "\n".join(line for line, length in zip(lines[start:end], lengths[start:end]) if length)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Takes page_id, url and html; returns page_id, url and text for each row."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html").mapInArrow(
        extracted, RESULT)
