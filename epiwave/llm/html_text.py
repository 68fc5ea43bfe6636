"""The main text of web pages: boosted trees judge the nodes of a page, one decision for the tree follows.

Pages that mark their article with <article> or <main> teach the model. Their markup is also
rewritten in several ways (plain containers with telling or meaningless names, added
sidebars, comments, notices and forms), so that the trees learn to do without the marks.
"""

from __future__ import annotations

import re
from html import unescape
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwave.llm.batches import bounded_sample, map_texts
from epiwave.llm.boosting import BoostedTrees

PIECES = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|button|iframe|object|title)\b.*?(?:</\1\s*>|\Z)
                        |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that stand in a line of text; all others but br begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter nobr output picture progress q ruby rp rt s samp small source span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag ends if it is still open, unless one of the elements in LISTS lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table".split())
#: Words in class, id and role that hint at what a part of a page is for.
SIDE_WORDS = frozenset("""ad ads advert advertisement sponsored promo banner popup modal cookie consent notice alert nav navbar navigation menu breadcrumb
    breadcrumbs header masthead footer copyright legal sidebar aside widget related recommended trending share social follow subscribe newsletter signup login
    search form comment comments reply replies discussion disqus respond pagination pager toolbar tags meta author""".split())
MAIN_WORDS = frozenset("article main content post entry body text story page blog news detail prose".split())
SIDE_TAGS = frozenset("nav footer aside form header menu dialog fieldset".split())


class Page:
    """Blocks of text and the block elements around them, in page order."""

    def __init__(self, html: str | None):
        self.tags, self.names, self.parents = ["body"], [frozenset()], [-1]
        self.owner: list[int] = []  # the innermost block element of each block
        self.texts: list[str] = []
        self.linked: list[int] = []  # characters of the block inside links
        open_, links, fresh, at, html = [("body", 0)], 0, True, 0, html or ""

        def add(text: str) -> None:
            nonlocal fresh
            if fresh and not text.isspace():
                self.owner.append(open_[-1][1])
                self.texts.append("")
                self.linked.append(0)
                fresh = False
            if not fresh:
                self.texts[-1] += text
                self.linked[-1] += len(text) if links else 0

        for m in PIECES.finditer(html):
            if m.start() > at:
                add(html[at:m.start()])
            at = m.end()
            tag = (m[3] or "").lower()
            if not tag:
                continue
            if tag == "br":
                add(" ")
            elif tag == "a":
                links = 0 if m[2] else 1
            elif tag in INLINE:
                continue
            elif m[2]:
                fresh, links = True, 0
                for i in range(len(open_) - 1, 0, -1):
                    if open_[i][0] == tag:
                        del open_[i:]
                        break
            else:
                fresh, links = True, 0
                if tag in ("html", "body"):
                    continue
                if open_[-1][0] == "p":
                    open_.pop()
                for i in range(len(open_) - 1, 0, -1):
                    if open_[i][0] in LISTS:
                        break
                    if open_[i][0] in ENDS.get(tag, ()):
                        del open_[i:]
                        break
                if tag in EMPTY:
                    continue
                self.parents.append(open_[-1][1])
                self.tags.append(tag)
                words = " ".join(a or b or c for a, b, c in NAMES.findall(m[4])) if m[4] else ""
                self.names.append(frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower())) if words else frozenset())
                open_.append((tag, len(self.tags) - 1))
        if at < len(html):
            add(html[at:])
        self.texts = [" ".join(unescape(t).split()) for t in self.texts]

    def features(self) -> np.ndarray:
        """One row for each block element: own marks, marks above, text, links, density, depth and siblings."""
        n = len(self.tags)
        parents = np.array(self.parents)
        own = np.zeros((n, 9))  # characters, linked characters, sentence marks, blocks, elements; children, depth, side marks, main marks
        for node, text, linked in zip(self.owner, self.texts, self.linked, strict=True):
            own[node, :4] += len(text), min(linked, len(text)), sum(map(text.count, ".,;!?")), 1
        own[:, 4] = 1
        place = np.zeros(n)
        above = np.zeros((n, 2))
        for i in range(n):
            own[i, 7] = len(self.names[i] & SIDE_WORDS) + (self.tags[i] in SIDE_TAGS)
            own[i, 8] = len(self.names[i] & MAIN_WORDS) + (self.tags[i] in ("article", "main"))
            if i:
                p = parents[i]
                place[i] = own[p, 5]
                own[p, 5] += 1
                own[i, 6] = own[p, 6] + 1
                above[i] = above[p] + own[p, 7:9]
        for i in range(n - 1, 0, -1):
            own[parents[i], :5] += own[i, :5]
        chars, linked, marks, blocks, elements, children, depth, side, main = own.T
        up = np.maximum(parents, 0)
        kind = np.array([1 if t in ("p", "blockquote", "pre") else 2 if t[0] == "h" and t[1:].isdigit() else 3 if t in ("li", "ul", "ol", "dl", "dt", "dd") else 0 for t in self.tags])
        return np.stack([np.log1p(chars), linked / (chars + 1), marks / (chars + 1), chars / (elements + 1), chars / (blocks + 1), chars / (chars[0] + 1),
                         chars / (chars[up] + 1), children, depth, place / (children[up] + 1), children[up], side, main, above[:, 0], above[:, 1], kind], 1)

    def decide(self, log_odds: np.ndarray) -> np.ndarray:
        """Which elements to keep: the likeliest choice in which nothing lies inside a dropped element."""
        n = len(log_odds)
        best = log_odds.copy()  # gain of keeping the element, with the best choice below it
        for i in range(n - 1, 0, -1):
            if best[i] > 0:
                best[self.parents[i]] += best[i]
        kept = best > 0
        for i in range(1, n):
            kept[i] &= kept[self.parents[i]]
        return kept

    def labels(self) -> np.ndarray | None:
        """1 for elements of the marked article and those around it, without side parts; None if nothing is marked."""
        state = np.zeros(len(self.tags))
        for i, tag in enumerate(self.tags):
            inside = i and state[self.parents[i]] == 2
            if inside and tag not in SIDE_TAGS and not self.names[i] & SIDE_WORDS or not inside and tag in ("article", "main"):
                state[i] = 2
        if not state.any():
            return None
        for i in range(len(state) - 1, 0, -1):
            if state[i]:
                state[self.parents[i]] = max(1, state[self.parents[i]])
        return (state > 0).astype(float)


#: A page in small, for tables whose pages mark no article.
SKELETON = ("<body><header><p>Site name</p></header><nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>All</a></li></ul></nav><article><h1>A heading</h1>"
            + "<p>Some sentences of the article, long enough to be read, follow here. They go on for a while.</p>" * 4 + "</article><footer><p>Imprint</p></footer></body>")


def rewritten(html: str, rng: Random) -> tuple[str, str]:
    """The page with other markup, and the same with its article marked as before, element for element."""
    main = rng.choice(['class="post-content"', 'id="content"', 'class="entry"', 'class="x1"', "", 'class="story-body"'])
    names = {"nav": ["menu", "navigation", "x2"], "footer": ["footer", "site-footer", "x3"], "aside": ["sidebar", "widget"], "header": ["header", "masthead"]}
    line = rng.choice(re.findall(r"<p[^>]*>([^<]{20,300})", html) or ["A line of text that stands beside the article."])
    some = [f'<{t} class="{c}">{b}</{t}>' for t, c, b in (
        ("aside", "sidebar", f"<h3>More</h3><ul><li><a href='/1'>{line[:40]}</a></li><li><a href='/2'>{line[-40:]}</a></li></ul>"),
        ("section", "comments", f"<h3>Comments</h3><div class='comment'><p>{line}</p></div><div class='comment'><p>{line[::-1]}</p></div>"),
        ("div", "cookie-notice", f"<p>{line[:120]}</p>"), ("form", "newsletter", f"<p>{line[:60]}</p><label>Mail</label>"), ("div", "ad", f"<p>{line[:90]}</p>"))]
    before, after = "".join(rng.sample(some, rng.randint(0, 2))), "".join(rng.sample(some, rng.randint(0, 3)))
    html = re.sub(r"(?i)<(article|main)\b", lambda m: before + m[0], html, count=1)
    html = re.sub(r"(?i)</(article|main)>", lambda m: rng.choice(some) * (rng.random() < 0.3) + m[0] + after, html, count=1)
    marked = html
    if rng.random() < 0.7:
        html = re.sub(r"(?i)<(article|main)\b[^>]*>", f"<div {main}>", html)
        html = re.sub(r"(?i)</(article|main)>", "</div>", html)
        marked = re.sub(r"(?i)</(article|main)>", lambda m: m[0], marked)
        for tag, classes in names.items():
            html = re.sub(rf"(?i)<{tag}\b[^>]*>", f'<div class="{rng.choice(classes)}">', html)
            html = re.sub(rf"(?i)</{tag}>", "</div>", html)
    return html, marked


def train(pages: list[str], seed: int = 5) -> BoostedTrees:
    """Fit on pages as they are and rewritten; pages without a marked article teach nothing."""
    rng, rows, labels = Random(seed), [], []
    for html in [*pages, *[SKELETON] * 40]:
        for seen, marked in ((html, html), rewritten(html, rng), rewritten(html, rng)):
            page, want = Page(seen), Page(marked).labels()
            if want is not None and len(want) == len(page.tags):
                rows.append(page.features())
                labels.append(want)
    return BoostedTrees().fit(np.concatenate(rows), np.concatenate(labels))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    parsed = [Page(html) for html in pages]
    if not parsed:
        return []
    odds = model.log_odds(np.concatenate([p.features() for p in parsed]))
    out, at = [], 0
    for page in parsed:
        kept = page.decide(odds[at:at + len(page.tags)])
        at += len(page.tags)
        out.append("\n\n".join(t for t, node in zip(page.texts, page.owner, strict=True) if t and kept[node]))
    return out


def fit_page_model(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html", rows: int = 300, most_chars: int = 100_000) -> BoostedTrees:
    """Train on about ``rows`` pages of at most ``most_chars`` characters; extraction itself has no such limit."""
    short = pages.filter(F.length(html_col) <= most_chars)
    got = bounded_sample(short, id_col, rows).select(id_col, html_col).toLocalIterator()
    return train([r[1] for r in sorted(got, key=lambda r: str(r[0]))])


def extract_main_text(pages: DataFrame, model: BoostedTrees, *, html_col: str = "html", carry=("page_id", "url")) -> DataFrame:
    """The article of every whole page: its blocks in page order, an empty line between them.

    Character references are decoded and white space within a block is one space. Null and
    empty pages, and those without an article, have an empty text. Repeated rows stay.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    return map_texts(pages, lambda: lambda texts: [main_texts(texts, shared.value)], "text string", text_col=html_col, carry=carry, max_chars=1 << 22)
