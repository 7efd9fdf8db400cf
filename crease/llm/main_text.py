"""Main text of web pages by boosted trees over the elements of the page.

Each element gets the probability that it holds main text, from its tag, the
words in its id, class and role, its depth and siblings, and the text and
links below it.  Decoding then chooses elements for the page as a whole: an
element left out takes all below it along, so no choice contradicts one above
or below it, and among those choices the likeliest is taken.

The trees are trained on pages composed here from the parts that pages are
made of, with varying markup: with telling tags, telling class names, or
neither, where only position, length and links tell.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.llm.boosting import Trees, fit
from crease.llm.html_tree import BLOCKS, HIDDEN, Page

#: Words in ids, classes and roles, by the part of a page that they speak of.
TOKENS = {
    "main": "article content main post story entry body text prose news chapter",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toc pagination pager tabs toolbar",
    "frame": "header masthead banner footer foot copyright colophon legal logo",
    "side": "sidebar side aside related recommended recommendations widget widgets rail more tags "
            "archive trending popular teaser",
    "notice": "cookie cookies consent notice alert popup modal overlay newsletter subscribe "
              "subscription signup paywall gdpr privacy message dialog",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion "
              "adsense dfp outbrain taboola",
    "talk": "comment comments reply replies respond discussion disqus thread reader readers "
            "feedback review reviews",
    "tool": "form search login share sharing social follow rating buttons print contact",
}
TAGS = {"main": "article main", "menu": "nav menu", "frame": "header footer", "side": "aside",
        "tool": "form fieldset button input", "heading": "h1 h2 h3 h4 h5 h6", "text": "p blockquote pre",
        "list": "ul ol dl", "item": "li dt dd", "box": "div section", "link": "a",
        "table": "table tbody tr td th", "inline": "b i em strong span u small sub sup code q cite"}
TRAINING_PAGES = 500

_TOKEN_KIND = {word: i for i, words in enumerate(TOKENS.values()) for word in words.split()}
_TAG_KIND = {tag: i for i, tags in enumerate(TAGS.values()) for tag in tags.split()}
_BAD = (1 << len(TOKENS)) - 2


def page_features(page: Page) -> np.ndarray:
    """A row of features for every element."""
    n = len(page.tags)
    parents = page.parents
    length, linked, stops, elements, paragraphs = ([0] * n for _ in range(5))
    for node, text in page.texts:
        size = len(text) - text.count(" ")
        length[node] += size
        stops[node] += text.count(".") + text.count(",")
    own = length.copy()
    for i in range(n - 1, 0, -1):
        up = parents[i]
        if page.tags[i] == "a":
            linked[i] = length[i]
        elif page.tags[i] == "p":
            paragraphs[i] += 1
        length[up] += length[i]
        linked[up] += linked[i]
        stops[up] += stops[i]
        elements[up] += elements[i] + 1
        paragraphs[up] += paragraphs[i]
    kinds, above, tag_above = [0] * n, [0] * n, [0] * n
    place, brothers = [0] * n, [0] * n
    for i in range(1, n):
        up = parents[i]
        for token in page.tokens[i]:
            if token in _TOKEN_KIND:
                kinds[i] |= 1 << _TOKEN_KIND[token]
        above[i] = above[up] | kinds[up]
        tag_above[i] = tag_above[up] | 1 << _TAG_KIND.get(page.tags[up], 20)
        place[i] = brothers[up]
        brothers[up] += 1
    up = np.array(parents)
    length, linked, stops, elements, own, kinds, above, tag_above, place, brothers, paragraphs = map(
        np.array, (length, linked, stops, elements, own, kinds, above, tag_above, place, brothers,
                   paragraphs))
    tags = np.array([_TAG_KIND.get(t, 20) for t in page.tags])
    some = np.maximum(length, 1)
    columns = [
        *((tags == k) for k in range(len(TAGS))), *((kinds >> k & 1) for k in range(len(TOKENS))),
        (above & _BAD) > 0, above & 1, (tag_above >> 0) & 1,
        (tag_above & 0b11110) > 0, np.array(page.depths), np.log1p(length), np.log1p(own),
        linked / some, stops / some, length / (elements + 1), np.log1p(paragraphs),
        length / np.maximum(length[up], 1), place / np.maximum(brothers[up], 1),
        np.log1p(brothers[up]), length / max(int(length[0]), 1)]
    return np.stack(columns, axis=1).astype(np.float64)


def choose(parents: list[int], chance: np.ndarray) -> np.ndarray:
    """The likeliest set of elements in which none is kept below one left out."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    keep, leave = np.log(chance).tolist(), np.log1p(-chance).tolist()
    for i in range(len(parents) - 1, 0, -1):
        leave[parents[i]] += leave[i]
        keep[parents[i]] += max(keep[i], leave[i])
    kept = [True] * len(parents)
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and keep[i] > leave[i]
    return np.array(kept)


def extract(html: str | None, model: Trees) -> str:
    """Main text of one page: its blocks in page order, parted by two line
    breaks, white space within a block turned into single spaces.  A null or
    empty page gives an empty text."""
    if not html:
        return ""
    page = Page(html)
    kept = choose(page.parents, model(page_features(page)))
    n = len(page.tags)
    shown, block = [True] * n, [0] * n
    for i in range(1, n):
        up = page.parents[i]
        shown[i] = shown[up] and page.tags[i] not in HIDDEN
        block[i] = i if page.tags[i] in BLOCKS else block[up]
    out: list[str] = []
    last, pieces = None, []
    for node, text in page.texts:
        if not (kept[node] and shown[node]):
            continue
        if block[node] != last:
            out.append(" ".join("".join(pieces).split()))
            last, pieces = block[node], []
        pieces.append(text)
    out.append(" ".join("".join(pieces).split()))
    return "\n\n".join(filter(None, out))


class _Composer:
    """Made-up pages; text of the article is marked with ``MARK``."""
    MARK = "\x01"

    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)

    def _chance(self, p: float) -> bool:
        return self.random.random() < p

    def _pick(self, words: str | list[str]) -> str:
        words = words.split() if isinstance(words, str) else words
        return words[self.random.integers(len(words))]

    def _words(self, least: int, most: int) -> str:
        n = int(np.exp(self.random.uniform(np.log(least), np.log(most + 1))))
        letters = self.random.integers(97, 123, (n, 12)).astype(np.uint8)
        words = [bytes(w[:k]).decode() for w, k in zip(letters, self.random.integers(1, 12, n))]
        end = self._pick([". ", ", ", " ", "!! ", " "])
        return " ".join(w + (end.strip() if i % 9 == 8 else "") for i, w in enumerate(words)) + "."

    def _part(self, kind: str, inner: str, plain: float = 0.0) -> str:
        """``inner`` in an element that tells its kind by tag, by class or, with
        the probability ``plain``, not at all."""
        if self._chance(plain):
            return f"<div>{inner}</div>"
        tag = self._pick(TAGS[kind]) if kind in TAGS and self._chance(0.5) else ""
        if tag and tag not in ("button", "input", "fieldset"):
            return f"<{tag}>{inner}</{tag}>"
        name = self._pick(TOKENS[kind])
        name = self._pick([name, f"site-{name}", f"{name}-box", f"c1 {name}", f"{name}Inner"])
        tag = self._pick("div div section ul" if kind == "menu" else "div div section aside")
        return f'<{tag} {self._pick("class class id")}="{name}">{inner}</{tag}>'

    def _links(self, least: int, most: int) -> str:
        items = [f'<a href="/{i}">{self._words(1, 4)}</a>'
                 for i in range(self.random.integers(least, most + 1))]
        return (f"<ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>" if self._chance(0.7)
                else " ".join(items))

    def _other(self) -> str:
        """A part that isn't main text."""
        kind = self._pick("menu side notice advert talk tool advert notice")
        text = f"<p>{self._words(2, 40)}</p>" if self._chance(0.5) else self._words(2, 40)
        inner = {"menu": self._links(2, 9),
                 "side": f"<h3>{self._words(1, 4)}</h3>" + self._links(2, 8),
                 "talk": "".join(f"<div><b>{self._words(1, 2)}</b><p>{self._words(2, 60)}</p></div>"
                                 for _ in range(self.random.integers(1, 6))),
                 "tool": f"<label>{self._words(1, 5)}</label><input><button>go</button>"}
        return self._part(kind, inner.get(kind, text))

    def _article(self) -> str:
        out = [f"<h1>{self.MARK}{self._words(1, 12)}</h1>"] if self._chance(0.8) else []
        for _ in range(self.random.integers(1, 12)):
            text = self.MARK + self._words(1, 90)
            kind = self.random.integers(20)
            if kind < 12:
                link = f' <a href="/x">{self._words(1, 3)}</a> ' if self._chance(0.2) else ""
                out.append(f"<p>{text}{link}</p>" if self._chance(0.8) else f"<p><b>{text}<br>")
            elif kind < 17:
                out.append((f"<h2>{self.MARK}{self._words(1, 6)}</h2><p>{text}</p>",
                            f"<ul><li>{text}</li><li>{self.MARK}{self._words(1, 20)}</li></ul>",
                            f"<blockquote>{text}</blockquote>", f"<div>{text}</div>",
                            f"<table><tr><td>{text}</td><td>{self.MARK}7</td></tr></table>",
                            )[kind - 12])
            elif kind < 19 and len(out) > 1:
                out.append(self._other())
            else:
                out.append(text)
        return self._part("main", "".join(out), plain=0.2)

    def page(self) -> str:
        head = [self._part("frame", self._words(1, 8) + self._links(0, 5)), self._part(
            "menu", self._links(2, 12))]
        parts = [x for x in head if self._chance(0.7)]
        parts += [self._other() for _ in range(self.random.integers(0, 3))]
        middle = self._article() + "".join(
            self._other() for _ in range(self.random.integers(0, 3)))
        parts.append(f"<div>{middle}</div>" if self._chance(0.4) else middle)
        if self._chance(0.8):
            parts.append(self._part("frame", self._words(2, 30)))
        return f"<html><head><title>{self._words(1, 9)}</title></head><body>{''.join(parts)}</body>"


@lru_cache(maxsize=1)
def trained() -> Trees:
    """Trees fitted to ``TRAINING_PAGES`` composed pages; the same each time."""
    composer, rows, labels = _Composer(3), [], []
    for _ in range(TRAINING_PAGES):
        page = Page(composer.page())
        main = np.zeros(len(page.tags), bool)
        for k, (node, text) in enumerate(page.texts):
            if composer.MARK in text:
                main[node] = True
                page.texts[k] = (node, text.replace(composer.MARK, ""))
        for i in range(len(main) - 1, 0, -1):
            main[page.parents[i]] |= main[i]
        inline = [i for i, tag in enumerate(page.tags) if tag not in BLOCKS and i]
        for i in inline:
            main[i] |= main[page.parents[i]]
        rows.append(page_features(page))
        labels.append(main)
    return fit(np.concatenate(rows), np.concatenate(labels).astype(float))


def main_text(html: Column) -> Column:
    """``extract`` as a column, with the model trained by ``trained``."""
    model = trained()

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py(), model) for page in pages], pa.string())

    return text(html)
