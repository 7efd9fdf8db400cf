"""A small element tree of a web page, kept as parallel lists."""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text a browser doesn't show as page text.
HIDDEN = frozenset("head script style template noscript title iframe object svg select "
                   "textarea button canvas audio video datalist annotation annotation-xml".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table "
                   "thead tbody tfoot tr caption blockquote pre figure figcaption address header "
                   "footer nav aside form fieldset legend details summary dialog hr".split())
#: A start tag ends an open element of these, unless one of the others lies between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """The elements of a page in document order.

    ``tags``, ``parents`` (index, -1 for the root), ``depths`` and ``tokens``
    (words of id, class and role) are by element; ``texts`` holds (element,
    text) in page order.  Unclosed and misnested tags are closed as browsers
    do in the common cases; comments and declarations are dropped.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths = ["#page"], [-1], [0]
        self.tokens: list[list[str]] = [[]]
        self.texts: list[tuple[int, str]] = []
        self._open = [0]
        self.feed(html)
        self.close()

    def _end(self, tags: set[str], within: set[str] = frozenset()) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[k]]
            if tag in tags:
                del self._open[k:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end({"p"}, {"table", "article", "section", "div", "li", "td"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in ("br", "td", "th"):
            self.texts.append((self._open[-1], " "))
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.depths.append(len(self._open))
        self.tokens.append([t.lower() for name, value in attrs
                            if name in ("id", "class", "role") and value
                            for t in _TOKEN.findall(value)])
        if tag not in VOID:
            self._open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self._open.pop()

    def handle_endtag(self, tag: str) -> None:
        self._end({tag})

    def handle_data(self, data: str) -> None:
        self.texts.append((self._open[-1], data))
