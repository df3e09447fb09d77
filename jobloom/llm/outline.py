"""Parse an HTML page into text runs and the hashed element subtrees that contain them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from html.parser import HTMLParser
from itertools import accumulate, groupby

from xxhash import xxh3_64_intdigest

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object option script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Tokens in a class or id attribute that indicate boilerplate rather than article content.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# For elements with optional end tags: start tag -> (tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits, so long numeric character references are truncated.
# Eight significant digits are enough to show that the value is not a valid code point.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element spanning the text runs from ``first`` (inclusive) to ``stop`` (exclusive).

    ``is_furniture`` flags boilerplate, and ``is_unread`` flags hidden or non-content elements that are always skipped.
    """

    def __init__(
        self,
        tag: str,
        first: int,
        is_article: bool,
        is_boilerplate: bool,
        is_skipped: bool,
    ):
        self.tag = tag
        self.first = first
        self.stop = first
        self.is_article = is_article
        self.is_furniture = is_boilerplate
        self.is_unread = is_skipped
        self.parts, self.hash = [tag], 0


class Outline(HTMLParser):
    """HTML parser that tolerates missing or unmatched end tags and any nesting depth. Hashes exclude attributes."""

    def __init__(self, html: str):
        super().__init__()
        self._runs: list[tuple[int, str]] = []
        self._elements: list[Element] = []
        self._open = [Element("", 0, False, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._block = self._open_articles = 0
        self.feed(_LONG_REFERENCE.sub(r"&#\1", html))
        self.close()
        while len(self._open) > 1:
            self._end_innermost()

    def subtree_hashes(self) -> list[int]:
        return sorted(
            {element.hash for element in self._elements if element.tag in BLOCK_TAGS}
        )

    def content_hash(self) -> int:
        return _hash(self.main_text(()))

    def main_text(self, template_hashes: Container[int]) -> str:
        """Return the text outside template and boilerplate elements, limited to the article if the page marks one."""
        skipped = [
            element
            for element in self._elements
            if element.is_unread or element.hash in template_hashes
        ]
        boilerplate = [element for element in self._elements if element.is_furniture]
        articles = [element for element in self._elements if element.is_article]
        mask = self._covered(articles)
        text = self._text(mask, skipped + boilerplate)
        if not text and (
            candidates := [article for article in articles if not article.is_furniture]
        ):
            # A page-level wrapper can be misclassified as boilerplate, e.g. a form or a "with-sidebar" class.
            longest = max(candidates, key=lambda article: article.stop - article.first)
            non_layout = [
                element
                for element in boilerplate
                if not _is_article_wrapper(element, longest)
            ]
            text = self._text(
                [True] * len(self._runs), skipped + boilerplate
            ) or self._text(mask, skipped + non_layout)
        return text or self._text([True] * len(self._runs), skipped + boilerplate)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            self._end({"p"}, SKIPPED_TAGS)
            if tag in IMPLIED_END_TAGS:
                self._end(*IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._begin(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in BLOCK_TAGS
        self._end(HEADINGS if tag in HEADINGS else {tag})

    def handle_data(self, data: str) -> None:
        self._runs.append((self._block, data))
        self._open[-1].parts.append(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i)

    def _begin(self, tag: str, attrs: dict[str, str]) -> None:
        is_article = tag in ("article", "main")
        is_boilerplate = tag in BOILERPLATE_TAGS
        is_skipped = tag in SKIPPED_TAGS
        exempt = {"header"} if self._open_articles else set()
        if attrs and tag not in ("html", "body", "main"):
            role = attrs.get("role", "").lower()
            names = map(
                str.lower,
                _NAME_PARTS.findall(f"{attrs.get('class', '')} {attrs.get('id', '')}"),
            )
            is_article |= (
                role in ("main", "article") or attrs.get("itemprop") == "articleBody"
            )
            is_boilerplate |= role in BOILERPLATE_ROLES or bool(
                BOILERPLATE_NAMES.intersection(names) - exempt
            )
            is_skipped |= "hidden" in attrs or "display:none" in attrs.get(
                "style", ""
            ).replace(" ", "")
        self._open.append(
            Element(
                tag,
                len(self._runs),
                is_article,
                is_boilerplate and tag not in exempt,
                is_skipped,
            )
        )
        self._open_tags[tag] += 1
        self._open_articles += is_article

    def _end(self, tags: Iterable[str], scope_boundaries: Container[str] = ()) -> None:
        """Close the innermost in-scope open element matching ``tags``, along with its descendants."""
        if not any(map(self._open_tags.get, tags)):
            return
        for depth, element in enumerate(reversed(self._open), start=1):
            if element.tag in scope_boundaries:
                return
            if element.tag in tags:
                break
        for _ in range(depth):
            self._end_innermost()

    def _end_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._open_articles -= element.is_article
        element.stop = len(self._runs)
        if element.stop > element.first:
            element.hash = _hash("\0".join(filter(None, element.parts)))
            self._open[-1].parts.append(str(element.hash))
            self._elements.append(element)

    def _covered(self, elements: Iterable[Element]) -> list[int]:
        deltas = [0] * (len(self._runs) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.stop] -= 1
        return list(accumulate(deltas))

    def _text(self, include_mask: Iterable[int], excluded: Iterable[Element]) -> str:
        runs = [
            run
            for run, keep, drop in zip(
                self._runs, include_mask, self._covered(excluded)
            )
            if keep and not drop
        ]
        blocks = (
            "".join(text for _, text in block)
            for _, block in groupby(runs, key=lambda run: run[0])
        )
        return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _is_article_wrapper(element: Element, article: Element) -> bool:
    return (
        element.tag in ("div", "section", "form")
        and element.first <= article.first
        and article.stop <= element.stop
    )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1
