"""Extract the main text of web pages by scoring their block-level DOM elements."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.llm.frames import AliasedFrame, chunked_udf

# HTML elements grouped by purpose. All others are treated as inline, and their tags are stripped.
_PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre address caption figcaption summary".split()
)
_CONTAINER_TAGS = set(
    "article main section div form center blockquote figure details ul ol dl table tr td th".split()
)
_PROSE_TAGS = set("ul ol dl li blockquote".split())
_BOILERPLATE_TAGS = set("nav menu header footer aside dialog fieldset".split())
_IGNORED_TAGS = set(
    "title script style noscript template iframe object svg canvas audio video button select textarea".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_TREE_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _IGNORED_TAGS
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords matched in class, id and role attributes. Layout keywords may also appear on a full-page wrapper.
_ADVERT_WORDS = set(
    "ad ads adsense adsbygoogle adslot advert adverts advertisement advertising sponsor sponsored promo "
    "anzeige werbung publicidad publicite".split()
)
_CLUTTER_WORDS = _ADVERT_WORDS | set(
    "comment comments commentlist reply replies respond responses discussion disqus kommentar kommentare comentario "
    "comentarios commentaire commentaires cookie cookies consent gdpr notice alert popup modal dialog newsletter "
    "subscribe signup share sharing social related recommended breadcrumb breadcrumbs pagination pager "
    "copyright".split()
)
_LAYOUT_WORDS = set(
    "nav navbar navigation menu header masthead banner topbar toolbar footer foot contentinfo sidebar side aside "
    "complementary widget search".split()
)
_CONTENT_WORDS = set("article content main post entry story body text".split())
_NAME_WORDS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_CONTENT_BONUS = 25
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_WRAPPER_SHARE = 0.5
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. Character
    references are decoded, blocks are joined in document order, and Unicode whitespace collapses to one space.

    Null, empty or textless HTML yields an empty string, and malformed markup is parsed best-effort. Ties go
    to the first container. Pages are processed independently, so there is no shuffle, duplicate rows get
    identical results and empty input produces no rows. The new columns replace any of the same name.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_from_html(html or "") for html in batch.to_pylist()],
            pa.string(),
        )

    aliased = AliasedFrame(pages)
    extracted_df = aliased.rows.withColumn(
        "text", chunked_udf(extract_batch, "string")(aliased["html"].cast("string"))
    )
    return aliased.restore(
        extracted_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def extract_text_from_html(html: str) -> str:
    """Return the text of the page's highest-scoring container and any siblings that continue its content."""
    page = _Page(html)
    _remove_boilerplate(page)
    _propagate_scores(page)
    best = max(
        (node for node in page.nodes if node.points),
        key=lambda node: node.score,
        default=None,
    )
    if best is None:
        return ""
    best = _find_article_root(best)
    selected = {
        node
        for node in page.nodes
        if node is best or (node.parent is best.parent and _is_continuation(node, best))
    }
    for node in page.nodes:
        is_menu = (
            node.link_density > _MAX_LINK_DENSITY
            and node.tag in _CONTAINER_TAGS - {"td", "th"}
        )
        if node.parent in selected and not is_menu:
            selected.add(node)
    return " ".join(text for node, text, _ in page.blocks if node in selected)


@dataclass(eq=False)
class _Node:
    tag: str
    parent: "_Node | None"
    names: set[str]
    hidden: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0

    @classmethod
    def of(
        cls, tag: str, parent: "_Node", attributes: list[tuple[str, str | None]]
    ) -> "_Node":
        attr_map = {name: value or "" for name, value in attributes}
        labels = (
            " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
            if attr_map
            else ""
        )
        hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        return cls(
            tag, parent, {word.lower() for word in _NAME_WORDS.findall(labels)}, hidden
        )

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def heads_article(self) -> bool:
        return self.tag == "header" and self.parent.tag == "article"

    @property
    def is_furniture(self) -> bool:
        """Whether the node is hidden or boilerplate. In an article's header, everything but ``h1`` is boilerplate."""
        if self.parent is not None and self.parent.heads_article:
            return self.tag != "h1"
        return self.hidden or (self.tag in _BOILERPLATE_TAGS and not self.heads_article)

    @property
    def is_clutter(self) -> bool:
        return not self.names.isdisjoint(_CLUTTER_WORDS)

    @property
    def is_layout(self) -> bool:
        return self.tag == "form" or not self.names.isdisjoint(_LAYOUT_WORDS)

    @property
    def claims_content(self) -> bool:
        return self.tag in ("article", "main") or not self.names.isdisjoint(
            _CONTENT_WORDS
        )

    @property
    def score(self) -> float:
        return (self.points + _CONTENT_BONUS * self.claims_content) * (
            1 - self.link_density
        )


class _Page(HTMLParser):
    """A page parsed into ``nodes``, parents first, and ``blocks`` of (node, text, link character count)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("body", None, set())]
        self.blocks = []
        self._open, self._holder, self._open_tags = (
            self.nodes[0],
            self.nodes[0],
            Counter(),
        )
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        # The inline element being skipped, and the nesting depth of its tag.
        self._skipped, self._skip_depth = None, 0
        self.feed(html.removeprefix("\ufeff"))
        self.close()
        self._end_block()

    def handle_starttag(self, tag, attrs):
        if self._skip_depth:
            self._skip_depth += tag == self._skipped.tag
        elif (
            attrs
            and tag not in _TREE_TAGS
            and tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
        ):
            inline_node = _Node.of(tag, self._open, attrs)
            if inline_node.hidden or not inline_node.names.isdisjoint(_ADVERT_WORDS):
                self._skipped, self._skip_depth = inline_node, 1
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag in _TREE_TAGS:
            if tag not in _IGNORED_TAGS and not self._unread:
                self._end_block()
                while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    self._leave()
            self._open = _Node.of(tag, self._open, attrs)
            self._open_tags[tag] += 1
            self.nodes.append(self._open)

    def handle_endtag(self, tag):
        if self._skip_depth:
            self._skip_depth -= tag == self._skipped.tag
        if tag == "a":
            self._in_link = False
        elif tag in self._open_tags:
            while self._leave() != tag:
                pass
            if tag not in _IGNORED_TAGS and not self._unread:
                self._end_block()
                self._in_link = False
        elif tag == "p":
            self._end_block()

    def handle_data(self, data):
        if not self._skip_depth and not self._unread:
            self._holder = self._open
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def parse_marked_section(self, i, report=1):
        """Treat ``<![...`` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    @property
    def _unread(self) -> bool:
        return not _IGNORED_TAGS.isdisjoint(self._open_tags)

    def _leave(self) -> str:
        if self._skip_depth and self._skipped.parent is self._open:
            self._skip_depth = 0
        tag, self._open = self._open.tag, self._open.parent
        self._open_tags[tag] -= 1
        if not self._open_tags[tag]:
            del self._open_tags[tag]
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self._holder, text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0

    def subtrees(self, predicate: Callable[[_Node], bool]) -> set[_Node]:
        """Return the nodes matching ``predicate`` and all their descendants."""
        matched = set()
        for node in self.nodes:
            if node.parent in matched or predicate(node):
                matched.add(node)
        return matched

    def wrappers(self, inner_nodes: Iterable[_Node]) -> set[_Node]:
        """Return the nodes among ``inner_nodes`` and their ancestors that contain most of the page's text."""
        candidates = set(inner_nodes)
        for node in reversed(self.nodes[1:]):
            if node in candidates:
                candidates.add(node.parent)
        return {
            node
            for node in candidates
            if node.chars > _WRAPPER_SHARE * self.nodes[0].chars
        }

    def measure(self) -> None:
        """Recompute each node's text and link character counts from the blocks in its subtree."""
        for node in self.nodes:
            node.chars = node.link_chars = 0
        for node, text, link_chars in self.blocks:
            node.chars += len(text)
            node.link_chars += link_chars
        for node in reversed(self.nodes[1:]):
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars


def _remove_boilerplate(page: _Page) -> None:
    """Remove blocks whose tags or attributes mark them as boilerplate.

    Some sites wrap the whole page in a form, or in a class such as ``sidebar-left``. Such a wrapper is kept
    if removing it would leave no container marked as content.
    """
    page.measure()
    h1_wrappers = page.wrappers(node for node in page.nodes if node.tag == "h1")
    boilerplate = page.subtrees(
        lambda node: node.is_furniture or (node.is_clutter and node not in h1_wrappers)
    )
    dropped = boilerplate | page.subtrees(lambda node: node.is_layout)
    content_nodes = {
        node
        for node in page.nodes
        if node.claims_content and node.chars and node not in boilerplate
    }
    if content_nodes <= dropped:
        preserved = page.wrappers(content_nodes) if content_nodes else h1_wrappers
        dropped = boilerplate | page.subtrees(
            lambda node: node.is_layout and node not in preserved
        )
    page.blocks = [
        block
        for block in page.blocks
        if block[0] not in dropped and not block[0].heads_article
    ]


def _propagate_scores(page: _Page) -> None:
    """Score each block by comma count and length, and add the score to its ancestors with decaying weights."""
    page.measure()
    for node, text, _ in page.blocks:
        score = (
            min(len(text) / 25, 1)
            + text.count(",")
            + text.count("，")
            + min(len(text) / 100, 3)
        )
        ancestor = node.parent if node.tag in _PARAGRAPH_TAGS else node
        ancestor.own_points += score
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor is not None:
                ancestor.points += score * weight
                ancestor = ancestor.parent


def _find_article_root(best: _Node) -> _Node:
    """Return the ``article`` enclosing ``best``, falling back to the outermost node with the same text."""
    node = best
    while node is not None and node.tag != "article":
        node = node.parent
    if node is not None:
        return node
    while best.parent is not None and not best.claims_content:
        if best.parent.chars > best.chars and best.tag not in _PROSE_TAGS:
            break
        best = best.parent
    return best


def _is_continuation(sibling: _Node, best: _Node) -> bool:
    """Return whether ``sibling`` continues the content of ``best``.

    If ``best`` is marked as content, only an ``h1`` or a sibling also marked as content can qualify.
    """
    same_markup = (sibling.tag, sibling.names) == (best.tag, best.names)
    if sibling.link_density > _MAX_LINK_DENSITY / 2:
        return False
    if best.tag == "article":
        return same_markup and sibling.points >= _SIBLING_SCORE_RATIO * best.points
    if sibling.tag == "h1" or (same_markup and (best.names or best.tag == "section")):
        return True
    if best.claims_content and not sibling.claims_content:
        return False
    # Count only the sibling's direct paragraphs, since comment threads nest each comment in its own container.
    min_score = max(
        _SIBLING_SCORE_RATIO * best.points,
        _MIN_SIBLING_SCORE / (2 if same_markup else 1),
    )
    return (
        sibling.tag in _PARAGRAPH_TAGS | _PROSE_TAGS or sibling.own_points >= min_score
    )
