"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011)."""

import math
import re
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from starlex.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT_TAG,
    Node,
    parse,
)
from starlex.llm.rows import text_or_empty

# Boilerplate markers: tag names, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies copyright disclaimer discussion footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_COMMENT_WORDS = frozenset("comment commentlist comments replies reply respond".split())
_ARTICLE_WORDS = frozenset("article content entry post section story".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" and "tag-cookies" describe an element's context or topic, not the element itself.
_QUALIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# An element with the title and this much non-link text is not a page header, regardless of its class or id.
_MIN_TITLED_TEXT_CHARS = 400
# Minimum non-link text (about two sentences) for an element with a boilerplate class or id to count as prose.
_MIN_PROSE_CHARS = 200
# Multiplier applied to the density sum for each hint: being inside an <article> or <main>, and accompanying the title.
_HINT_WEIGHT = 3
_LANDMARK_TAGS = ("article", "main")
# Maximum length of the author name or date at the start or end of a user comment.
_MAX_BYLINE_CHARS = 50
_TABLE_STRUCTURE_TAGS = ("table", "tbody", "tr")


def _name_words(node: Node) -> set[str]:
    names = _QUALIFIER.sub(
        "", f"{node.attributes.get('class', '')} {node.attributes.get('id', '')}"
    )
    return {word.lower() for word in _WORD.findall(names)}


def _is_hidden(node: Node) -> bool:
    has_hidden_attribute = (
        "hidden" in node.attributes or node.attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        _HIDING_STYLE.search(node.attributes.get("style", ""))
    )


def _is_link(node: Node) -> bool:
    return node.tag == "a" and "href" in node.attributes


def _is_explicit_boilerplate(node: Node) -> bool:
    return (
        node.tag in _BOILERPLATE_TAGS
        or node.attributes.get("role") in _BOILERPLATE_ROLES
        or _is_hidden(node)
    )


def _is_boilerplate(node: Node, page_chars: int) -> bool:
    if node.has_main or node.tag == "body":
        return False
    if _is_explicit_boilerplate(node):
        return True
    # Class and id are only hints. Ignore them for a title with substantial text, and for headings (named by topic).
    is_content = node.tag == "article" or node.chars - node.link_chars > min(
        page_chars / 2, _MIN_TITLED_TEXT_CHARS
    )
    if (
        (node.has_title and is_content)
        or node.tag in HEADING_TAGS
        or node.parent.tag in ("code", "pre")
    ):
        return False
    words = _name_words(node)
    if node.tag == "header" or ("header" in words and node.tag in CONTAINER_TAGS):
        is_in_article = node.parent.tag in ("article", "main", "section")
        return not is_in_article and _ARTICLE_WORDS.isdisjoint(
            words | _name_words(node.parent)
        )
    return node.tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words)


def _has_comment_name(node: Node) -> bool:
    return node.tag not in HEADING_TAGS and not _COMMENT_WORDS.isdisjoint(
        _name_words(node)
    )


def _is_comment_container(node: Node) -> bool:
    """Whether an element is mostly a thread. Under the name of one, a single byline or named comment is enough."""
    if 2 * node.thread_chars > node.chars:
        return True
    items = [
        child
        for child in _non_empty_children(node)
        if child.tag != "p" and child.tag not in HEADING_TAGS
    ]
    return _has_comment_name(node) and (
        any(map(_has_byline, [node, *items])) or any(map(_has_comment_name, items))
    )


def _prose_chars(node: Node) -> int:
    """Return the non-link text length of an element flagged as boilerplate only by its class or id.

    Returns 0 if the element is short, link-heavy or a comment thread.
    """
    chars = node.chars - node.link_chars + node.disputed_chars
    if (
        chars < _MIN_PROSE_CHARS
        or 2 * chars < node.chars
        or node.in_link
        or node.tag in ("form", "header")
    ):
        return 0
    return 0 if _is_explicit_boilerplate(node) or _is_comment_container(node) else chars


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, penalized by the link density of the node and of the whole page."""
    if node.chars == node.link_chars:
        return 0.0
    tags = max(node.tags, 1)
    link_tags = max(node.link_tags, 1)
    link_chars = max(node.link_chars, 1)
    link_penalty = node.chars / (node.chars - node.link_chars) * link_chars
    log_base = math.log(
        link_penalty + body.link_chars / body.chars * node.chars + math.e
    )
    return (
        node.chars
        / tags
        * math.log(node.chars / link_chars * tags / link_tags, log_base)
    )


def compute_node_metrics(nodes: list[Node]) -> None:
    """Compute the counts and densities of a page's nodes in place.

    Boilerplate is counted as link text, and a comment thread adds nothing to its parent's density sum. A layout table
    and its rows are marked ``is_frame``: only their cells can be selected as the article.

    A class or id such as "related-work" may just describe a section's topic. Prose in such an element is treated as
    regular text inside an ``<article>``, or in a ``<section>`` that is a sibling of the title. Elsewhere it is
    ambiguous (``disputed_chars``): it counts as link text so that it cannot bias the selection, but is kept if the
    selected article contains it.
    """
    for node in nodes:
        node.chars = len(" ".join(node.text.split()))
        if parent := node.parent:
            node.landmark = node if node.tag in _LANDMARK_TAGS else parent.landmark
            node.in_link = parent.in_link or _is_link(node)
    page_chars = sum(node.chars for node in nodes)
    title_parents = {node.parent for node in nodes if node.tag == "h1"}
    for node in reversed(nodes):
        prose_chars = 0
        if node.tag != TEXT_TAG:
            node.has_title |= node.tag == "h1" and node.chars > 0
            node.has_main |= node.tag == "main" or node.attributes.get("role") == "main"
            node.is_thread = node.parent is not None and _is_comment_thread(node)
            node.thread_chars = node.chars if node.is_thread else node.thread_chars
            node.is_frame = node.tag in _TABLE_STRUCTURE_TAGS and any(
                map(_contains_layout_cell, node.children)
            )
            if _is_boilerplate(node, page_chars):
                prose_chars = _prose_chars(node)
                scope = node.parent.landmark or nodes[0]
                is_in_article = scope.tag == "article" or (
                    node.tag == "section" and node.parent in title_parents
                )
                node.is_boilerplate = not (prose_chars and is_in_article)
        counts_as_link = node.is_boilerplate or _is_link(node)
        if counts_as_link:
            node.link_chars, node.link_tags, node.disputed_chars = (
                node.chars,
                node.tags,
                prose_chars,
            )
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.disputed_chars += node.disputed_chars
            parent.thread_chars += node.thread_chars
            parent.tags += node.tags + (node.tag != TEXT_TAG)
            parent.link_tags += node.link_tags + counts_as_link
            parent.has_title |= node.has_title and not node.is_boilerplate
            parent.has_main |= node.has_main
    for node in nodes:
        node.density = composite_density(node, nodes[0])
        if parent := node.parent:
            node.is_frame &= (
                _is_page_level_table(node, page_chars)
                if node.tag == "table"
                else parent.is_frame
            )
            parent.density_sum += 0 if node.is_thread else node.density


def _contains_layout_cell(part: Node) -> bool:
    """Return whether a table element is, or contains, a cell holding a container or multiple blocks rather than data."""
    if part.tag != "td":
        return part.is_frame
    block_tags = [child.tag for child in part.children if child.tag in BLOCK_TAGS]
    return len(block_tags) > 1 or not CONTAINER_TAGS.isdisjoint(block_tags)


def _is_page_level_table(table: Node, page_chars: int) -> bool:
    """Return whether a table holds most of the page's text and is not embedded among an article's paragraphs."""
    if table.landmark or 2 * table.chars <= page_chars:
        return False
    return table.parent.tag == "body" or not any(
        sibling.tag in ("h1", "p") for sibling in table.parent.children
    )


def _non_empty_children(node: Node) -> list[Node]:
    return [child for child in node.children if child.chars]


def _has_byline(item: Node) -> bool:
    """Return whether an element starts with a short child element, or starts with a block and ends with a short link.

    A heading is never a byline, and a plain paragraph counts only if it ends with a colon.
    """
    while len(children := _non_empty_children(item)) == 1:
        item = children[0]
    if not children or children[0].tag in HEADING_TAGS:
        return False
    first = children[0]
    last = children[-1]
    max_chars = min(_MAX_BYLINE_CHARS, item.chars // 2)
    if first.tag in BLOCK_TAGS and last.chars <= max_chars and _is_mostly_links(last):
        return True
    if first.tag == TEXT_TAG or first.chars > max_chars:
        return False
    is_plain_paragraph = (
        first.tag == "p"
        and not first.attributes
        and all(child.tag == TEXT_TAG for child in first.children)
    )
    return not is_plain_paragraph or first.children[-1].text.rstrip().endswith(":")


def _has_author_link(item: Node) -> bool:
    children = _non_empty_children(item)
    return any(map(_is_mostly_links, children[:1] + children[-1:]))


def _is_comment_thread(node: Node) -> bool:
    """Return whether an element is structured like a comment thread: nearly all its text is in items with a byline."""
    if node.has_title or len(node.children) < 2:
        return False
    # List items in an article can also start with a short label, but it is rarely a link.
    lists = (
        child
        for child in node.children
        if child.tag in ("ol", "ul")
        and all(map(_has_author_link, _non_empty_children(child)))
    )
    items = [
        item
        for group in (node, *lists)
        for item in _non_empty_children(group)
        if item.tag in CONTAINER_TAGS or item.tag == "li"
    ]
    comments = list(filter(_has_byline, items)) if len(items) > 1 else []
    return (
        len(comments) > 1
        and node.chars - sum(comment.chars for comment in comments) <= _MAX_BYLINE_CHARS
    )


def _iter_content_elements(body: Node) -> Iterator[Node]:
    """Yield elements in document order, skipping boilerplate and comment thread subtrees."""
    stack = [body]
    while stack:
        node = stack.pop()
        if not (node.tag == TEXT_TAG or node.is_boilerplate or node.is_thread):
            yield node
            stack += reversed(node.children)


def _content_score(node: Node) -> float:
    if node.is_frame:
        return 0.0
    is_titled = node.has_title and {"h1", "p"} <= {child.tag for child in node.children}
    in_titled_article = (
        node.landmark is not None
        and node.landmark.tag == "article"
        and node.landmark.has_title
    )
    return node.density_sum * _HINT_WEIGHT ** (
        (node.landmark is not None) + in_titled_article + is_titled
    )


def _is_article_continuation(sibling: Node, node: Node, threshold: float) -> bool:
    """Return whether a sibling of the selected subtree is the article's title or another part of the article."""
    css_class = node.attributes.get("class")
    same_tag_and_class = css_class and (
        sibling.tag,
        sibling.attributes.get("class"),
    ) == (node.tag, css_class)
    if same_tag_and_class and (sibling.density >= threshold or sibling.disputed_chars):
        return True
    if node.has_title:
        return False
    if node.parent.tag == "body":
        return sibling.tag in HEADING_TAGS and not _is_mostly_links(sibling)
    return (sibling.tag in PROSE_TAGS and not node.parent.is_frame) or (
        sibling.has_title and not _is_mostly_links(sibling)
    )


def _is_mostly_links(node: Node) -> bool:
    return 2 * node.link_chars > node.chars


def _trim_container(container: Node) -> None:
    """Mark non-article children before and after the article's paragraphs as boilerplate.

    A nested container before the title indicates a flat page layout, in which case every leading or trailing ``<div>``
    with less text than the article is marked. Otherwise, and always inside an ``<article>``, only a leading or
    trailing comment thread is marked.
    """
    children = _non_empty_children(container)
    if sum(child.tag == "p" for child in children) < 2:
        return

    def is_non_content(child: Node) -> bool:
        return not child.has_title and (
            child.tag not in PROSE_TAGS or _is_mostly_links(child)
        )

    leading, trailing = (
        list(takewhile(is_non_content, ordered))
        for ordered in (children, reversed(children))
    )
    is_flat_layout = container.tag != "article" and any(
        child.tag in CONTAINER_TAGS for child in leading
    )
    article_chars = sum(child.chars for child in children) - sum(
        child.chars for child in leading + trailing
    )
    for child in leading + trailing:
        if (
            is_flat_layout and child.tag == "div" and child.chars < article_chars
        ) or child.is_thread:
            child.is_boilerplate, child.disputed_chars = True, 0


def _is_section_start(node: Node) -> bool:
    while node.tag in CONTAINER_TAGS and node.tag != "section":
        node = _non_empty_children(node)[0]
    return node.tag == "section" or node.tag in HEADING_TAGS


def _trim_page(page: Node) -> None:
    """Treat ambiguous prose at the start and end of a page as boilerplate.

    When the whole page is selected, class and id hints are the only signal of where the article ends. A ``<section>``,
    or a trailing element that starts with a heading, is kept because it may continue the article.
    """

    def is_trimmable(child: Node) -> bool:
        return _is_mostly_links(child) and child.tag != "section"

    def is_trimmable_at_end(child: Node) -> bool:
        return is_trimmable(child) and not (
            child.disputed_chars and _is_section_start(child)
        )

    children = _non_empty_children(page)
    for child in (
        *takewhile(is_trimmable, children),
        *takewhile(is_trimmable_at_end, reversed(children)),
    ):
        for node in (
            child,
            *(
                descendant
                for element in _iter_content_elements(child)
                for descendant in element.children
            ),
        ):
            node.disputed_chars = 0


def _select_article_nodes(body: Node) -> tuple[list[Node], float]:
    """Return the article's subtrees and the minimum density on the path from the top-scoring node to the body."""
    node = max(_iter_content_elements(body), key=_content_score)
    scope = node.landmark or body
    threshold = min(ancestor.density for ancestor in node.path())
    # A single paragraph, list or section may score highest, so walk up to its enclosing container.
    while node is not scope and (scope.tag == "article" or not _is_container(node)):
        node = node.parent
    _trim_container(node)
    if node.disputed_chars and node.landmark is None and node.chars == body.chars:
        _trim_page(node)
    before, after = [], [node]
    while node is not scope:
        siblings = node.parent.children
        index = siblings.index(node)
        before += (
            sibling
            for sibling in reversed(siblings[:index])
            if _is_article_continuation(sibling, node, threshold)
        )
        after += (
            sibling
            for sibling in siblings[index + 1 :]
            if _is_article_continuation(sibling, node, threshold)
        )
        node = node.parent
    return before[::-1] + after, threshold


def _is_container(node: Node) -> bool:
    """Return whether an element wraps multi-block content, rather than being a single block or section of it."""
    if node.tag == "section":
        return node.has_title
    return (node.tag in CONTAINER_TAGS or node.tag == "td") and any(
        child.tag in BLOCK_TAGS or child.tag == "br" for child in node.children
    )


def _is_link_list(node: Node, threshold: float) -> bool:
    is_group = node.tag in CONTAINER_TAGS or node.tag in ("ol", "table", "ul")
    is_link_heavy = 2 * (node.link_chars - node.disputed_chars) > node.chars
    return (
        is_group and not node.has_title and is_link_heavy and node.density < threshold
    )


def _iter_text_blocks(subtrees: list[Node], threshold: float) -> Iterator[str]:
    """Yield the whitespace-normalized text of each block. ``None`` on the stack marks a block boundary."""
    stack: list[Node | None] = [None, *reversed(subtrees)]
    fragments = []
    while stack:
        node = stack.pop()
        if node is None or node.tag == "br":
            yield " ".join("".join(fragments).split())
            fragments = []
        elif node.tag == TEXT_TAG:
            fragments.append(node.text)
        else:
            is_dropped = (
                node.is_boilerplate and not node.disputed_chars
            ) or _is_link_list(node, threshold)
            children = [] if is_dropped else node.children[::-1]
            stack += [None, *children, None] if node.tag in BLOCK_TAGS else children


def extract_article_text(html: str) -> str:
    """Extract the main text of a page, one block per line in document order, with whitespace collapsed."""
    nodes = parse(html.removeprefix("\ufeff"))
    compute_node_metrics(nodes)
    if nodes[0].chars == nodes[0].link_chars:
        return ""
    return "\n".join(filter(None, _iter_text_blocks(*_select_article_nodes(nodes[0]))))


def main_text(html: Column | str = "html") -> Column:
    """Return a column of article text, without menus, headers, footers, sidebars, notices, ads, forms and comments.

    The subtree with the highest sum of child densities is the core of the article. The minimum density on its path
    to the body is the threshold for including similar siblings and for dropping link lists inside it. Within the
    article, an element with a boilerplate class or id is dropped only if it is also short, link-heavy or a comment
    thread. A null or empty page, or one without an article, returns an empty string. Malformed HTML never raises.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py()) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return extract(text_or_empty(html))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text`` and ``n_chars``, overwriting any existing columns with those names."""
    return (
        pages.withColumn("text", main_text())
        .withColumn("n_chars", length("text").cast("bigint"))
        .drop("html")
    )
