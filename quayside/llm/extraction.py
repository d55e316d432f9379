"""Extract the main text of web pages from the article slots of each site's template."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from quayside.llm.corpus import pack_row, unpack_row
from quayside.llm.markup import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    TextBlock,
    Page,
    token,
)
from quayside.llm.templates import infer_templates, host

# Minimum ratio of link to non-link characters for a slot to count as a link list.
_LINK_LIST_RATIO = 4

# Score multiplier for a container that is marked as the article or follows the headline.
_LEAD_WEIGHT = 3


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column to ``pages`` (``url``, ``html``) with one article block per line.

    ``templates`` is the output of ``infer_templates`` and is inferred from ``pages`` by default.
    Static template text is dropped, and the container whose slots hold the most prose across the
    site is selected as the article. This ranks a short article above a long advert and detects
    notices that have no descriptive name. Elements marked as boilerplate, such as ``nav``, are also
    dropped.

    A page without a template is scored on its own text. Null or empty HTML yields empty text.
    Duplicate rows are preserved, and ties between containers go to the first one.
    """
    templates = infer_templates(pages) if templates is None else templates

    @arrow_udf("string")
    def extract(
        html_docs: pa.Array, hosts: pa.Array, page_templates: pa.Array
    ) -> pa.Array:
        template_cache, texts = {}, []
        for html, hostname, template in zip(
            html_docs, hosts.to_pylist(), page_templates, strict=True
        ):
            if hostname not in template_cache:
                template = template.as_py() or {"fixed": [], "slots": []}
                template_cache[hostname] = set(template["fixed"]), {
                    slot["role"]: slot for slot in template["slots"]
                }
            texts.append(
                main_text(
                    Page(html.as_py().decode("utf-8", "replace")),
                    *template_cache[hostname]
                )
            )
        return pa.array(texts, pa.string())

    joined_df = pages.select(pack_row(pages), host()).join(templates, "host", "left")
    html_bytes = coalesce("row.html", lit("")).cast("binary")
    return unpack_row(joined_df, text=extract(html_bytes, "host", "template"))


def main_text(page: Page, static_tokens: set[int], slots: dict[int, dict]) -> str:
    """Extract one page's article text using its template's static text tokens and slots."""
    is_boilerplate = _flag_boilerplate(page)
    blocks = [
        b
        for b in page.blocks
        if not is_boilerplate[b.element] and not _is_link_list_entry(page, b, slots)
    ]
    content_blocks = [
        b
        for b in blocks
        if token(page.elements[b.element].role, b.text) not in static_tokens
    ]
    # If every page of a site shows the same article, it looks like static text and has no slot.
    has_slot = any(
        element.role in slots
        for element, flagged in zip(page.elements, is_boilerplate)
        if not flagged
    )
    blocks = content_blocks if content_blocks or has_slot else blocks

    root = _find_article_root(page, blocks, slots)
    in_article = [False] * len(page.elements)
    for idx, element in enumerate(page.elements):
        # Per the HTML standard, a nested article is a comment on the outer one.
        is_comment = element.tag == "article" == page.elements[root].tag
        in_article[idx] = idx == root or in_article[element.parent] and not is_comment
    article_blocks = [b for b in blocks if in_article[b.element]]
    headlines = [b for b in blocks if page.elements[b.element].tag == "h1"]
    if not any(in_article[b.element] for b in headlines):
        article_blocks = [b for b in headlines if b.element < root][
            -1:
        ] + article_blocks
    return "\n".join(block.text for block in article_blocks)


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag boilerplate elements and their descendants.

    A wrapper around the headline and most of the text is exempt, even with a name like
    ``has-sidebar``. Headings in an article's header are also exempt.
    """
    elements = page.elements
    prose_chars = [0] * len(elements)
    has_h1_or_main = [element.tag in ("h1", "main") for element in elements]
    for block in page.blocks:
        prose_chars[block.element] += len(block.text) - block.linked
    for idx in range(len(elements) - 1, 0, -1):
        prose_chars[elements[idx].parent] += prose_chars[idx]
        has_h1_or_main[elements[idx].parent] |= has_h1_or_main[idx]
    is_boilerplate = [False] * len(elements)
    for idx, element in enumerate(elements):
        parent = elements[element.parent]
        can_be_wrapper = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        is_wrapper = (
            can_be_wrapper
            and has_h1_or_main[idx]
            and 2 * prose_chars[idx] > prose_chars[0]
        )
        in_article_header = (
            parent.tag == "header" and elements[parent.parent].tag == "article"
        )
        ancestor = (
            parent.parent
            if in_article_header and element.tag in HEADING_TAGS
            else element.parent
        )
        is_boilerplate[idx] = (
            is_boilerplate[ancestor] or element.furniture and not is_wrapper
        )
    return is_boilerplate


def _is_link_list_entry(page: Page, block: TextBlock, slots: dict[int, dict]) -> bool:
    """Return whether a block is a link list entry; always false for paragraphs and headings."""
    element = page.elements[block.element]
    if element.tag == "p" or element.tag in HEADING_TAGS:
        return False
    block_stats = {"prose": len(block.text) - block.linked, "linked": block.linked}
    slot_stats = slots.get(element.role, block_stats)
    return all(
        stats["linked"] >= _LINK_LIST_RATIO * stats["prose"]
        for stats in (block_stats, slot_stats)
    )


def _find_article_root(
    page: Page, blocks: list[TextBlock], slots: dict[int, dict]
) -> int:
    """Return the index of the element that contains the article."""
    elements = page.elements
    containers = [0] * len(elements)
    articles = [0] * len(elements)
    for idx, element in enumerate(elements):
        containers[idx] = (
            idx if element.tag in CONTAINER_TAGS else containers[element.parent]
        )
        articles[idx] = articles[element.parent] or (
            idx if element.tag == "article" else 0
        )

    scores = Counter({0: 0})
    block_counts = Counter()
    lead_container = None
    after_headline = False
    for block in blocks:
        scores[containers[block.element]] += len(block.text) - block.linked
        block_counts[containers[block.element]] += 1
        if after_headline and lead_container is None:
            lead_container = containers[block.element]
        after_headline = elements[block.element].tag == "h1"
    for container, role in {
        (containers[b.element], elements[b.element].role) for b in blocks
    }:
        scores[container] += slots[role]["prose"] if role in slots else 0
    for container in scores:
        scores[container] *= (
            _LEAD_WEIGHT if articles[container] or container == lead_container else 1
        )

    idx = min(scores, key=lambda candidate: (-scores[candidate], candidate))
    best = elements[idx]
    num_same_role = sum(
        other.role == best.role and other.parent == best.parent for other in elements
    )
    is_fragment = num_same_role > 1 and (
        best.tag == "section" or best.name or block_counts[idx] == 1
    )
    return articles[idx] or (best.parent if is_fragment else idx)
