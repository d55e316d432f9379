"""Infer each website's template from the tokens that its pages share.

A token is an element or a run of text, identified by its path from the root. Its occurrence vector
holds its count on each page of the host. Tokens generated by the same part of a template have equal
vectors and form an equivalence class. Content not covered by any class is data that fills a slot.

See Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.arrays import to_record_batches, iter_rows
from quayside.llm.corpus import require_positive, staging
from quayside.llm.markup import Page, token
from quayside.scratch import materialize

_TOKEN_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "token": pa.int64(),
        "parent": pa.int64(),
        "is_text": pa.bool_(),
        "count": pa.int64(),
        "prose": pa.int64(),
        "linked": pa.int64(),
    }
)
_SLOT_TYPE = pa.struct(
    {"role": pa.int64(), "prose": pa.float64(), "linked": pa.float64()}
)
_TEMPLATE_TYPE = pa.struct(
    {"fixed": pa.list_(pa.int64()), "slots": pa.list_(_SLOT_TYPE)}
)
_TEMPLATE_SCHEMA = pa.schema({"host": pa.string(), "template": _TEMPLATE_TYPE})

_ROOT = 0


def host() -> Column:
    """Extract the lowercased host from ``url``, or an empty string if it has none."""
    pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
    return lower(regexp_extract(coalesce("url", lit("")), pattern, 1)).alias("host")


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.05
) -> DataFrame:
    """Infer the ``template`` of each ``host`` from its ``pages`` (``url``, ``html``).

    A template lists the ``fixed`` text tokens and the ``slots``: roles with their average prose and
    link character counts per page. A class must occur on at least ``min_pages`` pages and
    ``min_share`` of its host's pages, which caps a template at ``1 / min_share`` times the average
    page size. Hosts with too few pages, and pages without a host or HTML, are skipped.

    Occurrence vectors are never materialized. Each is represented by a sum of (page, count) hashes,
    which Spark partially aggregates, so a heavily skewed host does not bottleneck on a single task.
    """
    require_positive(min_pages=min_pages, min_share=min_share)
    host_pages = pages.select(
        host(), xxhash64("url", "html"), col("html").cast("binary")
    )
    host_pages = host_pages.where("host <> '' AND html IS NOT NULL")
    tokens = host_pages.mapInArrow(_tokenize_pages, from_arrow_schema(_TOKEN_SCHEMA))
    tokens = tokens.groupBy("host", "token", "parent", "is_text").agg(
        F.sum(xxhash64("page", "count").cast("decimal(20, 0)")).alias("vector"),
        F.count("*").alias("pages"),
        F.sum("prose").alias("prose"),
        F.sum("linked").alias("linked"),
    )
    with staging(pages.sparkSession) as stage:
        shared_tokens = stage(tokens.where(col("pages") >= min_pages))
        page_counts = shared_tokens.where(col("token") == _ROOT).select(
            "host", col("pages").alias("size")
        )
        frequent_tokens = shared_tokens.join(page_counts, "host").where(
            col("pages") >= min_share * col("size")
        )
        member = struct("token", "parent", "is_text", "pages", "prose", "linked")
        classes = frequent_tokens.groupBy("host", "vector").agg(
            collect_list(member).alias("members")
        )
        classes_by_host = classes.groupBy("host").agg(collect_list("members"))
        return materialize(
            classes_by_host.mapInArrow(
                _build_templates, from_arrow_schema(_TEMPLATE_SCHEMA)
            )
        )


def build_class_tree(classes: list[list[dict]]) -> dict[tuple[int, ...], list[dict]]:
    """Build a tree of equivalence classes, mapping each node's path of class ids to its members.

    Traversing from the root, each token joins the enclosing node of its own class if there is one.
    Otherwise it creates or joins a node of its class under its parent's node. A class whose tokens
    lie in different parts of the page shares a vector only by chance, so it is invalid and is split.
    """
    children = defaultdict(list)
    for class_id, members in enumerate(classes):
        for member in members:
            children[member["parent"]].append((class_id, member))
    nodes, stack = defaultdict(list), [(None, ())]
    while stack:
        parent, parent_path = stack.pop()
        for class_id, member in children.pop(parent, ()):
            path = (
                parent_path[: parent_path.index(class_id) + 1]
                if class_id in parent_path
                else (*parent_path, class_id)
            )
            nodes[path].append(member)
            stack.append((member["token"], path))
    return nodes


def _build_template(classes: list[list[dict]]) -> dict:
    """Build one host's template. Text-only nodes count as shared article content, not fixed text."""
    nodes = build_class_tree(classes).values()
    members = [
        member
        for node in nodes
        if not all(member["is_text"] for member in node)
        for member in node
    ]
    elements = {member["token"]: member for member in members if not member["is_text"]}
    fixed_texts = [
        member
        for member in members
        if member["is_text"] and member["parent"] in elements
    ]
    for text in fixed_texts:
        elements[text["parent"]]["prose"] -= text["prose"]
        elements[text["parent"]]["linked"] -= text["linked"]
    slots = [
        {
            "role": role,
            "prose": element["prose"] / element["pages"],
            "linked": element["linked"] / element["pages"],
        }
        for role, element in sorted(elements.items())
        if element["prose"] or element["linked"]
    ]
    return {"fixed": sorted(text["token"] for text in fixed_texts), "slots": slots}


def _build_templates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates = (
        (hostname, _build_template(classes)) for hostname, classes in iter_rows(batches)
    )
    return to_record_batches(templates, _TEMPLATE_SCHEMA)


def _tokenize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (hostname, page_hash, *token_stats)
        for hostname, page_hash, html in iter_rows(batches)
        for token_stats in _count_page_tokens(Page(html.decode("utf-8", "replace")))
    )
    return to_record_batches(rows, _TOKEN_SCHEMA)


def _count_page_tokens(page: Page) -> Iterator[tuple]:
    """Return each distinct token on a page with its frequency and prose and link character counts."""
    keys = [
        (element.role, page.elements[element.parent].role, False)
        for element in page.elements
    ]
    keys[0] = (_ROOT, None, False)
    counts = Counter(keys)
    prose_chars = Counter()
    link_chars = Counter()
    for block in page.blocks:
        role = page.elements[block.element].role
        text_key = (token(role, block.text), role, True)
        counts[text_key] += 1
        for key in (text_key, keys[block.element]):
            prose_chars[key] += len(block.text) - block.linked
            link_chars[key] += block.linked
    return (
        (*key, count, prose_chars[key], link_chars[key])
        for key, count in counts.items()
    )
