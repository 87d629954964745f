"""Extract the main text of web pages using one inferred wrapper (page template) per host.

All pages are used for inference. Each task aggregates its pages into one partial wrapper per host, and these are
merged in a two-stage salted aggregation, so a skewed host is never collected in one task. A wrapper records which
text nodes are template constants and which are variable slots, and how much prose each slot holds across the host's
pages. A page's article is the part that matches the slots containing the prose.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm import wrappers
from tallyhouse.llm.arrays import iter_text_slices
from tallyhouse.llm.columns import (
    limit_arrow_batch_size,
    pack_row,
    named,
    get_shuffle_partitions,
    unpack_with_results,
)
from tallyhouse.llm.html_tokens import HEADING_TAGS, TEXT, Element, parse_page
from tallyhouse.llm.urls import extract_host
from tallyhouse.llm.wrappers import Node
from tallyhouse.operators.joins import materialize_for_join
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

_WRAPPER_SCHEMA = "host string, wrapper string"
_MAX_HOSTS_IN_MEMORY = 256
_MERGE_SALTS = 256
# Wrappers up to this size are joined to every page. Larger ones are sent once per chunk of the host's pages.
_MAX_JOINED_WRAPPER_BYTES = 64 << 10
_PAGES_PER_CHUNK = 1000

# Elements that can be part of an article but are never its container.
_PROSE_TAGS = frozenset(
    f"{TEXT} p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre figure".split()
)
_BOX_HEADING_KEY = re.compile(r"h[2-6]\b")
_RECORD_KEY = re.compile(r"(div|article)\b")
# Fraction of its parent's prose a container needs to be the article, without and with a title or semantic tag.
_DOMINANT_SHARE, _MARKED_SHARE = 0.6, 0.15
_MAX_LINK_DENSITY = 0.6
# Constant text gets a small weight to handle hosts whose few pages all contain the same article.
_CONSTANT_WEIGHT = 0.1


def _build_wrapper_batch(by_host: dict[str, Node]) -> pa.RecordBatch:
    columns = [
        list(by_host),
        [wrappers.to_json(wrapper) for wrapper in by_host.values()],
    ]
    return pa.record_batch(
        [pa.array(column, pa.string()) for column in columns], ["host", "wrapper"]
    )


def _iter_host_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Yield (host, text) for each row, where the text is page HTML or wrapper JSON."""
    for hosts, texts in (batch.columns for batch in batches):
        for row_slice in iter_text_slices(texts):
            yield from zip(hosts[row_slice].to_pylist(), texts[row_slice].to_pylist())


def _infer_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    by_host: dict[str, Node] = {}
    for host, html in _iter_host_texts(batches):
        page_wrapper = wrappers.build_wrapper(parse_page(html))
        by_host[host] = (
            wrappers.merge(by_host[host], page_wrapper)
            if host in by_host
            else page_wrapper
        )
        if len(by_host) >= _MAX_HOSTS_IN_MEMORY:
            yield _build_wrapper_batch(by_host)
            by_host = {}
    yield _build_wrapper_batch(by_host)


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for host, host_rows in groupby(_iter_host_texts(batches), key=lambda row: row[0]):
        yield _build_wrapper_batch(
            {
                host: reduce(
                    wrappers.merge, (wrappers.from_json(text) for _, text in host_rows)
                )
            }
        )


def infer_wrappers(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Infer one `wrapper` per `host` from all its pages, as JSON readable by `wrappers.from_json`.

    Alignment is greedy, so a wrapper's structure can depend on the order in which pages are stored.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host_pages = pages.select(
        extract_host(named(url_column)).alias("host"), named(html_column).alias("html")
    )
    partials = host_pages.filter("host IS NOT NULL AND html != ''").mapInArrow(
        _infer_partial_wrappers, _WRAPPER_SCHEMA
    )
    for partition_keys in (
        ["host", pmod(xxhash64("wrapper"), lit(_MERGE_SALTS))],
        ["host"],
    ):
        sorted_partials = partials.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        partials = sorted_partials.mapInArrow(_merge_partial_wrappers, _WRAPPER_SCHEMA)
    return partials


def _is_constant(node: Node) -> bool:
    return node.constant is not None and node.pages > 1


def _is_record_list(node: Node) -> bool:
    """Return whether a node is a constant heading followed by repeated containers, such as comments or teasers."""
    if len(node.groups) < 2:
        return False
    if node.record_box is None:
        heading, *rest = node.groups
        captions = (
            text
            for child in heading.nodes.values()
            for group in child.groups
            for text in group.nodes.values()
        )
        has_heading = all(map(_BOX_HEADING_KEY.match, heading.nodes)) and any(
            map(_is_constant, captions)
        )
        has_records = any(
            group.repeated and all(map(_RECORD_KEY.match, group.nodes))
            for group in rest
        )
        node.record_box = has_heading and has_records
    return node.record_box


def _count_prose_chars(node: Node) -> float:
    """Return a node's weighted character count over all pages, excluding links, record lists and boilerplate elements."""
    if node.key == TEXT:
        return (node.chars - node.link_chars) * (
            _CONSTANT_WEIGHT if _is_constant(node) else 1
        )
    if _is_record_list(node):
        return 0
    if node.prose is None:
        node.prose = sum(
            _count_prose_chars(child)
            for group in node.groups
            for key, child in group.nodes.items()
            if key[0] != "!"
        )
    return node.prose


def _content_children(element: Element, node: Node) -> list[tuple[Element, Node]]:
    pairs = wrappers.match_children(element, node)
    return [
        (child, match)
        for child, match in pairs
        if child.chars and not child.marginal and not _is_record_list(match)
    ]


def _find_article_parts(element: Element, node: Node) -> list[tuple[Element, Node]]:
    """Find the article by descending into the container with the prose, including any sibling that holds the title."""
    children = _content_children(element, node)
    has_own_title = element.tag != "page" and any(
        child.tag == "h1" for child, _ in children
    )
    if element.tag == "article" or has_own_title:
        return [(element, node)]
    weights = {
        id(match): _count_prose_chars(match) / match.pages for _, match in children
    }
    total = sum(weights.values())

    def score_container(child: Element, match: Node) -> tuple[bool, bool, bool, float]:
        weight = weights[id(match)]
        qualifies_by_title = child.has_title and (
            child.tag == "article" or weight >= _MARKED_SHARE * total
        )
        qualifies_by_tag = (
            child.tag in ("article", "main") and weight >= _MARKED_SHARE * total
        )
        return (
            qualifies_by_title,
            qualifies_by_tag,
            weight >= _DOMINANT_SHARE * total,
            weight,
        )

    containers = [pair for pair in children if pair[0].tag not in _PROSE_TAGS]
    best = max(containers, key=lambda pair: score_container(*pair), default=None)
    if best is None or not any(score_container(*best)[:-1]):
        return [(element, node)]
    parts = []
    for child, match in children:
        if match is best[1]:
            parts += _find_article_parts(child, match)
        elif (
            child.has_title
            and not best[0].has_title
            and _count_prose_chars(match) > _CONSTANT_WEIGHT * child.chars * match.pages
        ):
            parts.append((child, match))
    return parts


class _TextBlock(NamedTuple):
    """A block of text. `heads` is true for the title and for headings above text that varies between pages."""

    text: str
    constant: bool
    heads: bool


def _extract_text_blocks(
    element: Element, node: Node, n_articles: int, in_title: bool = False
) -> list[_TextBlock]:
    """Return an element's text blocks, skipping link lists. Fixed text in most of the host's articles is `constant`."""
    if element.tag == TEXT:
        is_prose = in_title or node.link_chars <= _MAX_LINK_DENSITY * node.chars
        return (
            [
                _TextBlock(
                    element.text,
                    _is_constant(node) and 2 * node.pages > n_articles,
                    in_title,
                )
            ]
            if is_prose
            else []
        )
    blocks_by_child = {
        id(child): _extract_text_blocks(
            child, match, n_articles, in_title or element.tag == "h1"
        )
        for child, match in _content_children(element, node)
    }
    for child, next_child in pairwise(element.children):
        if child.tag in HEADING_TAGS and not all(
            block.constant for block in blocks_by_child.get(id(next_child), [])
        ):
            blocks_by_child[id(child)] = [
                block._replace(heads=True)
                for block in blocks_by_child.get(id(child), [])
            ]
    return [block for blocks in blocks_by_child.values() for block in blocks]


def extract_page_text(html: str | None, wrapper: Node | None) -> str:
    """Extract the article text of one page. If no wrapper is given, one is built from the page itself."""
    page = parse_page(html)
    parts = _find_article_parts(page, wrapper or wrappers.build_wrapper(page))
    blocks = [
        block
        for element, node in parts
        for block in _extract_text_blocks(element, node, node.pages)
    ]
    # If no body text varies, the host's pages are duplicates of one article, so keep the constant blocks.
    has_variable_text = any(not block.heads and not block.constant for block in blocks)
    return "\n\n".join(
        block.text
        for block in blocks
        if block.heads or not (block.constant and has_variable_text)
    )


def _extract_from_joined_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract article text from page rows that have been joined with their wrappers."""
    load_wrapper = lru_cache(_MAX_HOSTS_IN_MEMORY)(wrappers.from_json)
    for batch in batches:
        for row_slice in iter_text_slices(batch["html"]):
            pairs = zip(
                batch["html"][row_slice].to_pylist(),
                batch["wrapper"][row_slice].to_pylist(),
            )
            texts = [
                extract_page_text(html, wrapper and load_wrapper(wrapper))
                for html, wrapper in pairs
            ]
            yield pa.record_batch(
                {"row": batch["row"][row_slice], "text": pa.array(texts, pa.string())}
            )


def _partition_into_chunks(pages: DataFrame, site_wrappers: DataFrame) -> DataFrame:
    """Partition the pages of the hosts in `site_wrappers` into chunks, each starting with a wrapper-only row."""
    n_chunks = least(
        ceil(count("*") / _PAGES_PER_CHUNK), lit(get_shuffle_partitions(pages))
    ).alias("n_shares")
    chunk_counts = materialize(
        pages.groupBy("host").agg(n_chunks).join(site_wrappers, "host", "left_semi")
    )
    salted_pages = pages.join(chunk_counts, "host").withColumn(
        "share", pmod(xxhash64("url", "html"), "n_shares")
    )
    headers = site_wrappers.join(chunk_counts, "host").withColumn(
        "share", expr("explode(sequence(0, n_shares - 1))")
    )
    partitioned = salted_pages.unionByName(
        headers, allowMissingColumns=True
    ).repartition("host", "share")
    return partitioned.sortWithinPartitions("host", "share", isnull("wrapper")).select(
        "row", "html", "wrapper"
    )


def _extract_from_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract article text from chunked pages, using the most recent wrapper row for each page."""
    current_wrapper = None
    for batch in batches:
        for row_slice in iter_text_slices(batch["html"]):
            texts = []
            for html, wrapper in zip(
                batch["html"][row_slice].to_pylist(),
                batch["wrapper"][row_slice].to_pylist(),
            ):
                if wrapper is None:
                    texts.append(extract_page_text(html, current_wrapper))
                else:
                    current_wrapper = wrappers.from_json(wrapper)
            pages = batch["row"][row_slice].filter(
                batch["wrapper"][row_slice].is_null()
            )
            yield pa.record_batch({"row": pages, "text": pa.array(texts, pa.string())})


def extract_main_text(
    pages: DataFrame,
    site_wrappers: DataFrame | None = None,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Replace the HTML column with `text`, the extracted article including its title, and add `n_chars`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed. Text blocks
    are trimmed, have whitespace collapsed and HTML entities decoded, and are joined in page order with blank lines.
    Wrappers are inferred from `pages` unless provided. Pages are shuffled only if their host's wrapper is large or the
    wrapper table is too large to broadcast, in which case skewed hosts are split. Wrappers are never truncated.

    A null or empty page, or one without an article, yields an empty string. A page without a host or wrapper is
    processed on its own. Pages are never truncated, and duplicate rows are preserved. Ties between article
    candidates resolve to the first. Empty input returns no rows, and result columns overwrite same-named input
    columns.
    """
    if site_wrappers is None:
        site_wrappers = infer_wrappers(
            pages, url_column=url_column, html_column=html_column
        )
    page_rows = pages.select(
        pack_row(pages, [name for name in pages.columns if name != html_column]),
        extract_host(named(url_column)).alias("host"),
        named(url_column).alias("url"),
        named(html_column).alias("html"),
    )
    schema = (
        StructType().add("row", page_rows.schema["row"].dataType).add("text", "string")
    )
    is_large = coalesce(octet_length("wrapper"), lit(0)) > _MAX_JOINED_WRAPPER_BYTES

    limit_arrow_batch_size(pages.sparkSession)
    materialized, metrics = materialize_with_metrics(
        site_wrappers.select("host", "wrapper"), n_large=count_if(is_large)
    )
    small_wrappers = materialized.filter(~is_large)
    large_wrappers = materialized.filter(is_large)
    pages_to_join = (
        page_rows.join(
            materialize_for_join(large_wrappers.select("host")), "host", "left_anti"
        )
        if metrics["n_large"]
        else page_rows
    )
    joined = pages_to_join.join(
        materialize_for_join(small_wrappers), "host", "left"
    ).select("row", "html", "wrapper")
    extracted = joined.mapInArrow(_extract_from_joined_rows, schema)
    if metrics["n_large"]:
        extracted = extracted.unionByName(
            _partition_into_chunks(page_rows, large_wrappers).mapInArrow(
                _extract_from_chunks, schema
            )
        )
    return unpack_with_results(
        extracted, text=col("text"), n_chars=length("text").cast("long")
    )
