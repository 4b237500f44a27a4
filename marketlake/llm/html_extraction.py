"""Main text extraction from web pages using site style trees.

All pages of a host are merged into one tree. Elements whose layout and text vary across pages are
important, while nearly constant elements belong to the site template (Yi, Liu and Li, "Eliminating
Noisy Information in Web Pages for Data Mining", 2003). The merge is a chain of aggregations keyed
by element path, so no task has to hold all pages of a host.

Entropy cannot detect rotating ads or user comments, which vary as much as articles do, and gives
no signal for hosts with very few pages. Subtrees that are marked up as boilerplate or have a high
link density are therefore also treated as unimportant.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    log,
    lower,
    regexp_extract,
    sha2,
    size,
    try_divide,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm import arrays
from marketlake.llm.frames import (
    pack_rows,
    batched_text_udf,
    text_or_empty,
    unpack_rows,
)
from marketlake.llm.html_blocks import Block, Node, Page, stable_hash
from marketlake.operators.skew import join_lookup
from marketlake.runtime import materialize, materialize_with_metrics

IMPORTANCE_THRESHOLD = 0.3
# Minimum number of pages an element must appear on to count as template, regardless of site size.
TEMPLATE_PAGES = 2

# Decay in the weight of content relative to presentation for each distinct layout of an element.
_ATTENUATION = 0.9
# Each subtree aggregation pass covers this many times the depth of the previous pass.
_ANCESTOR_STRIDE = 16
_OBSERVATION_SCHEMA = pa.schema(
    {
        "site": pa.string(),
        "lineage": pa.list_(pa.int64()),
        "is_layout": pa.bool_(),
        "feature": pa.int64(),
        "chars": pa.int64(),
        "pages": pa.int64(),
    }
)


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Build one row per ``site`` and ``node`` from pages with ``url`` and ``html`` columns.

    ``pages`` is the number of pages containing the node. ``presentation`` is the entropy of its
    layouts (child sequences). ``content`` is the length-weighted entropy of its own text blocks,
    or null if it has none. Both are 0 if all pages are identical and 1 if all differ.
    ``importance`` is a weighted average of the node's presentation and its subtree's content.
    """
    features = (
        _with_sites(pages)
        .select("site", "row.html")
        .mapInArrow(_count_node_features, from_arrow_schema(_OBSERVATION_SCHEMA))
        .groupBy("site", "lineage", "is_layout", "feature")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum(col("pages") * col("chars")).alias("chars"),
        )
    )
    layout_pages = when(col("is_layout"), col("pages"))
    nodes = features.groupBy("site", "lineage").agg(
        F.sum(layout_pages).alias("n"),
        count(layout_pages).alias("layouts"),
        F.sum(layout_pages * log("pages")).alias("layout_mass"),
        F.sum("chars").alias("own_chars"),
        F.sum(col("chars") * log("pages")).alias("text_mass"),
    )
    repeated_chars = zeroifnull(try_divide("text_mass", log("n")))
    presentation = 1 - zeroifnull(try_divide("layout_mass", col("n") * log("n")))
    varied_chars = col("own_chars") - repeated_chars
    node_stats, metrics = materialize_with_metrics(
        nodes.select(
            "site",
            col("lineage")[0].alias("node"),
            "lineage",
            col("n").alias("pages"),
            "layouts",
            presentation.alias("presentation"),
            try_divide(varied_chars, "own_chars").alias("content"),
            col("own_chars").alias("chars"),
            varied_chars.alias("varied_chars"),
        ),
        longest=F.max(size("lineage")),
    )
    subtree_stats = _sum_over_subtrees(
        node_stats, metrics["longest"] or 0, "chars", "varied_chars"
    )
    weight = F.pow(_ATTENUATION, "layouts")
    subtree_content = try_divide("varied_chars", "chars")
    importance = (1 - weight) * col("presentation") + weight * subtree_content
    return subtree_stats.select(
        "site",
        "node",
        "pages",
        "presentation",
        "content",
        importance.alias("importance"),
    )


def extract_main_text(
    pages: DataFrame, threshold: float = IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Add the article ``text``, one block per line, to rows with ``url`` and ``html`` columns.

    Character references are decoded and whitespace within a block is collapsed. Null, empty or
    boilerplate-only HTML yields an empty string. Pages without a host are filtered by markup alone.
    Duplicate pages get the same text, which is retained even if their site has no other pages.
    """
    digest = unhex(sha2(concat_ws("/", "site", "row.html"), 256))
    keyed_pages = _with_sites(pages).withColumn("page", digest)
    templates = materialize(
        _find_template_nodes(keyed_pages, build_site_style_trees(pages), threshold)
    )
    joined = join_lookup(keyed_pages, templates, ["page"], "row.url", "left")
    text = batched_text_udf(_extract_text_batch, "string")(
        "row.html", "site", "branches", "contents"
    )
    return unpack_rows(joined.withColumn("text", text), "text")


def _sum_over_subtrees(
    nodes: DataFrame, max_lineage_length: int, *columns: str
) -> DataFrame:
    """Replace the given columns with their sums over each node's entire subtree.

    Each pass propagates partial sums to the ancestors at one stride of :func:`_lineage`. Every
    distance decomposes uniquely into such steps, so each node is counted exactly once per ancestor.
    """
    result = nodes
    for start in range(2, max_lineage_length + 1, _ANCESTOR_STRIDE - 1):
        targets = array_prepend(
            F.slice("lineage", start, _ANCESTOR_STRIDE - 1), col("node")
        )
        sums = (
            result.select("site", explode(targets).alias("node"), *columns)
            .groupBy("site", "node")
            .agg(*(F.sum(name).alias(name) for name in columns))
        )
        result = nodes.drop(*columns).join(sums, ["site", "node"])
    return result


def _find_template_nodes(
    keyed_pages: DataFrame, trees: DataFrame, threshold: float
) -> DataFrame:
    """Collect each ``page``'s template subtrees (``branches``) and template text (``contents``).

    Each array is bounded by the page's node count, regardless of how many layouts the site has.
    """
    template_nodes = trees.where(col("pages") >= TEMPLATE_PAGES).select(
        "site",
        "node",
        (col("importance") < threshold).alias("dull_branch"),
        (col("content") < threshold).alias("dull_content"),
    )
    template_nodes = materialize(
        template_nodes.where(col("dull_branch") | col("dull_content"))
    )
    keys = batched_text_udf(_find_candidate_nodes, "array<long>")("row.html", "site")
    candidates = materialize(keyed_pages.select("page", "site", keys.alias("nodes")))
    nodes = candidates.select("page", "site", explode("nodes").alias("node"))
    return (
        join_lookup(nodes, template_nodes, ["site", "node"], "page")
        .groupBy("page")
        .agg(
            collect_set(when(col("dull_branch"), col("node"))).alias("branches"),
            collect_set(when(col("dull_content"), col("node"))).alias("contents"),
        )
    )


def _with_sites(pages: DataFrame) -> DataFrame:
    return pack_rows(
        pages, site=lower(regexp_extract(text_or_empty("url"), "://([^/?#]*)", 1))
    )


def _count_node_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pages per node and feature (layout or text block) within each batch slice."""
    for batch in batches:
        for row_slice in arrays.iter_row_slices(batch["html"], 4 * arrays.SLICE_BYTES):
            counts = Counter()
            for site, html in zip(*batch[row_slice].to_pydict().values(), strict=True):
                if site and html:
                    counts.update(
                        (site, *feature)
                        for feature in _extract_page_features(Page(site, html))
                    )
            if counts:
                yield pa.record_batch(
                    [*zip(*counts, strict=True), [*counts.values()]],
                    _OBSERVATION_SCHEMA,
                )


def _extract_page_features(page: Page) -> set[tuple[tuple[int, ...], bool, int, int]]:
    lineages, path = {}, []
    for node in page.nodes:
        path[node.depth :] = [node.key]
        lineages[node] = _lineage(path)
    layouts = {
        lineages[node]: stable_hash("/".join(node.children)) for node in page.nodes
    }
    return {(lineage, True, layout, 0) for lineage, layout in layouts.items()} | {
        (lineages[block.node], False, stable_hash(block.text), len(block.text))
        for block in page.blocks
    }


def _lineage(path: list[int]) -> tuple[int, ...]:
    """Return the last key of a root-to-node path, followed by its ancestors at growing strides.

    Strides grow by a factor of ``_ANCESTOR_STRIDE``, so the length is logarithmic in the depth.
    Storing every ancestor would take quadratic space for deeply nested pages.
    """
    keys, stride = path[-1:], 1
    while stride < len(path):
        keys += path[-1 - stride : -1 - stride * _ANCESTOR_STRIDE : -stride]
        stride *= _ANCESTOR_STRIDE
    return tuple(keys)


def _find_candidate_nodes(htmls: pa.Array, sites: pa.Array) -> pa.Array:
    """Return, per page, the keys of nodes whose importance can affect main block selection."""
    keys = []
    for html, site in zip(htmls.to_pylist(), sites.to_pylist(), strict=True):
        block_nodes = {
            block.node for block in _select_semantic_blocks(Page(site, html or ""))
        }
        candidates = _with_ancestors(block_nodes) if len(block_nodes) > 1 else ()
        keys.append(sorted({node.key for node in candidates}))
    return pa.array(keys, pa.list_(pa.int64()))


def _extract_text_batch(*columns: pa.Array) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    pages = (
        _select_main_blocks(
            Page(site, html or ""), set(branches or ()), set(contents or ())
        )
        for html, site, branches, contents in rows
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in pages], pa.string()
    )


def _select_main_blocks(
    page: Page, template_branches: set[int], template_contents: set[int]
) -> list[Block]:
    """Return the blocks that remain after pruning unimportant subtrees.

    The main node is the element with the most informative text; it and its ancestors are never
    pruned. If even that node is identical across pages, they are duplicates and entropy is ignored.
    """
    blocks = _select_semantic_blocks(page)
    prose_chars, link_chars = Counter(), Counter()
    for block in blocks:
        prose_chars[block.node] += len(block.text) - block.link_chars
        link_chars[block.node] += block.link_chars
    if len(prose_chars) < 2:
        return blocks
    candidates = [
        node
        for node in prose_chars
        if node.key not in template_contents and prose_chars[node] > link_chars[node]
    ]
    main_node = max(candidates or prose_chars, key=prose_chars.get)
    if not candidates:
        template_branches = template_contents = set()
    pruned = _with_descendants(
        page,
        {n for n in page.nodes if n.key in template_branches}
        - set(main_node.lineage()),
    )
    pruned |= {node for node in prose_chars if node.key in template_contents}
    link_lists = {
        node
        for node in prose_chars
        if link_chars[node] > prose_chars[node] and node is not main_node
    }
    return [
        b
        for b in blocks
        if b.node not in pruned and (b.is_title or b.node not in link_lists)
    ]


def _select_semantic_blocks(page: Page) -> list[Block]:
    """Return blocks outside boilerplate markup, restricted to the article if one is marked up."""
    subtree_chars = Counter()
    title_ancestors = _with_ancestors(
        block.node for block in page.blocks if block.is_title
    )
    for block in page.blocks:
        subtree_chars[block.node] += len(block.text) - block.link_chars
    for node in reversed(page.nodes):
        subtree_chars[node.parent] += subtree_chars[node]

    # A form or "with-sidebar" element enclosing the whole article is a wrapper, not boilerplate.
    # A header inside an article is also protected, because it contains the title.
    articles = {node for node in page.nodes if node.is_article}
    protected = _with_ancestors(
        {node for node in page.nodes if node.is_main} | articles & title_ancestors
    )
    protected |= title_ancestors & _with_descendants(page, articles)
    if not protected:
        protected = {
            node
            for node in title_ancestors
            if 2 * subtree_chars[node] > subtree_chars[None]
        }
    boilerplate = _with_descendants(
        page, {node for node in page.nodes if node.is_boilerplate} - protected
    )
    blocks = [block for block in page.blocks if block.node not in boilerplate]

    for containers in (articles, {node for node in page.nodes if node.is_main}):
        containers = containers - boilerplate
        content_nodes = _with_descendants(
            page, containers & title_ancestors or containers
        )
        selected = [block for block in blocks if block.node in content_nodes]
        # Short articles without a title are teasers for other pages.
        if containers & title_ancestors or 2 * _count_chars(selected) > _count_chars(
            blocks
        ):
            return selected
    return blocks


def _with_descendants(page: Page, roots: set[Node]) -> set[Node]:
    """Return the given nodes and all their descendants."""
    result = set(roots)
    for node in page.nodes:
        if node.parent in result:
            result.add(node)
    return result


def _with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    """Return the given nodes and all their ancestors."""
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
