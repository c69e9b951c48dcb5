"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The DOM trees of all pages of a host are merged. A node is important if its content or the layout of
its children varies across pages, both measured by entropy. Subtrees that do not vary are the site's
template and are removed from each page.

Entropy cannot distinguish an article from user comments, and is unreliable for hosts with few
pages, so it is weighted by semantic markup and link density.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from musterroll.llm.page_tree import PageTree, Role, short_hash
from musterroll.llm.steps import join_lookup, save, save_result
from musterroll.llm.tasks import map_arrow_columns
from musterroll.sources.scratch import ScratchFolder

THRESHOLD = 0.5

# Style entropy is weighted by 1 - _ATTENUATION ^ styles, so it counts more with more styles.
_ATTENUATION = 0.9
# Smoothing prior: pseudo-counts of extra pages on which a node's content is assumed to vary.
_PRESUMED_PAGES = 0.5
_PRESUMED_PAGES_IF_DECLARED = 3.0
# Minimum importance to keep a page's most informative node, unless it is marked up as content.
_MIN_MAIN_IMPORTANCE = 0.1

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_DIGITS = b"0123456789"
_OUTLINE_SCHEMA = """
    digest long, layout long,
    nodes array<struct<
        node: long, parent: int, role: byte, style: long, chars: long, link_chars: long,
        features: array<long>
    >>
"""


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract the main text for every row of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text consists of the blocks from
    subtrees with at least ``threshold`` times the importance of the page's main node, in document
    order and joined by blank lines. Character references are decoded, and ASCII whitespace and
    ``<br>`` within a block collapse to one space.

    Null or empty HTML and boilerplate-only pages produce an empty string. A page whose URL is null
    or has no host is treated as its own site. Duplicate pages count once in the statistics, but
    each gets an output row.
    Pages are never truncated, other columns are ignored, and empty input returns no rows.
    """
    pages = _with_host(pages)
    with ScratchFolder(pages.sparkSession, "site-style") as scratch:
        outlines = _build_distinct_outlines(pages, scratch)
        tree = save(
            _build_style_trees(outlines).select("node", "importance", "mean_chars"),
            scratch,
        )
        # Pages with the same layout share one keep mask, whose size is bounded by a single page.
        layouts = outlines.select("layout", "nodes.node", "nodes.parent", "nodes.role")
        members = posexplode(arrays_zip("node", "parent", "role")).alias(
            "index", "member"
        )
        nodes = layouts.dropDuplicates(["layout"]).select("layout", members)
        scored = struct("index", "parent", "role", "importance", "mean_chars")
        scored = (
            join_lookup(
                nodes.select("layout", "index", "member.*"),
                tree,
                ["node"],
                spread=["layout"],
            )
            .groupBy("layout")
            .agg(sort_array(collect_list(scored)).alias("nodes"))
        )

        def compute_masks(layouts: pa.Array) -> tuple[list[list[bool]]]:
            return (
                [_compute_keep_mask(nodes, threshold) for nodes in layouts.to_pylist()],
            )

        keep_masks = save_result(
            map_arrow_columns(scored, compute_masks, ["nodes"], "stays array<boolean>"),
            "layouts",
        )

    # Parsing each page again is cheaper than storing its text between passes.
    schema = "layout long, blocks array<struct<node: int, text: string>>"
    blocks = map_arrow_columns(pages, _parse_blocks, ["html", "host"], schema)
    content_blocks = F.filter("blocks", lambda block: col("stays")[block["node"]])
    return (
        join_lookup(blocks, keep_masks, ["layout"])
        .select(
            "page_id", "url", array_join(content_blocks["text"], "\n\n").alias("text")
        )
        .withColumn("n_chars", length("text").cast("long"))
    )


def _with_host(pages: DataFrame) -> DataFrame:
    html = make_valid_utf8(coalesce("html", lit("")))
    host = regexp_extract(lower("url"), _HOST, 1)
    host = coalesce(nullif(host, lit("")), xxhash64("html").cast("string"))
    return pages.select("page_id", "url", html.alias("html"), host.alias("host"))


def _build_distinct_outlines(pages: DataFrame, scratch: ScratchFolder) -> DataFrame:
    outlines = map_arrow_columns(
        pages.select("html", "host"), _parse_outlines, ["html", "host"], _OUTLINE_SCHEMA
    )
    return save(outlines.dropDuplicates(["digest"]), scratch).rows


def _build_style_trees(outlines: DataFrame) -> DataFrame:
    """Return the style tree nodes of all sites, each with its ``importance``.

    A feature (a block's text) that occurs on n of a node's pages has entropy log n and weight
    exp(-log n). A few rotating texts, such as adverts, therefore score nearly as low as static
    text. Style entropy uses the node's page count as the logarithm base.
    """
    nodes = outlines.select(inline("nodes"))
    frequency = col("times")
    mean_log = F.sum(frequency * log(frequency)) / F.sum(frequency)
    char_sums = [F.sum(name).alias(name) for name in ("chars", "link_chars")]
    style_stats = (
        nodes.groupBy("node", "style")
        .agg(count("*").alias("times"), F.max("role").alias("role"), *char_sums)
        .groupBy("node")
        .agg(
            F.sum(frequency).alias("pages"),
            count("*").alias("styles"),
            mean_log.alias("style_log"),
            F.max("role").alias("role"),
            *char_sums,
        )
    )
    feature_stats = (
        nodes.select("node", explode("features").alias("feature"))
        .groupBy("node", "feature")
        .agg(count("*").alias("times"))
        .groupBy("node")
        .agg(
            (F.sum(frequency * exp(-log(frequency))) / F.sum(frequency)).alias(
                "novelty"
            )
        )
    )

    is_content = col("role") == Role.CONTENT.value
    pseudo_count = when(is_content, _PRESUMED_PAGES_IF_DECLARED).otherwise(
        _PRESUMED_PAGES
    )
    # The first page is always novel, so only the remaining pages are evidence of variation.
    novel_pages = col("pages") * coalesce("novelty", lit(1.0))
    content_score = (novel_pages - 1 + pseudo_count) / (col("pages") - 1 + pseudo_count)
    style_entropy = 1 - coalesce(try_divide("style_log", log("pages")), lit(0.0))
    presentation_score = style_entropy * (1 - F.pow(_ATTENUATION, "styles"))
    link_density = least(col("link_chars") / greatest("chars", lit(1)), lit(1.0))
    weight = when(is_content, 1).otherwise(1 - link_density)
    importance = (content_score + (1 - content_score) * presentation_score) * weight
    return style_stats.join(feature_stats, "node", "left").withColumns(
        {"importance": importance, "mean_chars": col("chars") / col("pages")}
    )


def _compute_keep_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Return whether to keep the text of each node in a layout.

    A subtree's composite importance is the mean over its nodes, weighted by text length. A subtree
    below the threshold is pruned unless it contains the page's most informative node. If the markup
    declares a content region, nodes outside it have zero importance.
    """
    has_content = any(
        node["role"] == Role.CONTENT and node["mean_chars"] for node in nodes
    )
    weights = {
        Role.CONTENT: 1,
        Role.FURNITURE: 0,
        Role.UNSTATED: 0 if has_content else 1,
    }
    scores = [node["importance"] * weights[node["role"]] for node in nodes]
    chars = [node["mean_chars"] * (node["role"] != Role.FURNITURE) for node in nodes]
    weighted_scores = [importance * size for importance, size in zip(scores, chars)]
    main_index = max(range(len(nodes)), key=weighted_scores.__getitem__)
    if (
        scores[main_index] < _MIN_MAIN_IMPORTANCE
        and nodes[main_index]["role"] != Role.CONTENT
    ):
        return [False] * len(nodes)

    main_path = {main_index}
    min_score = threshold * scores[main_index]
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index]["parent"]
        weighted_scores[parent] += weighted_scores[index]
        chars[parent] += chars[index]
        if index in main_path:
            main_path.add(parent)
    keep_subtree = [True]
    for index in range(1, len(nodes)):
        is_important = (
            index in main_path or weighted_scores[index] >= min_score * chars[index]
        )
        keep_subtree.append(is_important and keep_subtree[nodes[index]["parent"]])
    return [
        i == main_index or keep and scores[i] >= min_score
        for i, keep in enumerate(keep_subtree)
    ]


def _layout_hash(page: PageTree) -> int:
    return short_hash(" ".join(f"{node.id} {node.role:d}" for node in page.nodes))


def _parse_blocks(htmls: pa.Array, hosts: pa.Array) -> list[tuple]:
    pages = map(PageTree, hosts.to_pylist(), htmls.to_pylist())
    return list(zip(*((_layout_hash(page), page.blocks) for page in pages)))


def _parse_outlines(htmls: pa.Array, hosts: pa.Array) -> list[tuple]:
    return list(
        zip(*map(_build_outline, map(PageTree, hosts.to_pylist(), htmls.to_pylist())))
    )


def _build_outline(page: PageTree) -> tuple[int, int, list[tuple]]:
    """Return a page's digest, layout hash and node summaries, without its text.

    Duplicate pages share a digest even if their boilerplate text differs.
    """
    nodes = [
        (
            node.id,
            node.parent,
            node.role.value,
            short_hash(" ".join(node.style)),
            sum(map(len, node.texts)),
            node.link_chars,
            sorted(set(map(_feature_hash, node.texts))),
        )
        for node in page.nodes
    ]
    layout = _layout_hash(page)
    content_nodes = [
        row for row, node in zip(nodes, page.nodes) if node.role != Role.FURNITURE
    ]
    return short_hash(repr(content_nodes), layout), layout, nodes


def _feature_hash(text: str) -> int:
    """Hash text with digits removed, so dates and counters do not count as variation."""
    return xxh64_intdigest(text.encode().translate(None, _DIGITS)) >> 1
