"""Main text extraction from web pages using site style trees (Yi, Liu and Li, "Eliminating noisy information
in web pages for data mining", 2003).

The pages of a host are merged into one tree, in which each node counts the pages that use each arrangement of
its children and each text. Entropy converts those counts to an importance score: 0 for content repeated on every
page, 1 for content that differs on every page. Low-importance branches are then pruned from each page.

The merge is an aggregation by path, so no task has to collect an entire host. Pages with the same nodes share a
layout, and pruning is computed once per layout. Pages are parsed twice, which is cheaper than persisting them.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import batched_udf
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.page_tree import hash_text, parse_page
from tillhouse.llm.pruning import SiteNode, find_noisy_paths
from tillhouse.llm.rows import alias_passthrough_columns
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

_LONG = pa.int64()
_INT = pa.int32()
_FLAG = pa.bool_()
_NODE_TYPE = pa.struct(
    {
        "path": _LONG,
        "parent": _INT,
        "tag": pa.string(),
        "is_furniture": _FLAG,
        "is_classed": _FLAG,
    }
)
_FEATURE_TYPE = pa.struct(
    {
        "path": _LONG,
        "is_style": _FLAG,
        "feature": _LONG,
        "chars": _INT,
        "plain_chars": _INT,
    }
)
_PAGE_FEATURES_TYPE = pa.struct(
    {
        "layout": _LONG,
        "nodes": pa.list_(_NODE_TYPE),
        "features": pa.list_(_FEATURE_TYPE),
    }
)
_CONTENT_TYPE = pa.struct(
    {
        "layout": _LONG,
        "blocks": pa.list_(pa.struct({"path": _LONG, "text": pa.string()})),
    }
)
_NUMBER_PATTERN = re.compile("[0-9]+")
# Numbers in texts up to this length are assumed to be dates or counters and are normalized before hashing.
LABEL_CHARS = 60


def extract_host(url: Column) -> Column:
    """Extract the lowercased host from a URL, without user info or port."""
    return lower(
        regexp_extract(
            url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )


def extract_main_text(
    pages: DataFrame, *, min_importance: float = 0.4, trust_markup: bool = True
) -> DataFrame:
    """Add the main ``text`` and a ``removed_blocks`` count to each page (``url``, ``html``).

    A branch is pruned if its importance is below ``min_importance`` times that of the page's main branch; see
    ``pruning``. With ``trust_markup``, elements marked up as menus, ads, comments and similar get zero
    importance. Entropy alone can't detect them on single-page hosts or when they differ on every page.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order. The HTML
    is never truncated, and null or empty HTML produces empty text. Pages without a host are treated as one site.
    Returns one row per input row; duplicate rows count as separate pages. Existing ``text`` and
    ``removed_blocks`` columns are replaced.
    """
    host = extract_host(text_or_empty("url"))
    html = text_or_empty("html")
    features_udf = batched_udf(_extract_page_features, _PAGE_FEATURES_TYPE)
    page_features = materialize(
        pages.select(features_udf(host, html).alias("page")).select("page.*")
    )
    noisy_paths = materialize(
        _find_noisy_paths_by_layout(page_features, min_importance, trust_markup)
    )

    aliased, restored = alias_passthrough_columns(pages, ["text", "removed_blocks"])
    parsed = pages.select(
        *aliased,
        xxhash64("url", "html").alias("lot"),
        batched_udf(_extract_content, _CONTENT_TYPE)(host, html).alias("page"),
    ).withColumn("layout", col("page.layout"))
    return (
        lookup(
            parsed,
            noisy_paths,
            ["layout"],
            spread_by="lot",
            how="left",
            key_source=page_features.select("layout"),
        )
        .withColumn(
            "kept",
            expr(
                "filter(page.blocks, block -> NOT array_contains(noisy, block.path)).text"
            ),
        )
        .select(
            *restored,
            array_join("kept", " ").alias("text"),
            (size("page.blocks") - size("kept")).alias("removed_blocks"),
        )
    )


def _extract_page_features(host: str, html: str) -> dict:
    """Extract a page's features for the site style tree: one style per node, plus each node's distinct texts."""
    tree = parse_page(host, html)
    children = defaultdict(list)
    for node in tree.nodes:
        children[node.parent].append(node.path)
    styles = [
        (node.path, True, hash_text(str(children[index])), 0, 0)
        for index, node in enumerate(tree.nodes)
    ]
    texts = {
        (
            path,
            False,
            hash_text(
                _NUMBER_PATTERN.sub("0", text) if len(text) <= LABEL_CHARS else text
            ),
        ): (
            len(text),
            len(text) - link_chars,
        )
        for path, text, link_chars in tree.blocks
    }
    features = styles + [
        (*feature, *char_counts) for feature, char_counts in texts.items()
    ]
    return {
        "layout": tree.layout,
        "nodes": list(map(vars, tree.nodes)),
        "features": features,
    }


def _extract_content(host: str, html: str) -> dict:
    tree = parse_page(host, html)
    return {
        "layout": tree.layout,
        "blocks": [(block.path, block.text) for block in tree.blocks],
    }


def _aggregate_site_nodes(page_features: DataFrame) -> DataFrame:
    """Aggregate page features into site style tree nodes.

    For a node with m pages, a style or text shared by c of them scores 1 - log c / log m. The mean score over
    styles is their base-m entropy. For texts, the mean is weighted by character count and link text scores zero.
    """
    feature_counts = (
        page_features.select(inline("features"))
        .groupBy("path", "is_style", "feature")
        .agg(
            count("*").alias("uses"),
            F.sum("chars").alias("chars"),
            F.sum("plain_chars").alias("plain"),
        )
    )
    aggregations = [
        "sum(uses) FILTER (WHERE is_style) AS pages",
        "count_if(is_style) AS styles",
        "sum(uses * ln(uses)) FILTER (WHERE is_style) AS style_repeats",
        "sum(plain * ln(uses)) AS text_repeats",
        "sum(chars) AS all_chars",
        "sum(plain) AS plain",
    ]
    return (
        feature_counts.groupBy("path")
        .agg(*map(expr, aggregations))
        .selectExpr(
            "path",
            "pages",
            "styles",
            "round(1 - style_repeats / pages / ln(greatest(pages, 2)), 9) AS presentation",
            "round((plain - text_repeats / ln(greatest(pages, 2))) / greatest(all_chars, 1), 9) AS content",
            "all_chars / pages AS chars",
            "plain / pages AS plain_chars",
        )
    )


def _find_noisy_paths_by_layout(
    page_features: DataFrame, min_importance: float, trust_markup: bool
) -> DataFrame:
    """Return the ``noisy`` paths to prune for each layout."""
    layout_nodes = materialize(
        page_features.groupBy("layout")
        .agg(first("nodes").alias("nodes"), count("*").alias("layout_pages"))
        .select("layout", "layout_pages", posexplode("nodes").alias("place", "node"))
        .select("layout", "layout_pages", "place", "node.*")
        .withColumn("is_furniture", col("is_furniture") & lit(trust_markup))
    )

    def find_paths_to_prune(nodes: list[dict], layout_pages: int) -> list[int]:
        return find_noisy_paths(
            [SiteNode(**entry["node"]) for entry in nodes], layout_pages, min_importance
        )

    return (
        lookup(
            layout_nodes,
            _aggregate_site_nodes(page_features),
            ["path"],
            spread_by="layout",
        )
        .groupBy("layout", "layout_pages")
        .agg(
            sort_array(
                collect_list(struct("place", struct(*SiteNode._fields).alias("node")))
            ).alias("nodes")
        )
        .select(
            "layout",
            batched_udf(find_paths_to_prune, pa.list_(_LONG))(
                "nodes", "layout_pages"
            ).alias("noisy"),
        )
    )
