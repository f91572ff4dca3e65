"""Extract the main text of web pages using per-site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (KDD 2003).
The DOMs of a host are merged into one tree. A node is important if its presentation varies across
pages and its content is not repeated; menus, notices and footers fail both tests.

The tree is a table with one row per host and path. It is built by partial aggregation, so a large
host is never processed by a single task. Subtrees are pruned once per distinct layout. Pages are
parsed twice, for the tree and for their text, so that only hashes are stored and shuffled.
"""

from collections.abc import Callable
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.text import regexp_extract_or_null
from tallyhouse.llm.annotations import (
    join_annotations,
    materialize_with_broadcast_hint,
    temp_column_name,
)
from tallyhouse.llm.batches import map_values
from tallyhouse.llm.page_tree import Node, PageTree, hash_text
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.session import materialize

MIN_IMPORTANCE = 0.4
# The more styles a node has, the more its own presentation is weighted relative to its subtree.
ATTENUATION = 0.9
# Score multiplier, when selecting the main node, for text that the markup declares as the article.
ARTICLE_WEIGHT = 8
# Minimum fraction of a page's important text a subtree must contain to be inferred as the article.
ARTICLE_SHARE = 2 / 3

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"
_NODE_FLAGS = ("is_plain", "is_furniture", "in_article", "has_title", "has_loose_text")
_NODE_TYPE = pa.struct(
    {
        "path": "int64",
        "label": "int64",
        "parent": "int32",
        **dict.fromkeys(_NODE_FLAGS, "bool"),
    }
)
_FEATURE_TYPE = pa.struct(
    dict.fromkeys(("path", "feature", "chars", "link_chars"), "int64")
)
_OUTLINE_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "digest": pa.int64(),
        "shape": pa.list_(_NODE_TYPE),
        "styles": pa.list_(_FEATURE_TYPE),
        "blocks": pa.list_(_FEATURE_TYPE),
    }
)
_TEXT_BLOCKS_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "blocks": pa.list_(pa.struct({"node": "int32", "text": "string"})),
    }
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Add a `text` column with the main content of each page, given its `url` and `html`.

    Blocks are joined with newlines in document order, with character references decoded and
    whitespace collapsed. Scripts, styles and hidden elements contribute no text. A node's
    importance comes from `build_style_tree`, discounted by its link density. Entropy can't
    distinguish reader comments or rotating ads from an article, so nodes marked up as such get zero
    importance, as do nodes outside the article. If no article is declared, it is inferred as the
    smallest subtree with an important title and two thirds of the important text, plus any similar
    sibling containers that continue it.

    Null, empty and template-only pages produce empty text. Malformed markup is parsed on a
    best-effort basis, and there is no limit on page length or depth. A page without a host is
    treated as its own site. Duplicate pages are counted once, but each gets the text. The
    `min_importance` threshold is inclusive. Empty input produces empty output. An existing `text`
    column is replaced, and other columns are preserved.
    """
    outlines = _build_page_outlines(pages)
    keep_masks = _build_keep_masks(outlines, _merge_outlines(outlines), min_importance)
    parsed_col = temp_column_name()
    parsed = pages.withColumn(
        parsed_col, _parse_html(_extract_text_blocks, _TEXT_BLOCKS_TYPE)
    )

    def apply_keep_mask(keep_mask: Column) -> dict[str, Column]:
        blocks = F.filter(
            F.col(parsed_col)["blocks"], lambda block: F.get(keep_mask, block["node"])
        )
        return {"text": F.array_join(blocks["text"], "\n")}

    join_key = F.xxhash64(_site_key(), F.col(parsed_col)["layout"])
    return join_annotations(
        parsed,
        join_key,
        materialize_with_broadcast_hint(keep_masks, F.size("note")),
        apply_keep_mask,
    ).drop(parsed_col)


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Return `pages` and `styles` counts and two importance scores per hashed `site` and `path`.

    Both scores range from 0 to 1. `presentation` is the entropy of the node's styles, where a style
    is the sequence of its children. `content` is one minus the length-weighted mean entropy of its
    distinct blocks across the site's pages. It is normalized by the site's own mean, so that a site
    of near duplicates keeps its text. `chars` is the mean length of the node's text, and
    `link_share` is its link density. Edge cases are handled as in `extract_main_text`.
    """
    return _merge_outlines(_build_page_outlines(pages))


def flag_important_nodes(
    nodes: list[SimpleNamespace], min_importance: float
) -> list[bool]:
    """Return whether to keep the text of each node in a layout. Parents must precede children."""
    for node in nodes:
        node.own = 0 if node.is_furniture else node.content * (1 - node.link_share)
        node.is_title = (
            node.has_title and not node.is_furniture and node.content >= min_importance
        )
    main_node = _find_main_node(nodes, min_importance)
    if main_node is None or not main_node.in_article:
        _infer_article(nodes)
    for node in nodes:
        node.is_vital = node.holds_vital = node is main_node or node.is_title
        node.own *= node.in_article
        node.weight, node.mass = node.chars, node.chars * node.own

    for node in reversed(nodes):
        subtree_importance = node.mass / node.weight if node.weight else 0
        decay = ATTENUATION**node.styles
        # On a large site even varied styles repeat, so presentation may only increase importance.
        composite = max(
            subtree_importance,
            (1 - decay) * node.presentation + decay * subtree_importance,
        )
        node.importance = 0 if node.is_furniture else composite
        if node.parent is not None:
            nodes[node.parent].weight += node.weight
            nodes[node.parent].mass += node.weight * node.importance
            nodes[node.parent].holds_vital |= node.holds_vital

    sentinel_parent = SimpleNamespace(stays=True, is_main=False)
    for node in nodes:
        parent = sentinel_parent if node.parent is None else nodes[node.parent]
        # Keep lists and tables nested in the article, even if their cells repeat across pages.
        is_nested_content = (
            parent.is_main and node.is_plain and 1 - node.link_share >= min_importance
        )
        node.is_main = node is main_node or (
            is_nested_content and not node.is_furniture
        )
        is_important = parent.stays and node.importance >= min_importance
        node.stays = node.holds_vital or node.is_main or is_important
    return [
        node.is_vital or node.is_main or (node.stays and node.own >= min_importance)
        for node in nodes
    ]


def _find_main_node(
    nodes: list[SimpleNamespace], min_importance: float
) -> SimpleNamespace | None:
    """Return the node with the most important text, or None if no node qualifies.

    Nodes in a declared article qualify even if their importance is below `min_importance`.
    """

    def score_node(node: SimpleNamespace) -> float:
        if node.in_article and not node.is_furniture:
            return node.chars * max(node.own, min_importance / 2) * ARTICLE_WEIGHT
        return node.chars * node.own if node.own >= min_importance else 0

    best_node = max(nodes, key=score_node)
    return best_node if score_node(best_node) else None


def _infer_article(nodes: list[SimpleNamespace]) -> None:
    """Set `in_article` from the importance scores. With no title, the whole page is the article."""
    subtree_scores = [node.chars * node.own for node in nodes]
    contains_title = [node.is_title for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        subtree_scores[nodes[i].parent] += subtree_scores[i]
        contains_title[nodes[i].parent] |= contains_title[i]
    candidates = (
        i
        for i, score in enumerate(subtree_scores)
        if score >= ARTICLE_SHARE * subtree_scores[0]
    )
    article_idx = max((i for i in candidates if contains_title[i]), default=0)

    for i, node in enumerate(nodes):
        is_matching_sibling = (node.parent, node.label) == (
            nodes[article_idx].parent,
            nodes[article_idx].label,
        )
        # A continuation has its own text, structured like the article's. This excludes comment
        # threads (only nested containers) and footers that follow paragraphs (bare text).
        has_matching_structure = (
            nodes[article_idx].has_loose_text or not node.has_loose_text
        )
        is_continuation = (
            is_matching_sibling
            and has_matching_structure
            and i > article_idx
            and node.chars > 0
        )
        node.in_article = (
            i == article_idx
            or is_continuation
            or (i > 0 and nodes[node.parent].in_article)
        )


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Return the hashed nodes and text blocks of each page, deduplicated within each site."""
    parsed = pages.select(
        _site_key().alias("site"),
        _parse_html(_extract_outline, _OUTLINE_TYPE).alias("outline"),
    )
    deduplicated = parsed.groupBy("site", "outline.digest").agg(
        F.min("outline").alias("outline")
    )
    return materialize(deduplicated.select("site", "outline.*"), "outlines")


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    def count_features(feature_col: str) -> DataFrame:
        """Count the pages (`n`) containing each distinct style or block of a node."""
        grouped = outlines.select("site", F.inline(feature_col)).groupBy(
            "site", "path", "feature"
        )
        sums = (F.sum(name).alias(name) for name in ("chars", "link_chars"))
        return grouped.agg(F.count("*").alias("n"), *sums)

    node_keys = ("site", "path")
    styles = count_features("styles").selectExpr(
        *node_keys,
        "chars",
        "link_chars",
        "n AS pages",
        "1 AS styles",
        "n * ln(n) AS style_repeats",
    )
    blocks = count_features("blocks").selectExpr(
        *node_keys, "chars / n AS weight", "chars / n * ln(n) AS repeats"
    )
    entropy_terms = union_by_name([styles, blocks])
    sums = (
        F.sum(name).alias(name)
        for name in entropy_terms.columns
        if name not in node_keys
    )
    node_stats = materialize(entropy_terms.groupBy(*node_keys).agg(*sums), "tree")
    site_stats = node_stats.groupBy("site").agg(
        F.log(F.max("pages")).alias("most_entropy"),
        F.try_divide(F.sum("repeats"), F.sum("weight")).alias("mean_entropy"),
    )

    def normalize_importance(numerator: Column, denominator: Column) -> Column:
        """Clamp the ratio to [0, 1]. One page or identical pages give no signal, so default to 1."""
        clamped = F.least(
            F.greatest(F.try_divide(numerator, denominator), F.lit(0)), F.lit(1)
        )
        return F.when(denominator > 1e-9, clamped).otherwise(1)

    max_entropy = F.col("most_entropy")
    page_count = F.col("pages")
    content = max_entropy - F.coalesce(F.try_divide("repeats", "weight"), max_entropy)
    presentation = F.log(page_count) - F.col("style_repeats") / page_count
    return lookup_join(node_stats, site_stats, "site").select(
        *node_keys,
        "pages",
        "styles",
        normalize_importance(presentation, F.log(page_count)).alias("presentation"),
        normalize_importance(content, max_entropy - F.col("mean_entropy")).alias(
            "content"
        ),
        (F.col("chars") / page_count).alias("chars"),
        (F.col("link_chars") / F.greatest("chars", F.lit(1))).alias("link_share"),
    )


def _build_keep_masks(
    outlines: DataFrame, style_tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return a boolean mask of the nodes to keep for each distinct site and layout."""

    @F.arrow_udf("array<boolean>")
    def compute_keep_masks(layouts: pa.Array) -> pa.Array:
        node_lists = (
            [SimpleNamespace(**node) for node in nodes.as_py()] for nodes in layouts
        )
        masks = [flag_important_nodes(nodes, min_importance) for nodes in node_lists]
        return pa.array(masks, pa.list_(pa.bool_()))

    layouts = outlines.select(
        F.xxhash64("site", "layout").alias("key"), "site", "shape"
    )
    nodes = layouts.dropDuplicates(["key"]).select("key", "site", F.posexplode("shape"))
    scored_nodes = lookup_join(
        nodes.select("key", "site", "pos", "col.*"), style_tree, ["site", "path"]
    )
    node_struct = F.struct(
        "pos", *scored_nodes.drop("key", "site", "pos", "path").columns
    )
    grouped = scored_nodes.groupBy("key").agg(
        F.sort_array(F.collect_list(node_struct)).alias("nodes")
    )
    return grouped.select("key", compute_keep_masks("nodes").alias("note"))


def _site_key() -> Column:
    return F.xxhash64(
        F.coalesce(F.lower(regexp_extract_or_null("url", _HOST_PATTERN)), "html")
    )


def _parse_html(
    extractor: Callable[[PageTree], tuple], return_type: pa.DataType
) -> Column:
    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extractor(PageTree(html.as_py() or "")) for html in pages], return_type
        )

    return map_values(
        parse_batch, F.col("html"), from_arrow_type(return_type).simpleString()
    )


def _extract_structure(page: PageTree) -> list[tuple]:
    def node_to_tuple(node: Node) -> tuple:
        flags = map(partial(getattr, node), _NODE_FLAGS)
        return (
            node.path,
            hash_text(node.label),
            node.parent and node.parent.place,
            *flags,
        )

    return list(map(node_to_tuple, page.nodes))


def _extract_outline(page: PageTree) -> tuple:
    structure = _extract_structure(page)
    # Exclude boilerplate text from the digest, since duplicate pages may differ in their ads.
    content = [
        (node.place, text) for node, text in page.blocks if not node.is_furniture
    ]
    styles = [
        (n.path, hash_text(" ".join(n.style)), n.chars, n.link_chars)
        for n in page.nodes
    ]
    blocks = [
        (node.path, hash_text(text), len(text), 0)
        for node, text in dict.fromkeys(page.blocks)
    ]
    return (
        hash_text(repr(structure)),
        hash_text(repr((structure, content))),
        structure,
        styles,
        blocks,
    )


def _extract_text_blocks(page: PageTree) -> tuple:
    return hash_text(repr(_extract_structure(page))), [
        (node.place, text) for node, text in page.blocks
    ]
