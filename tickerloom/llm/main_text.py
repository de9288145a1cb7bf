"""Extracts the main text of web pages using the site style tree algorithm of Yi, Liu and Li.

The pages of each host are merged into one tree. Nodes with the same children and styling on every page, and text
whose phrases repeat across pages, have low entropy and are treated as boilerplate. Subtrees with low importance
relative to a page's main text are then pruned. Links and elements marked up as navigation, adverts or comments are
treated as unimportant regardless of their entropy.

The tree is a DataFrame with one row per node, built by aggregation, so it scales to hosts of any size. Pages are
parsed twice, once for the tree and once for their text, which is cheaper than persisting the parsed pages.
"""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import Batches, slice_batches_by_text_size
from tickerloom.llm.page_trees import Page, parse_page, signed_hash
from tickerloom.operators.rows import salted_join
from tickerloom.sources.scratch import materialize, materialize_result

# Controls how quickly weight shifts from child importance to a node's own style entropy as its style count grows.
_ATTENUATION = 0.9
# A floor on importance, so that nodes can still be ranked on a site whose pages are all identical.
_MIN_IMPORTANCE = 0.02
_NUM_SALT_BUCKETS = 256
_PHRASE_END = re.compile(r"[.!?:;|·•] ")
_BLOCK_SCHEMA = "node int, text string"
_NODE_SCHEMA = "key long, parent int, eligible boolean, style long, chars int, link_chars int, phrases map<long, int>"


def extract_main_text(
    pages: DataFrame, threshold: float = 0.3, min_pages: int = 3
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, with one line per text block.

    A subtree is pruned if its importance is below ``threshold`` times that of the page's main text. Nodes on fewer
    than ``min_pages`` pages never count as site template, so a single page is scored by its markup and links.

    Null, empty or textless HTML yields empty text; malformed and long HTML is parsed in full. Pages whose URL has no
    host are treated as one site. Every input row produces an output row, including duplicates and rows with a null
    id. Other columns are ignored, and empty input yields an empty result.
    """
    host = F.lower(
        F.regexp_extract(
            "url", r"^(?:[^:/?#]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
        )
    )
    normalized_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce("html", F.lit("")).alias("text"),
    )
    salt = F.pmod(F.hash("page_id"), _NUM_SALT_BUCKETS).alias("salt")

    def build_keep_masks() -> DataFrame:
        outlines = materialize(
            _map_pages(
                normalized_pages,
                _extract_outline,
                f"page_id long, layout long, nodes array<struct<{_NODE_SCHEMA}>>",
            )
        )
        layout_nodes = F.transform(
            "nodes", lambda node: F.struct(node.key, node.parent, node.eligible)
        )
        layouts = outlines.groupBy("layout").agg(
            F.first(layout_nodes).alias("nodes"), F.collect_set(salt).alias("salts")
        )
        return _flag_content_nodes(
            layouts, _build_style_tree(outlines, min_pages), threshold
        )

    keep_masks = (
        materialize_result(pages.sparkSession, build_keep_masks)
        .withColumn("salt", F.explode("salts"))
        .drop("salts")
    )
    blocks = _map_pages(
        normalized_pages,
        _extract_blocks,
        f"page_id long, url string, layout long, blocks array<struct<{_BLOCK_SCHEMA}>>",
    )
    content_blocks = F.filter("blocks", lambda block: F.get("kept", block.node))
    blocks_with_masks = blocks.select("*", salt).join(keep_masks, ["layout", "salt"])
    return blocks_with_masks.select(
        "page_id",
        "url",
        F.array_join(content_blocks.getField("text"), "\n").alias("text"),
    )


def _map_pages(
    pages: DataFrame,
    extract_fields: Callable[[Page, list[bool]], dict],
    schema_ddl: str,
) -> DataFrame:
    """Parse each page, add its ``layout`` hash and the output of ``extract_fields``, and project to ``schema_ddl``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def parse_row(row: dict) -> dict:
        page = parse_page(row["text"], row["host"])
        eligible = page.eligible()
        layout_hash = signed_hash(repr([[node.key for node in page.nodes], eligible]))
        return {**row, "layout": layout_hash, **extract_fields(page, eligible)}

    def parse_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_text_size(batches, 1 << 20):
            yield pa.RecordBatch.from_pylist(
                [parse_row(row) for row in batch.to_pylist()], arrow_schema
            )

    return pages.mapInArrow(parse_batches, schema_ddl)


def _extract_blocks(page: Page, eligible: list[bool]) -> dict:
    return {
        "blocks": [
            (block.node, block.text) for block in page.blocks if eligible[block.node]
        ]
    }


def _extract_outline(page: Page, eligible: list[bool]) -> dict:
    """Return each node with its style hash, character counts and the lengths of its distinct phrases."""
    nodes = [
        {
            "key": node.key,
            "parent": node.parent,
            "eligible": is_eligible,
            "style": signed_hash(" ".join(node.style)),
        }
        | {"chars": 0, "link_chars": 0, "phrases": {}}
        for node, is_eligible in zip(page.nodes, eligible)
    ]
    for block in page.blocks:
        node = nodes[block.node]
        node["chars"] += len(block.text)
        node["link_chars"] += block.link_chars
        node["phrases"].update(
            (signed_hash(phrase), len(phrase))
            for phrase in _PHRASE_END.split(block.text)
        )
    return {"nodes": nodes}


def _build_style_tree(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Return one row per node of each site, with its ``presentation`` and ``content`` entropy normalized to [0, 1]."""
    nodes = outlines.select(F.inline("nodes"))
    char_sums = [F.sum(name).alias(name) for name in ("chars", "link_chars")]
    frequency = F.col("uses")
    page_count = F.col("pages")
    style_counts = nodes.groupBy("key", "style").agg(
        F.count("*").alias("uses"), *char_sums
    )
    node_stats = style_counts.groupBy("key").agg(
        F.sum(frequency).alias("pages"),
        F.count("*").alias("styles"),
        F.sum(frequency * F.log(frequency)).alias("sameness"),
        *char_sums,
    )
    phrases = nodes.select(
        "key", F.explode("phrases").alias("phrase", "length")
    ).groupBy("key", "phrase")
    phrases = phrases.agg(F.count("*").alias("uses"), F.sum("length").alias("length"))
    phrase_log_frequency = F.try_divide(
        F.sum(F.col("length") * F.log(frequency)), F.sum("length")
    ).alias("spread")

    def compute_entropy(mean_log_frequency: Column) -> Column:
        return F.when(
            page_count >= max(min_pages, 2),
            F.round(1 - mean_log_frequency / F.log(page_count), 9),
        ).otherwise(1.0)

    return node_stats.join(
        phrases.groupBy("key").agg(phrase_log_frequency), "key", "left"
    ).select(
        "key",
        "styles",
        compute_entropy(F.col("sameness") / page_count).alias("presentation"),
        compute_entropy(F.coalesce("spread", F.lit(0.0))).alias("content"),
        (F.col("chars") / page_count).alias("mean_chars"),
        F.try_divide("link_chars", "chars").alias("link_share"),
    )


def _flag_content_nodes(
    layouts: DataFrame, style_tree: DataFrame, threshold: float
) -> DataFrame:
    """Return a boolean ``kept`` mask over the nodes of each distinct page layout."""

    def compute_masks(batches: Batches) -> Batches:
        for batch in batches:
            keep_masks = [
                _compute_keep_mask(nodes.as_py(), threshold) for nodes in batch["nodes"]
            ]
            yield pa.record_batch({"layout": batch["layout"], "kept": keep_masks})

    nodes = layouts.select(
        "layout", F.posexplode("nodes").alias("place", "node")
    ).select("layout", "place", "node.*")
    nodes_with_stats = salted_join(
        nodes.toDF("layout", "place", "key", "parent", "eligible"),
        style_tree,
        ["key"],
        "layout",
    )
    node_struct = F.struct("place", "parent", "eligible", *style_tree.columns[1:])
    nodes_by_layout = nodes_with_stats.groupBy("layout").agg(
        F.sort_array(F.collect_list(node_struct)).alias("nodes")
    )
    return nodes_by_layout.mapInArrow(
        compute_masks, "layout long, kept array<boolean>"
    ).join(layouts.drop("nodes"), "layout")


def _compute_keep_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Compute composite importance bottom-up, then prune low-importance subtrees top-down."""
    subtree_chars, weighted_chars, importance = ([0.0] * len(nodes) for _ in range(3))
    for index, node in reversed(list(enumerate(nodes))):
        child_weight = _ATTENUATION ** node["styles"]
        non_link_ratio = 1.0
        if node["mean_chars"]:
            subtree_chars[index] = node["mean_chars"] * node["eligible"]
            weighted_chars[index], non_link_ratio = (
                subtree_chars[index] * node["content"],
                1 - node["link_share"],
            )
        if subtree_chars[index]:
            composite = (1 - child_weight) * node[
                "presentation"
            ] + child_weight * weighted_chars[index] / subtree_chars[index]
            importance[index] = non_link_ratio * max(composite, _MIN_IMPORTANCE)
        if index:
            subtree_chars[node["parent"]] += subtree_chars[index]
            weighted_chars[node["parent"]] += subtree_chars[index] * importance[index]

    main_index = max(
        range(len(nodes)),
        key=lambda index: nodes[index]["mean_chars"] * importance[index],
    )
    cutoff = threshold * importance[main_index]
    keep_mask = [score > 0 and score >= cutoff for score in importance]
    while main_index >= 0:
        keep_mask[main_index], main_index = True, nodes[main_index]["parent"]
    for index, node in enumerate(nodes[1:], 1):
        keep_mask[index] &= keep_mask[node["parent"]]
    return keep_mask
