"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, in which containers with the same label path share a node. A node's importance
measures how much it varies across pages in presentation (its sequence of blocks) and content (their text). Template
boilerplate repeats in both. Low-importance branches are then pruned from each page.

The tree is a DataFrame of nodes, built by grouped aggregation and joined back to the pages, so it scales to hosts of
any size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import Workspace, broadcast_if_small, stored
from lendlake.llm.page_outline import Outline
from lendlake.llm.site_quality import host_and_path
from lendlake.llm.text import chunks, counts_to_offsets
from lendlake.operators.joins import lookup_join

# Without a class, these containers hold a part of an article rather than all of it.
_CONTENT_TAGS = ("section", "ul", "ol", "dl")


@dataclass(frozen=True)
class PruningConfig:
    """Weights and thresholds for scoring node importance (0 to 1) and pruning branches."""

    # The weight of a node's content score; its presentation score gets the remainder.
    content_weight: float = 0.9
    min_importance: float = 0.25
    # When a branch holds at least this share of a node's importance-weighted text, its siblings are pruned.
    dominant_share: float = 2 / 3
    # The equivalent threshold for the branch with the headline, set lower so it outweighs a longer comment thread.
    headline_share: float = 1 / 4
    # Whether to trust tags, roles and class names such as "article", "nav" and "comments". They help where repetition
    # gives no signal: on hosts with few pages, and where ads or comments differ on every page.
    trust_markup: bool = True


def extract_main_text(
    pages_df: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages_df`` (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Scripts, styles, form controls and hidden elements are always excluded.

    Null or empty HTML yields an empty string. Malformed markup is parsed on a best-effort basis, and long or deeply
    nested pages are not truncated. Pages without a URL are grouped into one site. Duplicate rows each get a result but
    count once in the site statistics. A page whose content all repeats elsewhere is scored without those statistics.
    When branches tie, none dominates. Null ids pass through, other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    keyed_df = _with_page_key(pages_df)
    with Workspace() as workspace:
        features_df = workspace.store(_extract_features(keyed_df)).select(
            "page", F.inline("features")
        )
        nodes_df = lookup_join(
            features_df.filter(F.col("length") == 0).select("page", "node"),
            _compute_node_importance(features_df, config),
            ["node"],
        )
        page_stats_df = stored(
            nodes_df.groupBy("page").agg(
                F.collect_list(F.struct("node", "importance", "mean_length")).alias(
                    "nodes"
                )
            )
        )

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html"):
            texts = []
            for markup, host, nodes in zip(
                *(chunk[name].to_pylist() for name in ("html", "host", "nodes"))
            ):
                site_stats = {
                    node["node"] % 2**64: (node["importance"], node["mean_length"])
                    for node in nodes
                }
                outline = Outline(markup, host)
                texts.append(
                    "\n\n".join(
                        _select_content_blocks(outline, site_stats, config)
                        or _select_content_blocks(outline, {}, config)
                    )
                )
            yield pa.record_batch(
                {
                    "page_id": chunk["page"].field("page_id"),
                    "url": chunk["url"],
                    "text": texts,
                }
            )

    return keyed_df.join(broadcast_if_small(page_stats_df), "page").mapInArrow(
        extract_texts, "page_id long, url string, text string"
    )


def build_site_style_trees(
    pages_df: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return each site's nodes with ``pages``, ``presentation``, ``content``, ``importance`` and ``mean_length``."""
    return _compute_node_importance(
        _extract_features(_with_page_key(pages_df)).select(F.inline("features")), config
    )


def _with_page_key(pages_df: DataFrame) -> DataFrame:
    return pages_df.select(
        F.struct(
            F.col("page_id").cast("long").alias("page_id"),
            F.xxhash64("url", F.lit(0), "html").alias("hash"),
        ).alias("page"),
        F.col("url").cast("string"),
        F.coalesce(host_and_path(F.col("url"))[0], F.lit("")).alias("host"),
        F.coalesce("html", F.lit("")).alias("html"),
    )


def _extract_features(pages_df: DataFrame) -> DataFrame:
    """Hash the texts and style of every node in each distinct page. ``length`` is the text length, or 0 for a style."""

    def featurize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html"):
            rows, counts = [], []
            for outline in map(
                Outline, chunk["html"].to_pylist(), chunk["host"].to_pylist()
            ):
                lengths = Counter(
                    {
                        (node.path, "<".join(["", *node.style]).encode()): 0
                        for node in outline.nodes
                    }
                )
                for block in outline.blocks:
                    lengths[
                        outline.nodes[block.node].path,
                        _normalize_to_template(block.text),
                    ] += len(block.text)
                rows += [
                    (path, xxhash.xxh3_64_intdigest(text), length)
                    for (path, text), length in lengths.items()
                ]
                counts.append(len(lengths))
            feature_structs = pa.StructArray.from_arrays(
                np.array(rows, np.uint64).view(np.int64).T,
                ["node", "feature", "length"],
            )
            features = pa.ListArray.from_arrays(
                pa.array(counts_to_offsets(counts), pa.int32()), feature_structs
            )
            yield pa.record_batch({"page": chunk["page"], "features": features})

    schema = "page struct<page_id: long, hash: long>, features array<struct<node: long, feature: long, length: long>>"
    return (
        pages_df.select("page", "host", "html")
        .mapInArrow(featurize_pages, schema)
        .distinct()
    )


def _normalize_to_template(text: str) -> bytes:
    """Strip digits so that texts differing only in dates or counters match. Mostly numeric text is kept as content."""
    encoded = text.encode()
    template = encoded.translate(None, b"0123456789")
    return b">" + (template if 2 * len(template) > len(encoded) else encoded)


def _compute_node_importance(
    features_df: DataFrame, config: PruningConfig
) -> DataFrame:
    """Compute each node's importance as a weighted average of its presentation and content scores.

    The presentation score is the entropy of the node's styles. The content score is one minus the length-weighted mean
    entropy of its texts' distribution over pages. Entropies use the node's page count as the log base, so they lie
    between 0 and 1. A node that appears on only one page has importance 1.
    """
    feature_stats_df = features_df.groupBy("node", "feature").agg(
        F.count("*").alias("pages"), F.sum("length").alias("length")
    )
    n_pages = F.col("pages")
    length = F.col("length")
    is_style = F.col("length") == 0
    node_stats_df = feature_stats_df.groupBy("node").agg(
        F.sum(F.when(is_style, n_pages)).alias("pages"),
        F.sum(F.when(is_style, n_pages * F.log(n_pages))).alias("style_repeats"),
        F.sum(length).alias("length"),
        F.sum(length * F.log(n_pages)).alias("text_repeats"),
    )
    presentation = 1 - F.coalesce(
        F.try_divide("style_repeats", n_pages * F.log(n_pages)), F.lit(0)
    )
    content = 1 - F.coalesce(
        F.try_divide("text_repeats", length * F.log(n_pages)), F.lit(0)
    )
    importance = (
        config.content_weight * content + (1 - config.content_weight) * presentation
    )
    metrics = {
        "presentation": presentation,
        "content": content,
        "importance": importance,
        "mean_length": length / n_pages,
    }
    return node_stats_df.select(
        "node",
        "pages",
        *(F.round(value, 6).alias(name) for name, value in metrics.items()),
    )


def _select_content_blocks(
    outline: Outline,
    site_stats: Mapping[int, tuple[float, float]],
    config: PruningConfig,
) -> list[str]:
    """Prune a page using each site node's (importance, mean text length), and return the remaining block texts."""
    nodes = outline.nodes
    text_lengths, link_lengths, headline_counts = ([0] * len(nodes) for _ in range(3))
    for block in outline.blocks:
        text_lengths[block.node] += len(block.text)
        link_lengths[block.node] += 0 if block.is_headline else block.link_length
        headline_counts[block.node] += block.is_headline
    roles = (
        _resolve_node_roles(outline, text_lengths, headline_counts)
        if config.trust_markup
        else [""] * len(nodes)
    )

    node_weights = [0.0] * len(nodes)
    for idx, node in enumerate(nodes):
        importance, mean_length = site_stats.get(node.path, (1, text_lengths[idx]))
        importance *= 1 - link_lengths[idx] / max(text_lengths[idx], 1)
        if roles[idx] == "article":
            importance = max(importance, config.min_importance)
        if (
            text_lengths[idx]
            and roles[idx] != "furniture"
            and importance >= config.min_importance
        ):
            node_weights[idx] = importance * mean_length

    main_root = _find_main_branch(outline, node_weights, headline_counts, roles, config)
    in_main_branch = [idx == main_root for idx in range(len(nodes))]
    for idx in range(main_root + 1, len(nodes)):
        in_main_branch[idx] = in_main_branch[nodes[idx].parent]
    blocks = [block for block in outline.blocks if node_weights[block.node]]
    has_headline = any(
        block.is_headline and in_main_branch[block.node] for block in blocks
    )
    return [
        block.text
        for block in blocks
        if in_main_branch[block.node] or block.is_headline and not has_headline
    ]


def _find_main_branch(
    outline: Outline,
    node_weights: list[float],
    headline_counts: list[int],
    roles: list[str],
    config: PruningConfig,
) -> int:
    """Descend from the root until no child dominates or the node is part of the article, and return its index."""
    subtree_weights = _subtree_sums(outline, node_weights)
    article_weights = _subtree_sums(
        outline,
        [
            weight * (role in ("article", "main"))
            for weight, role in zip(subtree_weights, roles)
        ],
    )
    subtree_headlines = _subtree_sums(
        outline,
        [count * bool(weight) for count, weight in zip(headline_counts, node_weights)],
    )
    children = [[] for _ in node_weights]
    for idx, node in enumerate(outline.nodes[1:], 1):
        children[node.parent].append(idx)

    def find_dominant_child(parent: int) -> int | None:
        total_article_weight = sum(article_weights[child] for child in children[parent])
        if (
            roles[parent] == "article"
            or node_weights[parent]
            and (not total_article_weight or headline_counts[parent] and roles[parent])
        ):
            return None
        if total_article_weight:
            return next(
                (
                    c
                    for c in children[parent]
                    if article_weights[c]
                    >= config.dominant_share * total_article_weight
                ),
                None,
            )
        for child in sorted(
            children[parent], key=lambda child: -subtree_headlines[child]
        ):
            has_all_headlines = (
                subtree_headlines[child] == subtree_headlines[parent] > 0
            )
            min_share = (
                config.headline_share if has_all_headlines else config.dominant_share
            )
            can_be_main_root = outline.nodes[child].element.label not in _CONTENT_TAGS
            if (
                can_be_main_root
                and subtree_weights[child] >= min_share * subtree_weights[parent] > 0
            ):
                return child
        return None

    main_root = 0
    while child := find_dominant_child(main_root):
        main_root = child
    return main_root


def _resolve_node_roles(
    outline: Outline, text_lengths: list[int], headline_counts: list[int]
) -> list[str]:
    """Resolve each node's role from its markup, propagating "furniture" (boilerplate) to all descendants.

    A header is boilerplate only outside the article. A wrapper around the headline and most of the text is not
    boilerplate, regardless of its tag or class.
    """
    text_lengths = _subtree_sums(outline, text_lengths)
    headline_counts = _subtree_sums(outline, headline_counts)
    roles, in_article = [""], [False]
    for idx, node in enumerate(outline.nodes[1:], 1):
        role = node.element.claim
        if role == "header":
            article_keywords = {"article", "entry", "post"} & set(
                node.element.label.split()
            )
            role = "" if in_article[node.parent] or article_keywords else "furniture"
        if (
            role == "furniture"
            and headline_counts[idx]
            and 2 * text_lengths[idx] > text_lengths[0]
        ):
            role = ""
        roles.append("furniture" if roles[node.parent] == "furniture" else role)
        in_article.append(in_article[node.parent] or role in ("article", "main"))
    return roles


def _subtree_sums(outline: Outline, values: list) -> list:
    sums = list(values)
    for idx in range(len(sums) - 1, 0, -1):
        sums[outline.nodes[idx].parent] += sums[idx]
    return sums
