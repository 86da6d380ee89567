"""Exact Jaccard similarity self-join of documents on word shingles, using prefix filtering and tries.

1. Deduplicate documents that have identical shingle sets.
2. Prune sets with too many globally unique shingles. Counting shingles in a fixed hash range identifies most of them.
3. Sort each remaining set's shingles by ascending global frequency. Similar sets must share a prefix shingle, so each
   set is assigned to the buckets of its prefix shingles. A shingle's bucket is the smallest ID of any set containing it,
   which maps a whole shared passage to one bucket and limits replication.
4. Each task builds a trie from a bucket's sets and traverses it (``set_trie``). Large buckets are split into blocks.

Nothing is sampled or capped: results are exact up to collisions of 64-bit shingle hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import Workspace, broadcast_if_small, document_key, stored
from lendlake.llm.set_trie import SetTrie
from lendlake.llm.text import (
    Words,
    chunks,
    build_list_array,
    counts_to_offsets,
    window_hashes,
)
from lendlake.operators.graphs import connected_components
from lendlake.operators.joins import lookup_join

# The prefilter's fraction of the hash space is this multiple of the maximum fraction of unique shingles in a matching set.
_PREFILTER_MARGIN = 1.4
_SHINGLES_PER_SLOT = 1024

# Matches within a tile, as (row index, matching row indices, Jaccard similarities).
_Matches = Iterator[tuple[int, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two documents match if their shingle sets satisfy ``100 * intersection >= percent * union``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    produces a single shingle containing all of them.
    """

    shingle_words: int = 5
    percent: int = 75
    # Approximate number of sets per block within a bucket; large sets count as several. Does not affect results.
    block_sets: int = 256

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles`` and the near-duplicate group for each row of ``docs`` (``doc_id``, ``text``).

    Groups are connected components: ``component_id`` is the smallest ``doc_id`` and ``component_size`` the row count.
    Sets that are already connected are not compared again, so cost is roughly linear in the size of a large group.

    Null, empty or blank texts have no shingles and form singleton groups. Long texts are not truncated. Duplicate rows
    match like any identical texts. Rows with a null ID are matched too, but never supply the group ID, which is null if
    all IDs in the group are null. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_groups(docs, similarity).select(
        "doc.doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per ``find_duplicate_groups`` group: the smallest ID, nulls last, with ties broken by hash."""
    is_first = F.col("doc") == F.col("first_doc")
    duplicate_rows = _assign_groups(docs, similarity).filter(
        F.col("component_size") > 1
    )
    dedup_keys = duplicate_rows.groupBy("doc", is_first.alias("is_first")).count()
    dedup_keys = stored(
        dedup_keys.filter(~F.col("is_first") | (F.col("count") > 1)).drop("count")
    )
    rows = docs.select(document_key(), F.struct("*").alias("row"))
    unique_rows = rows.join(broadcast_if_small(dedup_keys), "doc", "left_anti")
    if dedup_keys.filter("is_first").isEmpty():
        return unique_rows.select("row.*")
    deduped_rows = rows.join(
        broadcast_if_small(dedup_keys).filter("is_first"), "doc", "left_semi"
    ).dropDuplicates(["doc"])
    return unique_rows.unionByName(deduped_rows).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their set's representative.

    The first DataFrame has ``doc_id``, ``other_id`` and ``jaccard``, with each set represented by its smallest
    ``doc_id``. The second has ``doc_id`` and that ``representative_id`` for each row with shingles. Edge cases are handled
    as in ``find_duplicate_groups``. A group of n distinct near-duplicates produces up to n^2 / 2 pairs, so prefer
    ``find_duplicate_groups`` when only the groups are needed.
    """
    with Workspace() as workspace:
        rows, sets, members = _prepare(docs, similarity, workspace)
        tiles = _build_block_pairs(members, F.col("indexed"), F.lit(True), similarity)
        pairs = _join_tiles(tiles, similarity, _all_edges)
        pairs = pairs.select(
            F.least("node", "other"), F.greatest("node", "other"), "jaccard"
        ).distinct()
        pairs, id_map = pairs.toDF("node", "other", "jaccard"), sets.select(
            "set_id", "first_id"
        )
        pairs = lookup_join(
            lookup_join(pairs, id_map.toDF("node", "one"), ["node"]),
            id_map.toDF("other", "two"),
            ["other"],
        )
        sorted_ids = F.sort_array(F.array("one", "two"))
        doc_sets = lookup_join(rows, sets, ["fingerprint"], "inner")
        return (
            stored(
                pairs.select(
                    sorted_ids[0].alias("doc_id"),
                    sorted_ids[1].alias("other_id"),
                    "jaccard",
                )
            ),
            stored(
                doc_sets.select(
                    "doc.doc_id", F.col("first_id").alias("representative_id")
                )
            ),
        )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with Workspace() as workspace:
        rows, sets, members = _prepare(docs, similarity, workspace)
        sets = _with_component_labels(
            sets, _find_connected_components(members, similarity, workspace)
        )
        groups = sets.groupBy("label").agg(
            F.min("first_id").alias("component_id"),
            F.min("rank")["doc"].alias("first_doc"),
            F.sum("copies").alias("component_size"),
        )
        groups = groups.filter(F.col("component_size") > 1)
        set_groups = lookup_join(
            sets.select("fingerprint", "label"), groups, ["label"], "inner"
        )
        grouped = lookup_join(rows, set_groups, ["fingerprint"]).fillna(
            1, ["component_size"]
        )
        component_id = F.coalesce("component_id", "doc.doc_id").alias("component_id")
        return stored(
            grouped.select(
                "doc", "n_shingles", component_id, "component_size", "first_doc"
            )
        )


def _prepare(
    docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row sketches, the distinct shingle sets, and the bucket assignments of candidate sets."""
    texts = docs.select(document_key(), F.coalesce("text", F.lit("")).alias("text"))
    rows = workspace.store(
        _sketch(texts, similarity).withColumn("row", F.monotonically_increasing_id())
    )
    rank = F.min(F.struct(F.isnull("doc.doc_id"), "doc", "row"))
    sets = rows.filter(F.col("n_shingles") > 0).groupBy(
        "fingerprint", F.col("n_shingles").alias("size")
    )
    sets = sets.agg(
        rank.alias("rank"),
        F.min("doc.doc_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    sets = workspace.store(sets.withColumn("set_id", F.col("rank.row")))

    candidates = _prefilter_sets(rows, sets, similarity, workspace).select(
        "rank.doc", "set_id"
    )
    candidate_texts = (
        texts.join(broadcast_if_small(workspace.store(candidates)), "doc")
        .select("set_id", "text")
        .distinct()
    )
    members = _assign_prefix_buckets(
        workspace.store(_build_full_shingle_sets(candidate_texts, similarity)),
        similarity,
    )
    return (
        rows.select("doc", "n_shingles", "fingerprint"),
        sets,
        workspace.store(members),
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    windows, sets = window_hashes(hashes, width), []
    for start, count in zip(
        counts_to_offsets(words.counts).tolist(), words.counts.tolist()
    ):
        if count < width:
            sets.append(window_hashes(hashes[start : start + count], max(count, 1)))
        else:
            shingles = np.sort(windows[start : start + count - width + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
    return sets


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return build_list_array(
        np.concatenate(sets).view(np.int64),
        np.array([len(shingles) for shingles in sets]),
    )


def _sketch(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, 128-bit ``fingerprint`` and shingles in the prefilter hash range (``counted``)."""
    hash_limit = np.uint64(
        min(
            int(_PREFILTER_MARGIN * (100 - similarity.percent) / 100 * 2**64), 2**64 - 1
        )
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = _shingle_sets(chunk["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc": chunk["doc"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "counted": _to_list_array(
                        [
                            shingles[: shingles.searchsorted(hash_limit)]
                            for shingles in sets
                        ]
                    ),
                }
            )

    key_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"doc {key_type}, n_shingles long, fingerprint binary, counted array<long>",
    )


def _prefilter_sets(
    rows: DataFrame, sets: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Prune sets that could not reach the threshold even if every shingle outside the prefilter range were shared."""
    duplicated_sets = sets.filter(F.col("copies") > 1).select("fingerprint", "set_id")
    duplicates = (
        lookup_join(rows, duplicated_sets, ["fingerprint"], "inner")
        .filter(F.col("row") != F.col("set_id"))
        .select("row")
    )
    representatives = rows.join(
        broadcast_if_small(workspace.store(duplicates)), "row", "left_anti"
    )
    shingle_counts = representatives.select(
        "row", F.explode("counted").alias("shingle")
    ).groupBy("shingle")
    shingle_counts = shingle_counts.agg(
        F.min("row").alias("set_id"), F.count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter(F.col("holders") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("alone"))
    )
    max_overlap = F.col("size") - F.coalesce("alone", F.lit(0))
    return sets.join(unique_counts, "set_id", "left").filter(
        100 * max_overlap >= similarity.percent * F.col("size")
    )


def _build_full_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = _shingle_sets(chunk["text"], similarity.shingle_words)
            yield pa.record_batch(
                {"set_id": chunk["set_id"], "shingles": _to_list_array(sets)}
            )

    return texts.mapInArrow(shingle_batches, "set_id long, shingles array<long>")


def _assign_prefix_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per set and prefix ``bucket``, with the set's shared ``shingles`` and their ``frequencies``.

    The overlap of two similar sets covers a larger fraction of the smaller one, so a shorter prefix suffices for indexing.
    A set is ``indexed`` only in that prefix's buckets, which avoids comparing sets that merely share a long passage.
    """
    postings = sets.select(
        "set_id",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.min("set_id").alias("bucket")
    )
    postings = lookup_join(
        postings, shingle_stats.filter(F.col("frequency") > 1), ["shingle"], "inner"
    )
    sorted_sets = postings.groupBy("set_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("frequency", "shingle", "bucket"))).alias(
            "tokens"
        )
    )

    def get_prefix_buckets(min_overlap: Column) -> Column:
        prefix_length = F.greatest(F.size("tokens") - F.ceil(min_overlap) + 1, F.lit(0))
        return F.array_distinct(F.slice("tokens.bucket", 1, prefix_length.cast("int")))

    scaled_size = F.col("size") * similarity.percent
    sorted_sets = sorted_sets.select(
        "set_id",
        "size",
        F.ceil(F.size("tokens") / _SHINGLES_PER_SLOT).alias("slots"),
        F.col("tokens.shingle").alias("shingles"),
        F.col("tokens.frequency").alias("frequencies"),
        F.size(get_prefix_buckets(2 * scaled_size / (100 + similarity.percent))).alias(
            "indexed"
        ),
        get_prefix_buckets(scaled_size / 100).alias("buckets"),
    )
    members = sorted_sets.select("*", F.posexplode("buckets").alias("rank", "bucket"))
    return members.withColumn("indexed", F.col("rank") < F.col("indexed")).drop(
        "buckets", "rank"
    )


def _find_connected_components(
    members: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Map each ``node`` to the ``smallest`` set ID in its component, omitting nodes that would map to themselves.

    The first pass compares only sets in the same or adjacent blocks, which connects most of a large group. Any missing
    edge has an endpoint outside its bucket's largest component, so the second pass compares only those sets to all blocks.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        _count_blocks(F.lit(True), similarity).alias("blocks"),
        (F.bool_or("indexed") & (F.count("*") > 1)).alias("meets"),
    )
    bucket_sizes = workspace.store(bucket_sizes.filter("meets").drop("meets"))
    block = _block_id(F.col("blocks"))
    is_indexed = F.col("indexed")
    tiles = lookup_join(members, bucket_sizes, ["bucket"], "inner").withColumns(
        {"stored": is_indexed, "probes": F.lit(True)}
    )
    tiles = tiles.withColumn(
        "tile",
        F.explode(F.array_distinct(F.array(block, F.greatest(block - 1, F.lit(0))))),
    )
    labels = connected_components(_join_tiles(tiles, similarity, _spanning_edges))

    large_buckets = bucket_sizes.filter(F.col("blocks") > 2).select("bucket")
    if large_buckets.isEmpty():
        return labels
    candidates = workspace.store(
        _with_component_labels(
            lookup_join(members, large_buckets, ["bucket"], "inner"), labels
        )
    )
    component_sizes = candidates.groupBy("bucket", "label").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest")
    )
    candidates = workspace.store(lookup_join(candidates, largest, ["bucket"]))
    is_outside = F.col("label") != F.col("largest")
    # Either endpoint of a missing edge may be the indexed one. The reverse case uses negative tile IDs to avoid collisions.
    reverse_tiles = _build_block_pairs(
        candidates, is_indexed & is_outside, ~is_outside, similarity
    ).withColumn("tile", -1 - F.col("tile"))
    tiles = _build_block_pairs(
        candidates, is_indexed, is_outside, similarity
    ).unionByName(reverse_tiles)
    extra_edges = workspace.store(_join_tiles(tiles, similarity, _spanning_edges))
    return (
        labels
        if extra_edges.isEmpty()
        else connected_components(extra_edges.select("node", "other").union(labels))
    )


def _with_component_labels(sets: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(sets, labels.toDF("set_id", "label"), ["set_id"])
    return labelled.withColumn("label", F.coalesce("label", "set_id"))


def _count_blocks(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed by the sets that satisfy ``condition``."""
    return F.ceil(F.sum(F.when(condition, F.col("slots"))) / similarity.block_sets)


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "set_id"), num_blocks)


def _build_block_pairs(
    members: DataFrame,
    is_build_side: Column,
    probes: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Assign sets to tiles, with one tile for each pair of build-side and probe-side blocks in a bucket."""
    grids = members.groupBy("bucket").agg(
        _count_blocks(is_build_side, similarity).alias("down"),
        _count_blocks(probes, similarity).alias("across"),
    )
    grid_members = lookup_join(members, grids.dropna(), ["bucket"], "inner")
    num_rows = F.col("down")
    num_cols = F.col("across")
    build_tiles = F.when(
        is_build_side,
        F.sequence(
            _block_id(num_rows) * num_cols, (_block_id(num_rows) + 1) * num_cols - 1
        ),
    )
    probe_tiles = F.when(
        probes, F.sequence(_block_id(num_cols), num_rows * num_cols - 1, num_cols)
    )
    assignments = grid_members.select(
        "*", F.posexplode(F.array(build_tiles, probe_tiles)).alias("role", "tiles")
    )
    assignments = assignments.withColumns(
        {"stored": F.col("role") == 0, "probes": F.col("role") == 1}
    )
    return assignments.withColumn("tile", F.explode("tiles"))


def _join_tiles(
    tiles: DataFrame,
    similarity: SimilarityConfig,
    report: Callable[[np.ndarray, _Matches], _Matches],
) -> DataFrame:
    """Join each tile's ``probes`` against a trie of its ``stored`` sets. ``report`` selects which edges to emit."""

    def join_tile(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        sizes = tile["size"].to_numpy()
        sets = _rank_shingles(
            tile["shingles"].combine_chunks(), tile["frequencies"].combine_chunks()
        )
        build_rows, probe_rows = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("stored", "probes")
        )

        def iter_matches() -> _Matches:
            trie = SetTrie([sets[row] for row in build_rows], sizes[build_rows])
            for idx, hits, overlaps in trie.join(
                [sets[row] for row in probe_rows], sizes[probe_rows], similarity.percent
            ):
                yield build_rows[idx], probe_rows[hits], overlaps / (
                    sizes[build_rows[idx]] + sizes[probe_rows[hits]] - overlaps
                )

        edges = (
            list(report(ids, iter_matches()))
            if len(build_rows) and len(probe_rows)
            else []
        )
        return pa.table(
            {
                "node": pa.chunked_array(
                    [
                        np.full(len(targets), ids[source])
                        for source, targets, _ in edges
                    ],
                    pa.int64(),
                ),
                "other": pa.chunked_array(
                    [ids[targets] for _, targets, _ in edges], pa.int64()
                ),
                "jaccard": pa.chunked_array(
                    [jaccard for _, _, jaccard in edges], pa.float64()
                ),
            }
        )

    columns = (
        "bucket",
        "tile",
        "set_id",
        "size",
        "shingles",
        "frequencies",
        "stored",
        "probes",
    )
    return (
        tiles.select(*columns)
        .groupBy("bucket", "tile")
        .applyInArrow(join_tile, "node long, other long, jaccard double")
    )


def _rank_shingles(
    shingles: pa.ListArray, frequencies: pa.ListArray
) -> list[np.ndarray]:
    """Encode each set's shingles as zero-based dense ranks that preserve the global frequency order."""
    distinct, first_indices, inverse = np.unique(
        shingles.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    ranks = np.empty(len(distinct), np.int64)
    ranks[
        np.argsort(frequencies.flatten().to_numpy()[first_indices], kind="stable")
    ] = np.arange(len(distinct))
    return np.split(
        ranks[inverse], np.cumsum(pc.list_value_length(shingles).to_numpy())[:-1]
    )


def _all_edges(ids: np.ndarray, matches: _Matches) -> _Matches:
    for source, targets, jaccard in matches:
        is_different_set = ids[targets] != ids[source]
        yield source, targets[is_different_set], jaccard[is_different_set]


def _spanning_edges(ids: np.ndarray, matches: _Matches) -> _Matches:
    """Yield only edges that merge components, forming a spanning forest with fewer edges than the tile has sets."""
    labels = ids.copy()
    for source, targets, jaccard in matches:
        target_labels, first_indices = np.unique(labels[targets], return_index=True)
        if len(edge_indices := first_indices[target_labels != labels[source]]):
            labels[np.isin(labels, target_labels)] = labels[source]
            yield source, targets[edge_indices], jaccard[edge_indices]
