"""Exact Jaccard similarity self-join on documents' word shingles, using R-trees of count vectors."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import DisjointSets
from lotledger.llm.count_tree import CountTree
from lotledger.llm.inputs import sanitize_text, repartition_small_scan
from lotledger.llm.shingle_blocks import assign_candidate_blocks, profile_documents
from lotledger.llm.shingles import ShingleSimilarity
from lotledger.llm.tiles import assign_tiles, group_by_tile_pair, split_tile_pair
from lotledger.operators.components import connected_components
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.ranking import most_frequent_per_group
from lotledger.operators.sizing import broadcast_if_small
from lotledger.workspace import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75

# Target number of shingles per tile. A fixed per-document overhead also limits the number of documents per tile.
TILE_SHINGLES = 1 << 20
_DOCUMENT_OVERHEAD_SHINGLES = 512

# Fraction of each tile in an oversized block taken up by the sample that is replicated to all of the block's tiles.
_COMMON_SAMPLE_FRACTION = 1 / 16

_LINK_SCHEMA = "doc_id long, root long, n_links long"


def jaccard_join(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id) for each row.

    A document's shingle set holds the distinct ``words``-word n-grams of its full ``text``, with A-Z lowercased.
    A shorter text forms a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. The result is exact, except that shingles are compared by 64-bit hashes.

    Identical sets are deduplicated, and the rest are blocked so that every similar pair shares at least one block.
    Within a block, an R-tree of count vectors prunes pairs by overlap bounds, and the remaining candidates are
    verified. Already connected pairs are skipped, so a large cluster of near duplicates takes linear time.
    ``count_links`` disables this shortcut and adds ``n_links``, the number of other rows directly linked to each row.

    Null texts and texts without words have an empty set and are never linked. Rows with a null id are never linked
    either, and get a null component. Rows that share an id are treated as one document with the links of all their
    texts. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    similarity = ShingleSimilarity(
        words, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    profiles = materialize(profile_documents(repartition_small_scan(texts), similarity))
    linkable = profiles.filter("doc_id IS NOT NULL AND n_shingles > 0").select(
        "doc_id", "n_shingles", "digest"
    )
    canonical = materialize(
        linkable.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    duplicate_groups = materialize(
        canonical.filter("copies > 1").select(
            "digest", F.col("doc_id").alias("original"), "copies"
        )
    )
    duplicates = skew_aware_join(linkable, duplicate_groups, ["digest"])

    members = _build_block_members(
        assign_candidate_blocks(repartition_small_scan(texts), profiles, similarity),
        canonical,
        texts,
    )
    links = _find_links_in_blocks(members, similarity, count_links)
    edges = (
        duplicates.select("doc_id", "original")
        .union(links.select("doc_id", "root"))
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("doc_id", "component_id")

    result = profiles.join(broadcast_if_small(components), "doc_id", "left")
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    ]
    if count_links:
        result = result.join(_compute_link_counts(links, duplicates), "doc_id", "left")
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return result.select(*columns)


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_join`` component, preserving all columns.

    Rows are also deduplicated by id and text. Documents with no words or a null id join no cluster and are kept.
    """
    components = jaccard_join(docs, words, threshold)
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document")
    )
    canonical_rows = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    return canonical_rows.dropDuplicates(["doc_id", "text_hash"]).select("document.*")


def _tile_load() -> Column:
    return F.least(
        (F.col("n_shingles") + _DOCUMENT_OVERHEAD_SHINGLES) / TILE_SHINGLES, F.lit(1.0)
    )


def _build_block_members(
    blocks: DataFrame, canonical: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one row per ``block`` and distinct shingle set, with its text. Each of these texts is materialized once.

    A cluster of near duplicates produces a block for every shared edit, so each block is merged into the lowest block
    id of any of its members. This loses no candidate pairs, and most documents are then shuffled to only one block.
    """
    member_cols = ["doc_id", "n_shingles", "copies"]
    assignments = blocks.join(canonical, "doc_id").withColumn(
        "least", F.array_min("blocks")
    )
    assignments = materialize(
        assignments.select(*member_cols, "least", F.explode("blocks").alias("part"))
    )
    block_mapping = assignments.groupBy("part").agg(
        F.min("least").alias("block"), F.count("*").alias("count")
    )
    by_doc = skew_aware_join(
        assignments,
        materialize(block_mapping.filter("count > 1").drop("count")),
        ["part"],
    ).groupBy("doc_id")
    candidates = by_doc.agg(
        F.max("n_shingles"), F.max("copies"), F.collect_set("block")
    ).toDF(*member_cols, "blocks")
    # The candidate ids grow with the corpus, so they aren't broadcast. A shuffle hash join avoids sorting the texts.
    candidate_texts = materialize(
        texts.join(candidates.hint("shuffle_hash"), "doc_id").distinct(),
        compression="zstd",
    )
    return candidate_texts.withColumn("block", F.explode("blocks"))


def _find_links_in_blocks(
    members: DataFrame, similarity: ShingleSimilarity, count_links: bool
) -> DataFrame:
    """Return materialized rows of ``doc_id``, a ``root`` it is connected to, and a partial ``n_links`` count."""

    def link_tiles(rows: pa.Table) -> pa.Table:
        return _link_tile_pair(rows, similarity, count_links)

    def find_links(tiled: DataFrame) -> DataFrame:
        rows = tiled.select(
            "block", "tile", "meet", "doc_id", "copies", "blocks", "text"
        )
        return materialize(
            group_by_tile_pair(rows, ["block"]).applyInArrow(link_tiles, _LINK_SCHEMA)
        )

    block_loads = materialize(
        members.groupBy("block")
        .agg(F.sum(_tile_load()).alias("block_load"))
        .filter("block_load > 1")
    )
    if count_links or block_loads.isEmpty():
        return find_links(
            assign_tiles(members, ["block"], "doc_id", _tile_load(), F.lit(False))
        )
    oversized = skew_aware_join(members, block_loads, ["block"], spread_by=["doc_id"])
    initial_links = find_links(_assign_tiles_with_common_sample(oversized))
    flagged = members.join(
        broadcast_if_small(_get_largest_component_members(oversized, initial_links)),
        ["block", "doc_id"],
        "left",
    )
    return initial_links.union(
        find_links(
            assign_tiles(
                flagged, ["block"], "doc_id", _tile_load(), F.isnotnull("component")
            )
        )
    )


def _assign_tiles_with_common_sample(members: DataFrame) -> DataFrame:
    """Assign tiles that are only self-joined. A small sample replicated to every tile connects their components."""
    num_tiles = F.ceil("block_load")
    is_sampled = (
        F.pmod(F.hash("doc_id"), F.ceil(F.col("block_load") / _COMMON_SAMPLE_FRACTION))
        == 0
    )
    hash_tile = F.array(F.pmod(F.xxhash64("doc_id"), num_tiles))
    tile_ids = F.when(
        is_sampled | (F.col("doc_id") == F.col("block")),
        F.sequence(F.lit(0), num_tiles - 1),
    ).otherwise(hash_tile)
    return members.withColumn("tile", F.explode(tile_ids)).withColumn(
        "meet", F.array("tile")
    )


def _get_largest_component_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members of each oversized block's largest ``component``, so pairs among them can be skipped."""
    components = connected_components(
        links.select("doc_id", "root").toDF("a", "b")
    ).toDF("doc_id", "component")
    assignments = members.join(broadcast_if_small(components), "doc_id").select(
        "block", "doc_id", "component"
    )
    largest = materialize(
        most_frequent_per_group(
            assignments.groupBy("block", "component").count(), ["block"], "component"
        )
    )
    return materialize(
        skew_aware_join(
            assignments, largest, ["block", "component"], "left_semi"
        ).distinct()
    )


def _link_tile_pair(
    rows: pa.Table, similarity: ShingleSimilarity, count_links: bool
) -> pa.Table:
    """Index one tile in an R-tree, probe it with the other, and verify the candidate pairs left after pruning."""
    rows = rows.sort_by("doc_id")
    ids = rows["doc_id"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    blocks = rows["blocks"].to_pylist()
    shingle_sets = similarity.sets(rows["text"].combine_chunks())
    queries, points = split_tile_pair(rows)
    components = DisjointSets(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    is_self_join = len(points) == len(queries) == len(ids)
    block = rows["block"][0].as_py()

    def get_query_mask(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        mask = queries < (points.max() if is_self_join else len(ids))
        roots = components.root[points]
        return (
            mask
            if count_links or roots.min() < roots.max()
            else mask & (components.root[queries] != roots[0])
        )

    def should_verify(query: int, point: int) -> bool:
        """Skip connected pairs or, when counting links, check a pair only in its lowest shared block to count it once."""
        if count_links:
            return min(set(blocks[query]).intersection(blocks[point])) == block
        return components.root[query] != components.root[point]

    for point, candidates in (
        CountTree(shingle_sets, points, similarity).search(queries, get_query_mask)
        if len(points)
        else ()
    ):
        for query in candidates.tolist():
            if should_verify(query, point) and similarity.links(
                shingle_sets[query], shingle_sets[point]
            ):
                components.unite([query], [point])
                n_links[[query, point]] += copy_counts[[point, query]]
    has_links = n_links > 0
    return pa.table(
        {
            "doc_id": ids[has_links],
            "root": ids[components.root[has_links]],
            "n_links": n_links[has_links],
        }
    )


def _compute_link_counts(links: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Count each document's links: its duplicates by shingle set, plus the links of their canonical document."""
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    inherited_counts = skew_aware_join(
        duplicates,
        link_counts.withColumnRenamed("doc_id", "original"),
        ["original"],
        "left",
    )
    duplicate_link_counts = inherited_counts.select(
        "doc_id", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    )
    return (
        link_counts.union(duplicate_link_counts)
        .groupBy("doc_id")
        .agg(F.max("n_links").alias("n_links"))
    )
