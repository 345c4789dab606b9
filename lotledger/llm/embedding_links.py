"""Exact near-duplicate detection for embeddings, using a pigeonhole join over low-dimensional subspaces."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import DisjointSets, to_binary_array, to_list_array, as_matrix
from lotledger.llm.inputs import is_finite_vector
from lotledger.llm.subspaces import Subspaces
from lotledger.llm.tiles import assign_tiles, group_by_tile_pair, split_tile_pair
from lotledger.operators.components import connected_components
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.sizing import broadcast_if_small
from lotledger.workspace import empty_table, materialize

COSINE_THRESHOLD = 0.9
BLOCK_WIDTH = 16

# Target number of vectors per grid cell (excluding replicas) when partitioning a block, and of values per tile.
CELL_VECTORS = 1 << 14
TILE_NUMBERS = 3 << 20

# Sample size for the median split points. The splits only balance the cells and never affect which links are found.
SAMPLE_VECTORS = 2048

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_MEMBER_COLUMNS = [*_DIGEST_COLUMNS, "vec_id", "copies"]
_LINK_SCHEMA = "digest_a long, digest_b long, vec_id long, root long, n_links long"


def link_embeddings(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Link all pairs of rows whose ``embedding`` cosine similarity, in double precision, is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows directly linked to it), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether ``component_id`` equals ``vec_id``).

    Identical vectors are deduplicated first. The distinct vectors are rotated and split into blocks of ``block_width``
    dimensions, and each block is range-joined on a grid using its share of the distance threshold. Candidate pairs are
    verified in the task that finds them, which emits only counts and spanning edges. Oversized cells are split into
    tiles. There are no false negatives.

    A row has no links if its id is null, or if its vector is null, zero or has a null or non-finite element. Short
    vectors are zero-padded. Duplicate rows are linked to each other, and rows with the same id belong to the same
    component. Other columns are ignored. Empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    can_link = (
        F.col("vec_id").isNotNull()
        & is_finite_vector("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    digests = [
        F.when(can_link, F.xxhash64(F.lit(name), "embedding")).alias(name)
        for name in _DIGEST_COLUMNS
    ]
    hashed_vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", *digests)
    grouped_vectors = hashed_vectors.filter(F.col("digest_a").isNotNull()).groupBy(
        *_DIGEST_COLUMNS, "embedding"
    )
    distinct_vectors = materialize(
        grouped_vectors.agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
    )

    similarity_links = _range_join(distinct_vectors, threshold, block_width)
    duplicate_links = distinct_vectors.filter("copies > 1").select(
        *_DIGEST_COLUMNS, "vec_id", (F.col("copies") - 1).alias("n_links")
    )
    link_counts = duplicate_links.union(similarity_links.drop("root")).groupBy(
        *_DIGEST_COLUMNS
    )
    link_counts = materialize(
        link_counts.agg(
            F.min("vec_id").alias("original"), F.sum("n_links").alias("n_links")
        )
    )
    rows_with_counts = materialize(
        skew_aware_join(
            materialize(hashed_vectors.drop("embedding")),
            link_counts,
            _DIGEST_COLUMNS,
            "left",
        )
    )

    edges = (
        rows_with_counts.select("vec_id", "original")
        .union(similarity_links.select("vec_id", "root"))
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("vec_id", "component_id")
    component_id = F.coalesce("component_id", "vec_id")
    return rows_with_counts.join(
        broadcast_if_small(components), "vec_id", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _range_join(
    distinct_vectors: DataFrame, threshold: float, block_width: int
) -> DataFrame:
    """Return materialized rows of linked vectors, each with a connected ``root`` and a partial ``n_links`` count."""
    n_vectors, width = distinct_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not n_vectors:
        return empty_table(distinct_vectors.sparkSession, _LINK_SCHEMA)
    subspaces = Subspaces(width, block_width, threshold)
    sample = (
        distinct_vectors.orderBy(*_DIGEST_COLUMNS)
        .limit(SAMPLE_VECTORS)
        .toArrow()["embedding"]
    )
    depth = min(
        subspaces.block_width, max(0, math.ceil(math.log2(n_vectors / CELL_VECTORS)))
    )
    splits = np.median(
        subspaces.points(as_matrix(sample, subspaces.width, np.float64)), axis=0
    )[:, :depth].astype(np.int16)

    # Pack vectors as binary: each is replicated to many cells, and Spark copies bytes much faster than arrays.
    float_dtype = (
        "<f4" if dict(distinct_vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    )
    record_dtype = np.dtype(
        [
            ("vector", float_dtype, (subspaces.width,)),
            ("point", "<i2", (subspaces.blocks, subspaces.block_width)),
        ]
    )

    def find_links(rows: pa.Table) -> pa.Table:
        return _link_tile_pair(rows, subspaces, record_dtype)

    cell_members = materialize(
        _assign_cells(distinct_vectors, subspaces, splits, record_dtype)
    ).select(*_MEMBER_COLUMNS, "record", F.inline("cells"))
    tiled = assign_tiles(
        cell_members,
        ["block", "cell"],
        "digest_a",
        F.lit(subspaces.width / TILE_NUMBERS),
        F.col("visitor"),
    )
    return materialize(
        group_by_tile_pair(tiled, ["block", "cell"]).applyInArrow(
            find_links, _LINK_SCHEMA
        )
    )


def _assign_cells(
    vectors: DataFrame, subspaces: Subspaces, splits: np.ndarray, record_dtype: np.dtype
) -> DataFrame:
    """Pack each vector and its rotated point into a binary ``record``, and list the grid ``cells`` it is assigned to."""
    chunk_size = max(
        1,
        TILE_NUMBERS // 8 // max(subspaces.width, subspaces.blocks << splits.shape[1]),
    )

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            matrix = as_matrix(rows["embedding"], subspaces.width, np.float64)
            records = np.empty(len(rows), record_dtype)
            records["vector"], records["point"] = matrix, subspaces.points(matrix)
            offsets, cells = subspaces.cells(records["point"], splits)
            rows = rows.select(_MEMBER_COLUMNS).append_column(
                "record", to_binary_array(np.arange(len(rows) + 1), records)
            )
            yield rows.append_column(
                "cells",
                to_list_array(offsets, pa.record_batch(cells).to_struct_array()),
            )

    new_columns_ddl = (
        "record binary, cells array<struct<block: long, cell: long, visitor: boolean>>"
    )
    return vectors.mapInArrow(
        add_cell_columns,
        f"{vectors.select(*_MEMBER_COLUMNS).schema.toDDL()}, {new_columns_ddl}",
    )


def _link_tile_pair(
    rows: pa.Table, subspaces: Subspaces, record_dtype: np.dtype
) -> pa.Table:
    rows = rows.sort_by("vec_id")
    records = np.frombuffer(
        rows["record"].combine_chunks().buffers()[-1], record_dtype, len(rows)
    )
    points = records["point"]
    vectors = records["vector"]
    copies = rows["copies"].to_numpy()
    components = DisjointSets(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    for left, right in subspaces.links(
        rows["block"][0].as_py(), points, vectors, *split_tile_pair(rows)
    ):
        components.unite(left, right)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
    links = rows.select([*_DIGEST_COLUMNS, "vec_id"]).append_column(
        "root", rows["vec_id"].take(components.root)
    )
    return links.append_column("n_links", pa.array(n_links)).filter(n_links > 0)
