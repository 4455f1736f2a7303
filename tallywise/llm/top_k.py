"""Exact top-k inner product search: build an M-tree per block of vectors, then merge the per-block results."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tallywise.functions.arrays import segment_ids, concat_ranges
from tallywise.llm.mtree import HIGHEST, MTree
from tallywise.plans.staging import compute_partition_count


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, with each component quantised to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_valid = "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    vector_expr = (
        f"transform(embedding, x -> floor({int(scale)} * double(x))) AS vector"
    )
    return embeddings.filter(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id", vector_expr
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    block_vectors: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for up to `k` highest-scoring vectors per query.

    Both inputs must have the schema returned by `quantise`. A query never matches its own id, and ties are broken by
    the smaller id. Inputs are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
    Rows are hash-partitioned into blocks by id, so duplicate vectors are spread evenly. Each pair of query block and
    vector block is searched once, and only its top `k` results per query are shuffled. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    queries, vectors = (
        df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        for df in (queries, vectors)
    )
    query_blocks = max(1, math.ceil(queries.count() / block_queries))
    vector_blocks = max(1, math.ceil(vectors.count() / block_vectors))

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        other_blocks: int,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{block_col == 'query_block'} AS is_query",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS {block_col}",
            f"explode(sequence(0L, {other_blocks - 1})) AS {other_col}",
        )

    tiles = assign_tiles(
        queries, "query_block", query_blocks, "vector_block", vector_blocks
    ).unionByName(
        assign_tiles(
            vectors, "vector_block", vector_blocks, "query_block", query_blocks
        )
    )
    candidates = (
        tiles.repartition(
            compute_partition_count(tiles.sparkSession), "query_block", "vector_block"
        )
        .groupBy("query_block", "vector_block")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    is_query = tile["is_query"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return pa.table({})
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    matrix = np.zeros((len(ids), lengths.max()), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        tile["vector"]
    ).to_numpy()
    query_ids = ids[is_query]
    vector_ids = ids[~is_query]
    self_match_rows = (
        pc.index_in(query_ids, pa.array(vector_ids)).fill_null(-1).to_numpy()
    )
    top_k = MTree(matrix[~is_query]).search(matrix[is_query], k, self_match_rows)
    found = top_k.rows != HIGHEST
    return pa.table(
        {
            "query_id": np.repeat(query_ids, found.sum(axis=1)),
            "vec_id": vector_ids[top_k.rows[found]],
            "score": top_k.scores[found],
        }
    )
