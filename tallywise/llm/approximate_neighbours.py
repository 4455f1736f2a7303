"""Approximate nearest neighbour search by cosine similarity, using one vantage-point tree per shard.

A small tree built on a sample partitions the space into regions, and each region is hash-partitioned into shards of
bounded size. A query first searches the shards of its own region. Those results bound the search radius, and the
query then probes only the other regions within that radius.

Both when selecting regions and within a shard, a subtree is pruned when its triangle-inequality bound, multiplied by
a *relaxation* factor, exceeds the current k-th best distance. A factor of 1 gives exact search. With a factor of f,
no missed vector is more than f times closer than the last result returned.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, desc, expr, lit

from tallywise.functions.sqltext import literals
from tallywise.llm.vantage_tree import VantageTree, chord_distances
from tallywise.llm.vector_shards import SHARD_COLUMNS, Shard, directions
from tallywise.operators.ranking import top_rows_per_group
from tallywise.operators.sampling import pilot_sample, sample_rows
from tallywise.plans.blocks import as_lists, as_matrix
from tallywise.plans.skew import apply_to_tiles
from tallywise.plans.staging import (
    materialise_and_free_shuffle,
    compute_partition_count,
)

SHARD_VALUES = 1 << 19
SAMPLE_VALUES = 1 << 22
SAMPLES_PER_REGION = 32
QUERIES_PER_TILE = 2048
SHARDS_PER_TASK = 16
RELAXATION_FACTORS = (1.0, 1.25, 1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0)
_QUERY_KEY = ["query_id", "relaxation"]


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a valid embedding.

    An `embedding` is invalid if it is null, empty or all zeros, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    vectors_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
    return (
        vectors_df.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


@dataclass(frozen=True)
class CosineIndex:
    """A materialised table with one row per shard, and the routing tree whose leaves are the shards' regions."""

    shards: DataFrame
    regions: VantageTree

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_values: int = SHARD_VALUES,
        sample_values: int = SAMPLE_VALUES,
    ) -> "CosineIndex":
        """Index all valid vectors in shards of about `shard_values` components. Shorter vectors are zero-padded.

        Regions are fitted on a sample of at most about `sample_values` components. A skewed region, such as one with a
        heavily duplicated vector, gets more shards, and its rows are hash-partitioned across them by id.
        """
        vectors_df = materialise_and_free_shuffle(select_valid_vectors(embeddings))
        num_vectors, dim = vectors_df.agg(
            count("*"), expr("coalesce(max(size(vector)), 1)")
        ).first()
        vectors_df = vectors_df.withColumn("vector", _pad_vector(dim))
        rows_per_shard = max(shard_values // dim, 1)
        sample_size = min(
            SAMPLES_PER_REGION * num_vectors // rows_per_shard, sample_values // dim
        )
        sample = pilot_sample(vectors_df, "vec_id", num_vectors, sample_size)["vector"]
        points = directions(as_matrix(sample) if len(sample) else np.ones((1, dim)))
        regions = VantageTree.build(points, SAMPLES_PER_REGION)[0].covering_all_space()

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            shard = Shard.build(rows["vec_id"].to_numpy(), as_matrix(rows["vector"]))
            return pa.table({"region": rows["region"][:1]} | shard.as_row())

        assigned_df = vectors_df.withColumn("region", _assign_region(regions))
        # Safe to broadcast: the sample size bounds the number of regions.
        shard_counts_df = broadcast(
            assigned_df.groupBy("region").agg(
                expr(f"ceil(count(*) / {rows_per_shard}) AS shards")
            )
        )
        sharded_df = assigned_df.join(shard_counts_df, "region").withColumn(
            "shard", expr("pmod(xxhash64(vec_id), shards)")
        )
        num_partitions = max(
            compute_partition_count(sharded_df.sparkSession),
            num_vectors // (SHARDS_PER_TASK * rows_per_shard),
        )
        shard_groups = sharded_df.repartition(
            num_partitions, "region", "shard"
        ).groupBy("region", "shard")
        return cls(
            materialise_and_free_shuffle(
                shard_groups.applyInArrow(build_shard, f"region long, {SHARD_COLUMNS}")
            ),
            regions,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory for reuse in later sessions. Existing data is never overwritten."""
        vantages = self.regions.vantages
        shells = self.regions.shells.reshape(self.regions.leaves, -1)
        nodes = pa.table(
            {
                "node": range(len(vantages)),
                "vantage": as_lists(vantages),
                "shells": as_lists(shells),
            }
        )
        self.shards.write.parquet(f"{path}/shards")
        self.shards.sparkSession.createDataFrame(nodes).write.parquet(f"{path}/regions")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CosineIndex":
        """Load an index written by `save`. Only the region tree, bounded by the sample size, is collected to the driver."""
        nodes = spark.read.parquet(f"{path}/regions").toArrow().sort_by("node")
        regions = VantageTree(
            as_matrix(nodes["vantage"]), as_matrix(nodes["shells"]).reshape(-1, 2)
        )
        return cls(spark.read.parquet(f"{path}/shards"), regions)

    def search(
        self, queries: DataFrame, k: int = 5, relaxation: float = 1.0
    ) -> DataFrame:
        """Return `query_id`, `rank` (1-based), `vec_id` and `score` for up to `k` nearest neighbours per query.

        `queries` is an embeddings table, filtered with `select_valid_vectors`. No query may exceed the index dimension,
        and a query never matches its own id. The score is the double-precision cosine similarity of the original
        vectors, with ties broken by the smaller id. The result is empty if there are no queries or the index is empty.
        """
        matches_df = self._search(select_valid_vectors(queries), k, [relaxation])
        return matches_df.selectExpr("query_id", "place AS rank", "vec_id", "score")

    def recalls(
        self,
        queries: DataFrame,
        k: int = 5,
        relaxations: Sequence[float] = RELAXATION_FACTORS,
        sample_size: int = 200,
    ) -> dict[float, float]:
        """Measure recall@k against exact search for each relaxation factor, using at most `sample_size` queries."""
        factors = sorted({1.0, *relaxations})
        sample_df = materialise_and_free_shuffle(
            sample_rows(select_valid_vectors(queries), "vec_id", sample_size, seed=0)
        )
        pairs = {factor: set() for factor in factors}
        for row in materialise_and_free_shuffle(
            self._search(sample_df, k, factors)
        ).collect():
            pairs[row.relaxation].add((row.query_id, row.vec_id))
        return {
            factor: 1 - len(pairs[1.0] - retrieved) / max(len(pairs[1.0]), 1)
            for factor, retrieved in pairs.items()
        }

    def tune(
        self, queries: DataFrame, k: int = 5, target_recall: float = 0.97
    ) -> float:
        """Return the largest of `RELAXATION_FACTORS` such that it and all smaller factors meet `target_recall`."""
        passing = itertools.takewhile(
            lambda item: item[1] >= target_recall, self.recalls(queries, k).items()
        )
        return max((factor for factor, _ in passing), default=1.0)

    def _search(
        self, queries: DataFrame, k: int, factors: Sequence[float]
    ) -> DataFrame:
        if k < 1 or min(factors) < 1:
            raise ValueError("Both k and the relaxation must be 1 or more.")
        regions = self.regions
        if self.shards.isEmpty():
            queries = queries.limit(0)

        def route_to_other_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                radii = (
                    chord_distances(batch["floor"].to_numpy())
                    / batch["relaxation"].to_numpy()
                )
                for region, query_indices in regions.leaves_in_reach(
                    directions(as_matrix(batch["vector"])), radii
                ):
                    probes = batch.take(
                        query_indices[
                            batch["region"].to_numpy()[query_indices] != region
                        ]
                    )
                    column_index = probes.schema.get_field_index("region")
                    yield probes.set_column(
                        column_index, "region", pa.repeat(region, len(probes))
                    )

        assigned_df = materialise_and_free_shuffle(
            queries.select(
                col("vec_id").alias("query_id"),
                _pad_vector(regions.vantages.shape[1]).alias("vector"),
            )
            .withColumn("region", _assign_region(regions))
            .withColumn("relaxation", expr(f"explode({literals(map(float, factors))})"))
        )
        initial_matches_df = materialise_and_free_shuffle(
            _top_k_matches(
                self._in_shards(assigned_df.withColumn("floor", lit(-np.inf)), k), k
            )
        )
        min_scores_df = initial_matches_df.filter(col("place") == k).selectExpr(
            *_QUERY_KEY, "score AS floor"
        )
        bounded_df = assigned_df.join(min_scores_df, _QUERY_KEY, "left").fillna(
            -np.inf, ["floor"]
        )
        repartitioned_df = bounded_df.repartition(
            compute_partition_count(bounded_df.sparkSession), *_QUERY_KEY
        )
        other_matches_df = self._in_shards(
            repartitioned_df.mapInArrow(
                route_to_other_regions, bounded_df.schema.toNullable()
            ),
            k,
        )
        return _top_k_matches(
            initial_matches_df.drop("place").union(other_matches_df), k
        )

    def _in_shards(self, probes_df: DataFrame, k: int) -> DataFrame:
        def search_tile(queries: pa.Table, shards: pa.Table) -> pa.Table:
            query_ids, min_scores, factors = (
                queries[name].to_numpy() for name in ("query_id", "floor", "relaxation")
            )
            results = []
            for row in range(len(shards)):
                matches = Shard.read(shards, row).search(
                    query_ids, as_matrix(queries["vector"]), min_scores, factors, k
                )
                columns = (
                    query_ids[matches.query],
                    factors[matches.query],
                    matches.ids,
                    matches.scores,
                )
                results.append(pa.table(columns, [*_QUERY_KEY, "vec_id", "score"]))
            return pa.concat_tables(results)

        schema = "query_id long, relaxation double, vec_id long, score double"
        return apply_to_tiles(
            probes_df, self.shards, ["region"], search_tile, schema, QUERIES_PER_TILE, 1
        )


def _pad_vector(dim: int) -> Column:
    error_sql = "raise_error('A query is longer than every indexed vector.')"
    return expr(
        f"if(size(vector) > {dim}, {error_sql}, concat(vector, array_repeat(0D, {dim} - size(vector))))"
    )


def _assign_region(regions: VantageTree) -> Column:
    @arrow_udf("long")
    def home_region(vectors: pa.Array) -> pa.Array:
        return pa.array(regions.home_leaves(directions(as_matrix(vectors))))

    return home_region("vector")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_rows_per_group(matches, _QUERY_KEY, [desc("score"), "vec_id"], k)
