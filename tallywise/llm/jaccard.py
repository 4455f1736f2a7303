"""An exact Jaccard similarity self-join on word shingles, using prefix filtering (PPJoin+, Xiao et al. 2008).

With shingles ordered by ascending frequency, two similar sets must share a shingle in their prefixes. Sets are joined
on those prefix shingles and pruned by length, positional and sketch filters. Each remaining candidate pair goes
through the suffix filter and is verified once. Identical sets are first deduplicated into one *node*, so exact
duplicates generate no pairs.

Texts are lower-cased (A-Z only) and split on ASCII whitespace. A text with fewer words than the shingle width is a
single shingle. A null, empty or blank text has an empty set and matches nothing. Two documents match if their
intersection is at least `percent` percent of their union. Shingles are compared by 57-bit hashes.

Empty input returns no rows, and extra columns are ignored regardless of their names. A text is never split across
tasks, so its task needs about 30 times the text's size in memory.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    first,
    struct,
)

from tallywise.llm.components import connected_components
from tallywise.llm.parcels import PartitionSizing
from tallywise.llm.shingle_sets import HASH_BITS, SKETCH_WORDS, build_shingle_sets
from tallywise.llm.tables import listed
from tallywise.plans.skew import lookup_join, tiled_join
from tallywise.plans.staging import materialise_and_free_shuffle

STAR_SIZE = 1024
SUFFIX_DEPTH = 2


class SimilarPairs(NamedTuple):
    """`pairs` has `doc_id`, `other_id` and `jaccard` for matching representatives, one per distinct shingle set.

    `members` has each document's `doc_id`, `n_shingles`, `representative` and `n_links` (number of matching documents).
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    sizing: PartitionSizing = PartitionSizing(),
) -> SimilarPairs:
    """Find all matching pairs of distinct shingle sets.

    Every two near-duplicates produce a pair, so prefer `cluster_near_duplicates` for deduplication.
    """
    shingle_sets, nodes = _build_nodes(documents, width, percent, sizing)
    postings = _build_prefix_postings(
        nodes.withColumn("component", col("node")), percent
    )
    edges = _verify_pairs(
        _generate_candidate_pairs(
            postings.filter("indexed"), postings, ["shingle"], percent
        ),
        nodes,
        percent,
    )
    for side in "ab":
        edges = edges.join(
            nodes.selectExpr(
                f"node AS {side}", f"first.doc_id AS id_{side}", f"copies AS n_{side}"
            ),
            side,
        )
    neighbour_counts = (
        edges.selectExpr("stack(2, a, n_b, b, n_a) AS (node, others)")
        .groupBy("node")
        .sum("others")
    )
    node_attributes = nodes.join(
        neighbour_counts.toDF("node", "others"), "node", "left"
    ).selectExpr(
        "digest",
        "first.doc_id AS representative",
        "copies - 1 + coalesce(others, 0) AS n_links",
    )
    return SimilarPairs(
        edges.selectExpr(
            "least(id_a, id_b) AS doc_id", "greatest(id_a, id_b) AS other_id", "jaccard"
        ),
        _join_to_documents(
            shingle_sets, node_attributes, "doc_id AS representative", "0L AS n_links"
        ).drop("text_hash"),
    )


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id`, `component_size` and `is_first` for each input row.

    `component_id` is the smallest `doc_id` in the connected component, with nulls sorting first. Large clusters avoid
    all-pairs comparison: each set is first compared with one representative per prefix shingle, which connects most
    of a cluster. The full join then pairs only sets that are still in different components, so no match is missed.
    """
    shingle_sets, nodes = _build_nodes(documents, width, percent, sizing)
    num_partitions = _num_partitions(nodes)
    initial_postings = _build_prefix_postings(
        nodes.withColumn("component", col("node")), percent
    )
    initial_pairs = materialise_and_free_shuffle(
        _pair_with_representatives(initial_postings, percent).coalesce(num_partitions)
    )
    initial_components = connected_components(
        _verify_pairs(initial_pairs, nodes, percent).select("a", "b")
    )
    cross_pairs = _cross_component_pairs(
        _build_prefix_postings(_with_components(nodes, initial_components), percent),
        percent,
        num_partitions,
    )
    new_edges = _verify_pairs(
        cross_pairs.join(initial_pairs, ["a", "b"], "left_anti"), nodes, percent
    ).select("a", "b")
    components = (
        initial_components
        if new_edges.isEmpty()
        else connected_components(initial_components.union(new_edges))
    )
    members = materialise_and_free_shuffle(
        _with_components(nodes.select("node", "digest", "first", "copies"), components)
    )
    component_stats = members.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("copies").alias("component_size")
    )
    node_attributes = lookup_join(
        members, component_stats.coalesce(num_partitions), ["component"]
    ).select("digest", "head", "component_size")
    return _join_to_documents(
        shingle_sets,
        node_attributes,
        "struct(doc_id, text_hash) AS head",
        "1L AS component_size",
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "head.doc_id AS component_id",
        "component_size",
        "head = struct(doc_id, text_hash) AS is_first",
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Keep the first document of each component, with all its columns. Rows with the same id and text are kept once."""
    clusters = cluster_near_duplicates(documents, width, percent, sizing)
    duplicate_keys = materialise_and_free_shuffle(
        clusters.groupBy("doc_id", "text_hash", "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    unique_docs = listed(documents, duplicate_keys, "left_anti")
    repeated_first_keys = duplicate_keys.filter("is_first")
    if repeated_first_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        listed(documents, repeated_first_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def overlap_if_similar(left: np.ndarray, right: np.ndarray, needed: int) -> int:
    """Return the intersection size of two sorted arrays if it is at least `needed`, otherwise 0.

    The prefixes are intersected first. The suffixes are skipped if their Hamming lower bound rules out a match.
    """
    if min(len(left), len(right)) < needed:
        return 0
    pivot = min(left[-needed], right[-needed])
    left_prefix, left = np.split(left, [left.searchsorted(pivot, "right")])
    right_prefix, right = np.split(right, [right.searchsorted(pivot, "right")])
    overlap = len(np.intersect1d(left_prefix, right_prefix, assume_unique=True))
    if hamming_lower_bound(left, right, SUFFIX_DEPTH) > len(left) + len(right) - 2 * (
        needed - overlap
    ):
        return 0
    overlap += len(np.intersect1d(left, right, assume_unique=True))
    return overlap if overlap >= needed else 0


def hamming_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Bound the symmetric difference size from below by splitting both arrays at the same pivots (suffix filter)."""
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    middle = len(right) // 2
    split_index = int(left.searchsorted(right[middle]))
    pivot_in_both = int(split_index < len(left) and left[split_index] == right[middle])
    bound_below_pivot = hamming_lower_bound(
        left[:split_index], right[:middle], depth - 1
    )
    return (
        bound_below_pivot
        + 1
        - pivot_in_both
        + hamming_lower_bound(
            left[split_index + pivot_in_both :], right[middle + 1 :], depth - 1
        )
    )


def _build_nodes(
    documents: DataFrame, width: int, percent: int, sizing: PartitionSizing
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set, and the distinct sets that could match with their first document and row count."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100.")
    shingle_sets = build_shingle_sets(documents, width, percent, sizing)
    set_columns = (
        any_value(name).alias(name) for name in ("size", "private", "shared", "sketch")
    )
    first_doc = F.min(struct("doc_id", "text_hash")).alias("first")
    by_digest = shingle_sets.filter("digest IS NOT NULL").groupBy("digest")
    nodes = by_digest.agg(
        F.min("row").alias("node"), first_doc, count("*").alias("copies"), *set_columns
    )
    return shingle_sets, materialise_and_free_shuffle(
        nodes.coalesce(_num_partitions(shingle_sets))
    )


def _num_partitions(materialised_df: DataFrame) -> int:
    """Return the partition count, at least 1.

    The join has many stages, and none needs more partitions than the shingle sets, which are sized by text volume.
    """
    return max(1, materialised_df.rdd.getNumPartitions())


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left").coalesce(_num_partitions(nodes))
    return joined.withColumn("component", coalesce("component", "node"))


def _join_to_documents(
    shingle_sets: DataFrame, node_attributes: DataFrame, *default_exprs: str
) -> DataFrame:
    """Join `node_attributes` to each document on `digest`, using `default_exprs` where the digest is null."""
    documents = shingle_sets.selectExpr(
        "doc_id", "text_hash", "size AS n_shingles", "digest"
    )
    joined = lookup_join(
        documents.filter("digest IS NOT NULL"), node_attributes, ["digest"]
    )
    return (
        documents.filter("digest IS NULL")
        .selectExpr("*", *default_exprs)
        .unionByName(joined)
        .drop("digest")
    )


def _build_prefix_postings(nodes: DataFrame, percent: int) -> DataFrame:
    """Return one posting per shared shingle in each set's prefix. The `indexed` ones suffice to find larger matches."""
    prefix = f"slice(shared, 1, size - private - (size * {percent} + 99) div 100 + 1)"
    exploded = nodes.selectExpr(
        "* EXCEPT (shared)", f"posexplode({prefix}) AS (place, shingle)"
    )
    return exploded.withColumn("rest", expr("size - private - place")).selectExpr(
        "shingle",
        f"rest * {100 + percent} >= size * {2 * percent} AS indexed",
        "struct(private, node, component, size, rest, sketch) AS entry",
    )


def _filter_candidate_pairs(candidates: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs of entries `x` and `y` that could match if this is their first common shingle."""
    sketch_distance = " + ".join(
        f"bit_count(x.sketch[{word}] ^ y.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    length_filter = (
        f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
    )
    positional_filter = (
        f"{100 + percent} * least(x.rest, y.rest) >= {percent} * (x.size + y.size)"
    )
    sketch_filter = f"{100 + percent} * (x.private + y.private + {sketch_distance}) <= {100 - percent} * (x.size + y.size)"
    return (
        candidates.filter(
            f"x.component != y.component AND {length_filter} AND {positional_filter} AND {sketch_filter}"
        )
        .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b")
        .distinct()
    )


def _pair_with_representatives(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each posting with the one in its shingle's bucket that has the fewest private shingles.

    Frequent shingles are salted into more buckets to limit skew.
    """
    num_salts = (
        f"ceil(pow(2, (shiftright(shingle, {HASH_BITS}) + 1) / 2) / {STAR_SIZE})"
    )
    salted_window = Window.partitionBy(
        "shingle", expr(f"pmod(xxhash64(shingle, entry.node), {num_salts})")
    )
    representative = first("entry").over(
        salted_window.orderBy("entry.private", "entry.node")
    )
    return _filter_candidate_pairs(
        postings.select(representative.alias("x"), col("entry").alias("y")), percent
    )


def _cross_component_pairs(
    postings: DataFrame, percent: int, num_partitions: int
) -> DataFrame:
    """Return candidate pairs across components. Postings in a shingle's largest component are never self-joined."""
    cross_shingles = (
        postings.groupBy("shingle", "entry.component")
        .agg(count("*").alias("members"), bool_or("indexed").alias("indexed"))
        .coalesce(num_partitions)
        .groupBy("shingle")
        .agg(
            expr("max_by(component, members) AS largest"),
            expr("count(*) > 1 AND any(indexed) AS contested"),
        )
        .filter("contested")
        .coalesce(num_partitions)
    )
    cross_postings = materialise_and_free_shuffle(
        lookup_join(postings, cross_shingles, ["shingle"]).selectExpr(
            *postings.columns, "entry.component = largest AS lane"
        )
    )
    probes = cross_postings.withColumn(
        "lane", expr("explode(if(lane, array(false), array(false, true)))")
    )
    return _generate_candidate_pairs(
        cross_postings.filter("indexed"), probes, ["shingle", "lane"], percent
    )


def _generate_candidate_pairs(
    indexed: DataFrame, probes: DataFrame, on: list[str], percent: int
) -> DataFrame:
    candidates = tiled_join(
        indexed.selectExpr(*on, "entry AS x"), probes.selectExpr(*on, "entry AS y"), on
    )
    return _filter_candidate_pairs(
        candidates.filter("x.size < y.size OR x.size = y.size AND x.node < y.node"),
        percent,
    )


def _verify_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the threshold, with their `jaccard` similarity."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total_sizes = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            min_overlaps = (-(-percent * total_sizes // (100 + percent))).tolist()
            left_sets, right_sets = (
                (shingles.values.to_numpy() for shingles in batch[name])
                for name in ("shared_a", "shared_b")
            )
            overlaps = np.fromiter(
                map(overlap_if_similar, left_sets, right_sets, min_overlaps), np.int64
            )
            similarities = pa.array(overlaps / (total_sizes - overlaps))
            yield batch.select(["a", "b"]).append_column(
                "jaccard", similarities
            ).filter(overlaps > 0)

    for side in "ab":
        pairs = pairs.join(
            nodes.selectExpr(
                f"node AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
            ),
            side,
        )
        pairs = pairs.coalesce(_num_partitions(nodes))
    return materialise_and_free_shuffle(
        pairs.mapInArrow(verify_batches, "a long, b long, jaccard double")
    )
