"""A Merkle manifest of a corpus: one root that commits to every document, and a short inclusion proof for each.

Each language has a tree over its documents, ordered by id. The roots of these trees (subroots) are the leaves of a
top-level tree, ordered bytewise by language. Texts are hashed in the tasks that read them and are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
)

from tallywise.functions.sqltext import quote
from tallywise.llm.witnesses import WITNESS_TYPE, Shape, Trees, fold
from tallywise.operators.ranking import with_running_totals
from tallywise.plans.bounded import local_table
from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import materialise

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_MANIFEST_COLUMNS = ("doc_id", "lang", "position", "leaf", "subroot", "root", "witness")
_METADATA_SCHEMA = (
    "fields array<string>, arity long, block_height long, tiers long, leaf_count long"
)


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or as `-` if null."""
    values = (col(quote(name)).cast("string") for name in fields)
    encoded = (
        coalesce(concat(octet_length(v).cast("string"), lit(":"), v), lit("-"))
        for v in values
    )
    return sha2(concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """The materialised leaves and block roots of a corpus, from which witnesses (proofs) are generated on demand."""

    fields: Sequence[str]
    leaves: DataFrame
    languages: Trees
    crowns: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        fields: Sequence[str] = DEFAULT_FIELDS,
        shape: Shape = Shape(),
    ) -> "Manifest":
        """Build a manifest over the `fields` of all documents. Other columns except `doc_id` and `lang` are ignored.

        Null and the empty string hash differently, and texts of any length are hashed in full. The null language sorts
        first, as do null ids within a language. Rows with equal ids are ordered by leaf digest, and each duplicate row
        gets its own leaf. Empty input has no root and no witnesses.
        """
        leaves = _order_leaves(_hash_leaves(documents, fields))
        language_trees = Trees.grow(leaves, shape)
        return cls(fields, leaves, language_trees, _build_top_tree(language_trees))

    def extend(self, documents: DataFrame) -> "Manifest":
        """Add documents incrementally, giving the same manifest as a full `build` without rereading existing texts.

        In each language, leaves before the first new one keep their positions, and their full blocks keep their roots.
        With increasing ids, new leaves are therefore appended to the partial blocks and no other block is rehashed. A
        row already in the corpus gets another leaf, and empty input changes nothing.
        """
        new_leaves = materialise(_hash_leaves(documents, self.fields))
        first_new_keys = new_leaves.groupBy("tree").agg(
            expr("min(struct(doc_id, digest)) AS first_added")
        )
        keeps_position = expr(
            "first_added IS NULL OR struct(doc_id, digest) <= first_added"
        )
        existing_leaves = lookup_join(self.leaves, first_new_keys, ["tree"], "left")
        tail_leaves = _order_leaves(
            existing_leaves.filter(~keeps_position)
            .select(*new_leaves.columns)
            .union(new_leaves)
        )
        positioned = existing_leaves.filter(keeps_position).selectExpr(
            *new_leaves.columns, "position", "true AS stays"
        )
        positioned = positioned.union(
            tail_leaves.selectExpr(*new_leaves.columns, "position", "false")
        )
        count_exprs = count_if("stays").alias("kept"), count("*").alias("leaves")
        counts = materialise(positioned.groupBy("tree").agg(*count_exprs))
        position_exprs = "position + if(stays, 0, kept) AS position", "leaves AS size"
        leaves = materialise(
            lookup_join(positioned, counts, ["tree"]).selectExpr(
                *new_leaves.columns, *position_exprs
            )
        )
        language_trees = self.languages.regrown(leaves, counts)
        return Manifest(
            self.fields, leaves, language_trees, _build_top_tree(language_trees)
        )

    def save(self, path: str) -> None:
        """Write the manifest, which holds digests but no text, to a new directory. Never overwrites existing data."""
        trees = self.languages
        tiers = {
            f"tier_{tier}": roots for tier, roots in enumerate(self.languages.tiers)
        }
        metadata_rows = [
            (
                list(self.fields),
                trees.shape.arity,
                trees.shape.block_height,
                len(tiers),
                trees.leaf_count,
            )
        ]
        # Write the metadata last so that a partially written manifest cannot be loaded.
        metadata = local_table(
            self.leaves.sparkSession, metadata_rows, _METADATA_SCHEMA
        )
        for name, table in {
            "leaves": self.leaves,
            **tiers,
            "crowns": self.crowns,
            "description": metadata,
        }.items():
            table.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by `save`."""

        def read_table(name: str) -> DataFrame:
            return spark.read.parquet(f"{path}/{name}")

        fields, arity, block_height, num_tiers, leaf_count = read_table(
            "description"
        ).first()
        language_trees = Trees(
            Shape(arity, block_height),
            [read_table(f"tier_{tier}") for tier in range(num_tiers)],
            leaf_count,
        )
        return cls(fields, read_table("leaves"), language_trees, read_table("crowns"))

    @property
    def root(self) -> str | None:
        """The Merkle root to publish, or None for an empty corpus."""
        row = self.crowns.select("root").first()
        return row and row.root

    def witnesses(self) -> DataFrame:
        """Return each document's `doc_id`, `lang`, per-language `position`, `leaf`, `subroot`, `root` and `witness`."""
        return self._witnessed(self.leaves).select(*_MANIFEST_COLUMNS)

    def audit(self, replica: DataFrame) -> DataFrame:
        """Return the `witnesses` with a `folded_root` recomputed from each document in `replica` and a `verified` flag.

        Modified documents are matched by id; if several modified rows share an id, the smallest leaf digest is used. A
        document that is missing from the replica, or is modified and has a null id, has no folded root and fails
        verification. Added rows are not reported; they show up in the root of the replica's own manifest.
        """
        replica_digests = materialise(
            replica.select(
                "doc_id", leaf_digest(self.fields).alias("digest")
            ).distinct()
        )
        intact = replica_digests.selectExpr("digest", "digest AS intact").distinct()
        changed = replica_digests.join(
            self.leaves.select("digest").distinct(), "digest", "left_anti"
        )
        changed = changed.groupBy("doc_id").agg(F.min("digest").alias("changed"))
        joined_leaves = self.leaves.join(intact, "digest", "left").join(
            changed, "doc_id", "left"
        )
        recomputed_root = fold(coalesce("intact", "changed"), col("witness"))
        audited = self._witnessed(joined_leaves).select(
            *_MANIFEST_COLUMNS, recomputed_root.alias("folded_root")
        )
        return audited.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def _witnessed(self, leaves: DataFrame) -> DataFrame:
        return self.languages.witnessed(leaves, self.crowns).withColumnRenamed(
            "digest", "leaf"
        )


def _hash_leaves(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    tree_key = coalesce(concat(lit(":"), col("lang").cast("string")), lit(""))
    return documents.select(
        "doc_id", "lang", tree_key.alias("tree"), leaf_digest(fields).alias("digest")
    )


def _order_leaves(leaves: DataFrame) -> DataFrame:
    # Duplicate rows are interchangeable, so any materialised unique id works as a tie-breaker.
    numbered = leaves.withColumn("copy", monotonically_increasing_id())
    return _with_positions(numbered, ["doc_id", "digest", "copy"]).drop("copy")


def _build_top_tree(language_trees: Trees) -> DataFrame:
    """Return each language's `tree` and `subroot`, the overall `root`, and the `witness` from subroot to root."""
    subroots = _with_positions(
        language_trees.roots.selectExpr("tree AS language", "'' AS tree", "digest"),
        ["language"],
    )
    top_tree = Trees.grow(subroots, language_trees.shape)
    top_root = top_tree.roots.selectExpr(
        "tree", "digest AS root", f"CAST(array() AS {WITNESS_TYPE}) AS witness"
    )
    return top_tree.witnessed(subroots, top_root).selectExpr(
        "language AS tree", "digest AS subroot", "root", "witness"
    )


def _with_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's `position` in its tree and the tree's `size`. Trees are numbered in slices, never by one task."""
    with_totals = with_running_totals(
        materialise(nodes).withColumn("one", lit(1)),
        order_by,
        ["one"],
        ["tree"],
        sliced=True,
    )
    return materialise(
        with_totals.selectExpr(
            *nodes.columns, "one_before AS position", "one_total AS size"
        )
    )
