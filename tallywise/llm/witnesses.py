"""Distributed Merkle trees with an inclusion proof (witness) for every leaf.

Leaves are appended in order. A subtree stays open until its sibling group is full, and holds the partial witnesses of
its leaves, all of which are extended when a later sibling completes. Each tree is partitioned into aligned blocks.
Blocks are whole subtrees, so tasks can build them independently. The block roots are then appended in the same way,
tier by tier, and the witness of a block's root is appended to the witnesses of all its leaves.
"""

import hashlib
import itertools
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import aggregate, col, concat, count, expr, lit, sha2
from pyspark.sql.types import StructType

from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import materialise, compute_partition_count

# A witness has one step per level, from leaf to root: the concatenated hex digests of the left and right siblings.
WITNESS_TYPE = "array<struct<left: string, right: string>>"
_ARROW_WITNESS_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
NODES_PER_TASK = 1 << 18
_NODE_COLUMNS = ["tree", "size", "position", "digest"]

Witness = list[dict[str, str]]


@dataclass
class _SiblingGroup:
    """Completed subtrees under one open parent: their digests, latest witness steps and all their leaf witnesses."""

    digests: str = ""
    steps: Witness = field(default_factory=list)
    witnesses: list[Witness] = field(default_factory=list)


class Frontier:
    """The right edge of an append-only Merkle tree of a given height, with one open sibling group per level."""

    def __init__(self, arity: int, height: int):
        self._arity = arity
        self._runs = [_SiblingGroup() for _ in range(height)]
        self._root = ""

    def append(self, digest: str) -> Witness:
        """Append a leaf and return its partial witness, which is updated in place until the tree is sealed."""
        witness: Witness = []
        self._complete(0, digest, [witness])
        return witness

    def seal(self) -> str:
        """Close the remaining sibling groups, even if they are not full, and return the root digest."""
        for level in range(len(self._runs)):
            if self._runs[level].steps:
                self._close(level)
        return self._root

    def _complete(self, level: int, digest: str, witnesses: list[Witness]) -> None:
        if level == len(self._runs):
            self._root = digest
            return
        group = self._runs[level]
        for step in group.steps:
            step["right"] += digest
        group.steps.append({"left": group.digests, "right": ""})
        for witness in witnesses:
            witness.append(group.steps[-1])
        group.digests += digest
        group.witnesses += witnesses
        if len(group.steps) == self._arity:
            self._close(level)

    def _close(self, level: int) -> None:
        group, self._runs[level] = self._runs[level], _SiblingGroup()
        self._complete(
            level + 1,
            hashlib.sha256(group.digests.encode()).hexdigest(),
            group.witnesses,
        )


@dataclass(frozen=True)
class Shape:
    """Tree layout: `arity` children per parent, processed in blocks of `block_height` levels."""

    arity: int = 8
    block_height: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError("A parent needs two children, and a block one level.")

    @property
    def block_nodes(self) -> int:
        return self.arity**self.block_height

    def append_block(self, nodes: pa.Table) -> tuple[str, list[Witness]]:
        """Return a block's root and the witnesses up to it. A partial last block is as tall as its tree's other blocks."""
        span = min(nodes["size"][0].as_py(), self.block_nodes)
        frontier = Frontier(
            self.arity,
            next(height for height in itertools.count() if self.arity**height >= span),
        )
        witnesses = [frontier.append(digest) for digest in nodes["digest"].to_pylist()]
        return frontier.seal(), witnesses


@dataclass(frozen=True)
class Trees:
    """Materialised tiers of block roots above a set of leaves. The last tier holds the root of each tree."""

    shape: Shape
    tiers: list[DataFrame]
    leaf_count: int

    @classmethod
    def grow(cls, leaves: DataFrame, shape: Shape) -> "Trees":
        """Build trees from materialised leaves with a non-null `tree`, its `size`, a 0-based `position` and a `digest`."""
        leaf_count, tier_count = _count_leaves_and_tiers(leaves, shape)
        trees, nodes = cls(shape, [], leaf_count), leaves
        for tier in range(tier_count):
            trees.tiers.append(nodes := materialise(trees._block_roots(nodes, tier)))
        return trees

    def regrown(self, leaves: DataFrame, counts: DataFrame) -> "Trees":
        """Rebuild the trees incrementally for new leaves, with the same result as `grow`.

        `counts` gives each `tree`, its number of `leaves`, and the number of leading leaves that are unchanged (`kept`).
        A block full of unchanged leaves reuses its root, so only blocks from the first change onwards are recomputed.
        """
        leaf_count, tier_count = _count_leaves_and_tiers(leaves, self.shape)
        trees = Trees(self.shape, [], leaf_count)
        nodes = leaves
        block_size = self.shape.block_nodes
        for tier in range(tier_count):
            leaves_per_block = block_size ** (tier + 1)
            dirty_nodes = lookup_join(nodes, counts, ["tree"]).filter(
                f"position DIV {block_size} >= kept DIV {leaves_per_block}"
            )
            roots = trees._block_roots(dirty_nodes, tier)
            if tier < len(self.tiers):
                reused_roots = lookup_join(self.tiers[tier], counts, ["tree"]).filter(
                    f"position < kept DIV {leaves_per_block}"
                )
                roots = roots.union(
                    reused_roots.withColumn(
                        "size", expr(f"(leaves - 1) DIV {leaves_per_block} + 1")
                    ).select(*_NODE_COLUMNS)
                )
            trees.tiers.append(nodes := materialise(roots))
        return trees

    @property
    def roots(self) -> DataFrame:
        """The root `digest` of each `tree`."""
        return self.tiers[-1].select("tree", "digest")

    def witnessed(self, leaves: DataFrame, root_witnesses: DataFrame) -> DataFrame:
        """Add a `witness` column to the leaves, which may have extra columns.

        `root_witnesses` has one row per `tree` with the `witness` that continues upwards from its root. Its other
        columns are copied to the tree's leaves. Tiers are processed top-down so that leaf witnesses are never shuffled.
        """
        shape = self.shape
        inherited_columns = [
            name for name in root_witnesses.columns if name not in ("tree", "witness")
        ]

        def add_block_witnesses(nodes: pa.Table, root: pa.Table) -> pa.Table:
            nodes, root_witness = (
                nodes.sort_by("position").drop_columns("block"),
                root["witness"][0].as_py(),
            )
            witnesses = pa.array(
                [witness + root_witness for witness in shape.append_block(nodes)[1]],
                _ARROW_WITNESS_TYPE,
            )
            for name in inherited_columns:
                nodes = nodes.append_column(name, pa.repeat(root[name][0], len(nodes)))
            return nodes.append_column("witness", witnesses)

        witnessed_nodes = root_witnesses.withColumn("position", lit(0).cast("long"))
        for tier, nodes in reversed(list(enumerate([leaves, *self.tiers[:-1]]))):
            roots = witnessed_nodes.select(
                "tree", col("position").alias("block"), *inherited_columns, "witness"
            )
            schema = StructType([*nodes.schema, *roots.schema[2:]]).toNullable()
            blocks = self._grouped(self._with_block(nodes), tier).cogroup(
                self._grouped(materialise(roots), tier)
            )
            witnessed_nodes = blocks.applyInArrow(add_block_witnesses, schema)
        return witnessed_nodes

    def _block_roots(self, nodes: DataFrame, tier: int) -> DataFrame:
        shape = self.shape

        def compute_block_root(block: pa.Table) -> pa.Table:
            block_count = -(-block["size"][0].as_py() // shape.block_nodes)
            root, _ = shape.append_block(block.sort_by("position"))
            return pa.table(
                [block["tree"][:1], [block_count], block["block"][:1], [root]],
                _NODE_COLUMNS,
            )

        blocks = self._grouped(self._with_block(nodes.select(*_NODE_COLUMNS)), tier)
        return blocks.applyInArrow(
            compute_block_root, "tree string, size long, position long, digest string"
        )

    def _with_block(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", expr(f"position DIV {self.shape.block_nodes}"))

    def _grouped(self, df: DataFrame, tier: int) -> GroupedData:
        partition_count = max(
            compute_partition_count(df.sparkSession),
            self.leaf_count // self.shape.block_nodes**tier // NODES_PER_TASK,
        )
        return (
            df.toDF(*df.columns)
            .repartition(partition_count, "tree", "block")
            .groupBy("tree", "block")
        )


def fold(leaf: Column, witness: Column) -> Column:
    """Compute the Merkle root from a leaf and its witness. Comparing it with a trusted root is enough to verify a row."""
    return aggregate(
        witness,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def _count_leaves_and_tiers(leaves: DataFrame, shape: Shape) -> tuple[int, int]:
    """Return the total leaf count and the number of tiers needed by the largest tree."""
    leaf_count, max_size = leaves.agg(
        count("*"), expr("coalesce(max(size), 0)")
    ).first()
    return leaf_count, next(
        tier_count
        for tier_count in itertools.count(1)
        if shape.block_nodes**tier_count >= max_size
    )
