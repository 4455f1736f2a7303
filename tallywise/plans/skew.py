"""Skew-resistant joins and grouped operations that spread hot keys across tasks.

Rows are counted per key first. A key with too many rows on either side is salted into a grid of
tiles: each left row is replicated across one grid row and each right row across one grid column, so every
left-right pair occurs in exactly one tile. Other keys are not salted. Identical rows go to the same tiles,
so pre-aggregate duplicates.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from tallywise.functions.arrays import changes
from tallywise.plans.bounded import byte_size
from tallywise.plans.staging import materialise, compute_partition_count

BROADCAST_BYTES = 32 << 20
LOOKUP_TILE_ROWS = 1_000_000
TASK_BYTES = 64 << 20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to `lookup_df`, which has one row per key. Broadcast it if small, otherwise salt hot keys."""
    lookup_df = materialise(lookup_df)
    if byte_size(lookup_df) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(on), how)
    rows, lookup_df, join_keys = _assign_tiles(
        rows, lookup_df, on, LOOKUP_TILE_ROWS, LOOKUP_TILE_ROWS
    )
    return rows.join(lookup_df, join_keys, how).drop("_tile")


def lookup_join_single_pass(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner `lookup_join` for rows too expensive to count first. Adaptive query execution handles skew."""
    lookup = materialise(lookup)
    return rows.join(
        lookup.hint(
            "broadcast" if byte_size(lookup) <= BROADCAST_BYTES else "shuffle_hash"
        ),
        list(on),
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 1024
) -> DataFrame:
    """Run a many-to-many inner join that produces at most about `tile_rows` squared pairs per tile."""
    left, right, keys = _assign_tiles(left, right, on, tile_rows, tile_rows)
    n_tasks = compute_partition_count(left.sparkSession)
    return (
        left.repartition(n_tasks, *keys)
        .join(right.repartition(n_tasks, *keys).hint("merge"), keys)
        .drop("_tile")
    )


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
    left_tile_rows: int,
    right_tile_rows: int,
    size: int = 0,
) -> DataFrame:
    """Apply `func(left tile, right tile)` to every tile that has rows on both sides.

    A task sorts all its tiles at once. If `size`, the combined size of both sides in bytes, is given,
    each task receives about `TASK_BYTES` of input.
    """
    left_columns = left.columns
    right_columns = right.columns
    left, right, keys = _assign_tiles(left, right, on, left_tile_rows, right_tile_rows)

    def process_tile(tile: pa.Table) -> pa.Table:
        left_tile = tile.select(left_columns).filter(tile["_left"])
        right_tile = tile.select(right_columns).filter(pc.invert(tile["_left"]))
        return (
            func(left_tile, right_tile)
            if left_tile.num_rows and right_tile.num_rows
            else pa.table({})
        )

    union_df = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False)), allowMissingColumns=True
    )
    n_tasks = max(
        compute_partition_count(union_df.sparkSession), math.ceil(size / TASK_BYTES)
    )
    return (
        union_df.repartition(n_tasks, *keys)
        .groupBy(*keys)
        .applyInArrow(process_tile, schema)
    )


def stream_through_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    num_keys: int,
    order: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
    left_tile_rows: int,
    right_tile_rows: int,
) -> DataFrame:
    """Apply `func(left batch, right tile)`. Only the right side is buffered, so `left_tile_rows` may be large.

    Values of `key` must be in `range(num_keys)`. Both sides of a tile arrive sorted by the `order` column.
    """
    left_columns = left.columns
    right_columns = right.columns
    n_tasks = num_keys
    left_df, right_df, keys = _assign_tiles(
        left, right, [key], left_tile_rows, right_tile_rows
    )
    tile_id = col(key).cast("long")
    if "_tile" in keys:
        tile_id += col("_tile") * num_keys
        n_tasks += num_keys * math.ceil(left.count() / left_tile_rows / num_keys) + 1

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_tile_id, right_buffer = None, []
        for batch in batches:
            tile_ids = np.asarray(batch["_number"])
            is_left = np.asarray(batch["_left"])
            starts = np.flatnonzero(changes(tile_ids) | changes(is_left))
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                if tile_ids[start] != current_tile_id:
                    current_tile_id = tile_ids[start]
                    right_buffer = []
                chunk = pa.Table.from_batches([batch[start:stop]])
                if not is_left[start]:
                    right_buffer.append(chunk.select(right_columns))
                elif right_buffer:
                    yield from func(
                        chunk.select(left_columns), pa.concat_tables(right_buffer)
                    ).to_batches()

    union_df = left_df.withColumn("_left", lit(True)).unionByName(
        right_df.withColumn("_left", lit(False)), True
    )
    shuffled_df = union_df.withColumn("_number", tile_id).repartitionById(
        n_tasks, expr(f"int(_number % {n_tasks})")
    )
    return shuffled_df.sortWithinPartitions("_number", "_left", order).mapInArrow(
        process_partition, schema
    )


def _assign_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_tile_rows: int,
    right_tile_rows: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides with their hot keys salted into tiles, and the key columns that identify a tile."""
    on = list(on)
    hot_keys_df = materialise(
        left.select(*on, lit(True).alias("_left"))
        .union(right.select(*on, lit(False)))
        .groupBy(*on)
        .agg(
            expr(f"ceil(count_if(_left) / {left_tile_rows}) AS _down"),
            expr(f"ceil(count_if(NOT _left) / {right_tile_rows}) AS _across"),
        )
        .filter("_down > 1 OR _across > 1")
    )
    hot_keys_bytes = byte_size(hot_keys_df)
    if not hot_keys_bytes:
        return left, right, on
    if hot_keys_bytes <= BROADCAST_BYTES:
        hot_keys_df = broadcast(hot_keys_df)

    def explode_tiles(df: DataFrame, tiles_sql: str) -> DataFrame:
        # Hash the whole row so that tile assignment is deterministic across task retries.
        return (
            df.withColumn("_hash", expr("xxhash64(*)"))
            .join(hot_keys_df, on, "left")
            .withColumns(
                {
                    "_down": expr("greatest(_down, 1)"),
                    "_across": expr("greatest(_across, 1)"),
                }
            )
            .withColumn("_tile", expr(f"explode({tiles_sql})"))
            .drop("_hash", "_down", "_across")
        )

    grid_row_sql = (
        "sequence(pmod(_hash, _down) * _across, (pmod(_hash, _down) + 1) * _across - 1)"
    )
    grid_column_sql = "sequence(pmod(_hash, _across), _down * _across - 1, _across)"
    return (
        explode_tiles(left, grid_row_sql),
        explode_tiles(right, grid_column_sql),
        [*on, "_tile"],
    )
