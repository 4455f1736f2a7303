"""Rating sums shared by many users, and how they are merged with each user's partial sums.

The sums of an equivalence class of users, or a heavy user's contribution to all similar users, can cover the whole
catalogue. They are stored once and never expanded per user. A mean can reach a threshold only if one of its partial
means does, so scores are computed only for movies in a user's partial sums or that qualify on a shared sum alone.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallywise.functions.arrays import (
    ascending,
    lengths_to_offsets,
    distinct,
    batch_slices,
    concat_ranges,
)
from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import compute_partition_count

# Target number of users and shared cells per merge group. Movies are sharded to keep groups near the cell limit.
GROUP_USERS = 4096
GROUP_LENT_CELLS = 1 << 19
CELLS_AT_ONCE = 1 << 18
UNSUMMED_BYTES = 64 << 20
_LISTS = ("movies", "counts", "weighted")


@dataclass(frozen=True)
class SharedRatingSums:
    """Materialised shared sums and the users they apply to, linked by the join key `lender`.

    `lent` has `lender`, `movie_id`, `count` and `total`. `borrowers` has `user_id`, `lender` and the weight `r`.
    """

    lent: DataFrame
    borrowers: DataFrame

    def toward(self, requested: DataFrame) -> DataFrame:
        """Return the `count` and `weighted` sum that each shared sum adds to a requested `user_id` and `movie_id`."""
        contributions = lookup_join(
            requested.join(self.borrowers, "user_id"), self.lent, ["lender", "movie_id"]
        )
        return contributions.selectExpr("user_id", "count", "r * total AS weighted")

    def passing_scores(
        self, build_partials: Callable[[int], DataFrame], users: int, least_score: float
    ) -> DataFrame:
        """Return `user_id`, `movie_id`, `ratings` and `score` where the merged sums score at least `least_score`.

        `build_partials(num_shards)` returns `user_id`, the shard number `piece` (movie id modulo `num_shards`), and
        arrays of the `movies` in that shard with their `counts` and `weighted` sums.
        """
        num_tasks = compute_partition_count(self.lent.sparkSession)
        num_buckets = max(num_tasks, math.ceil(users / GROUP_USERS))
        bucket = expr(f"pmod(xxhash64(user_id), {num_buckets})").alias("bucket")
        bucket_keys = self.borrowers.select(bucket, "lender").distinct()
        bucket_sizes = (
            bucket_keys.join(self.lent.groupBy("lender").count(), "lender")
            .groupBy("bucket")
            .sum("count")
        )
        num_shards = math.ceil(
            (bucket_sizes.agg(F.max("sum(count)")).first()[0] or 1) / GROUP_LENT_CELLS
        )

        by_shard = self.lent.groupBy(
            "lender", expr(f"pmod(movie_id, {num_shards}) AS piece")
        )
        shared = by_shard.agg(
            expr(
                "collect_list(struct(movie_id AS movies, count AS counts, total AS weighted)) AS l"
            )
        )
        merge_inputs = (
            build_partials(num_shards)
            .unionByName(
                self.borrowers.selectExpr(
                    "*", f"explode(sequence(0L, {num_shards - 1})) AS piece"
                ),
                True,
            )
            .select("*", bucket)
            .unionByName(
                bucket_keys.join(
                    shared.select("lender", "piece", *(f"l.{n}" for n in _LISTS)),
                    "lender",
                ),
                True,
            )
            .withColumn("group", expr(f"int(bucket * {num_shards} + piece)"))
        )

        def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _merge_shared_sums(*_collect_group_inputs(batches), least_score)

        groups = merge_inputs.repartitionById(
            max(num_tasks, num_buckets * num_shards // 4), "group"
        ).groupBy("group")
        return groups.applyInArrow(
            merge_group, "user_id long, movie_id long, ratings long, score double"
        )


class _Sums(NamedTuple):
    """A count and a weighted sum per matrix cell, where a cell is `row_index * num_movies + movie_index`."""

    cell: np.ndarray
    counts: np.ndarray
    weighted: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, row_idx: np.ndarray, movies: pa.Array) -> "_Sums":
        ids, counts, weighted = (pc.list_flatten(table[name]) for name in _LISTS)
        cell = (row_idx.astype(np.int64) * len(movies)).repeat(
            _movie_counts(table)
        ) + pc.index_in(ids, movies).to_numpy()
        return cls(cell, counts.to_numpy(), weighted.to_numpy())

    def added_up(self, extra_cells: Sequence[int] = ()) -> "_Sums":
        """Aggregate by cell in ascending order, including any missing `extra_cells` with zero sums."""
        cell, _, inverse = distinct(
            np.concatenate((self.cell, np.asarray(extra_cells, np.int64)))
        )
        return _Sums(
            cell,
            *(
                np.bincount(inverse[: len(self.cell)], sums, len(cell))
                for sums in self[1:]
            ),
        )


def _collect_group_inputs(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, pa.Table, pa.Table]:
    """Split a group into partial sums, links from users to shared sums, and the shared sums themselves.

    Partial sums are aggregated whenever the unmerged ones exceed `UNSUMMED_BYTES`.
    """
    partials = []
    shared_batches = []
    pending_bytes = 0
    for batch in map(pa.table, batches):
        shared_batches.append(batch.filter(batch["lender"].is_valid()))
        partials.append(
            batch.select(["user_id", *_LISTS]).filter(batch["lender"].is_null())
        )
        if (pending_bytes := pending_bytes + partials[-1].nbytes) > UNSUMMED_BYTES:
            partials = [_merge_parts_per_user(pa.concat_tables(partials))]
            pending_bytes = 0
    shared = pa.concat_tables(shared_batches).sort_by("user_id")
    is_link = shared["user_id"].is_valid()
    return (
        pa.concat_tables(partials).sort_by("user_id"),
        shared.filter(is_link),
        shared.filter(pc.invert(is_link)),
    )


def _merge_parts_per_user(partials: pa.Table) -> pa.Table:
    (users, user_idx), movies = np.unique(
        partials["user_id"], return_inverse=True
    ), _distinct_movies(partials)
    cell, *sums = _Sums.of(partials, user_idx, movies).added_up()
    offsets = cell.searchsorted(np.arange(len(users) + 1) * len(movies))
    lists = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (movies.take(cell % max(len(movies), 1)), *sums)
    )
    return pa.table([users, *lists], partials.column_names).cast(partials.schema)


def _merge_shared_sums(
    partials: pa.Table, links: pa.Table, shared: pa.Table, least_score: float
) -> Iterator[pa.RecordBatch]:
    users = np.union1d(partials["user_id"], links["user_id"])
    movies = _distinct_movies(partials, shared)
    if not (num_movies := len(movies)):
        return
    partial_user, link_user = (
        users.searchsorted(table["user_id"]) for table in (partials, links)
    )
    # A shared sum with no movies in this shard gets a sentinel index past the last row.
    shared_row = (
        pc.index_in(links["lender"], shared["lender"].combine_chunks())
        .fill_null(len(shared))
        .to_numpy()
    )
    shared_row = shared_row.astype(np.int64)
    r = links["r"].to_numpy()
    shared_sums = _Sums.of(shared, np.arange(len(shared)), movies)
    shared_cells, shared_order = ascending(shared_sums.cell)
    means = shared_sums.weighted / shared_sums.counts
    eligible = np.flatnonzero(np.abs(means) >= least_score)
    eligible_counts = np.bincount(
        shared_sums.cell[eligible] // num_movies, minlength=len(shared) + 1
    )

    link_counts = np.bincount(link_user, minlength=len(users))
    link_offsets = lengths_to_offsets(link_counts)
    eligible_offsets = lengths_to_offsets(eligible_counts)
    cell_counts = np.bincount(
        partial_user, _movie_counts(partials), len(users)
    ) + np.bincount(link_user, eligible_counts[shared_row], len(users))
    for batch in batch_slices(
        cell_counts.astype(np.int64) * np.maximum(link_counts, 1), CELLS_AT_ONCE
    ):
        link = np.arange(link_offsets[batch.start], link_offsets[batch.stop])
        entry = eligible[
            concat_ranges(
                eligible_offsets[shared_row[link]], eligible_counts[shared_row[link]]
            )
        ]
        link = link.repeat(eligible_counts[shared_row[link]])
        extra_cells = (
            shared_sums.cell[entry] + (link_user - shared_row)[link] * num_movies
        )[r[link] * means[entry] >= least_score]
        batch_rows = slice(*partial_user.searchsorted([batch.start, batch.stop]))
        cell, counts, weighted = _Sums.of(
            partials[batch_rows], partial_user[batch_rows], movies
        ).added_up(extra_cells)

        user, movie = np.divmod(cell, num_movies)
        if len(shared_cells):
            cell_idx = np.arange(len(cell)).repeat(link_counts[user])
            link = concat_ranges(link_offsets[user], link_counts[user])
            lookup_keys = shared_row[link] * num_movies + movie[cell_idx]
            match_idx = shared_cells[:-1].searchsorted(lookup_keys)
            is_match = shared_cells[match_idx] == lookup_keys
            match_idx = shared_order[match_idx]
            counts = counts + np.bincount(
                cell_idx, shared_sums.counts[match_idx] * is_match, len(cell)
            )
            weighted = weighted + np.bincount(
                cell_idx,
                r[link] * shared_sums.weighted[match_idx] * is_match,
                len(cell),
            )
        scores = weighted / np.maximum(counts, 1)
        passing = np.flatnonzero((counts > 0) & (scores >= least_score))
        columns = (
            users[user[passing]],
            movies.take(movie[passing]),
            counts[passing].astype(np.int64),
            scores[passing],
        )
        yield pa.record_batch(
            list(columns), ["user_id", "movie_id", "ratings", "score"]
        )


def _distinct_movies(*tables: pa.Table) -> pa.Array:
    return pa.concat_arrays(
        [pc.list_flatten(table["movies"]).unique() for table in tables]
    ).unique()


def _movie_counts(table: pa.Table) -> np.ndarray:
    return pc.list_value_length(table["movies"]).to_numpy()
