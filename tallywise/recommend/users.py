"""User-based collaborative filtering: find similar users and score the movies they rated.

A self-join on every shared title would pair up all raters of a popular title. However, a neighbour
must share most of the target's titles, and therefore at least one of its few rarest (prefix
filtering; Chaudhuri, Ganti and Kaushik 2006). So a target is compared only with the raters of those
titles, in tiles of bounded size, and each pair is emitted under its rarest shared title.

Some targets can reach the required overlap on popular titles alone. Pearson's r is invariant to shift
and scale, so targets whose normalised ratings of the same popular titles are equal form an
*equivalence class*, and only the class is compared with the raters of those titles. Each member reuses
the sums of its class, minus its own ratings. A candidate who also shares a rarer title with the member
is compared under that title, where its class-level contribution is replaced by one using the true r.

Scoring needs the candidates' full rating histories, so it groups the less popular titles into `bundles`.

Tiles store each user's ratings as one array. The few heavy users whose arrays would be too long are
compared through row-level joins instead, so no neighbours are missed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from tallywise.functions.sqltext import literal
from tallywise.operators.correlation import DECIMALS, pearson
from tallywise.operators.ranking import with_running_totals
from tallywise.plans.bounded import byte_size
from tallywise.plans.skew import apply_to_tiles, lookup_join, tiled_join
from tallywise.plans.staging import run_concurrently, materialise
from tallywise.recommend.bundles import (
    apply_to_bundles,
    explode_by_bundle,
    assign_title_bundles,
)
from tallywise.recommend.loans import SharedRatingSums
from tallywise.recommend.matrix import aggregate_ratings
from tallywise.recommend.tiles import (
    neighbour_rows,
    score_parts,
    summed_parts,
    wanted_sums,
)

_PARTIAL_SCORES_SCHEMA = "user_id long, piece long, movies array<long>, counts array<long>, weighted array<double>"
# Number of leading titles used as join keys on each side. The rarer of two shared titles is never a user's last.
_TARGET_PREFIX_LENGTH_SQL = "greatest(least(size(titles) - needed + 1, listed), 0)"
_CANDIDATE_PREFIX_LENGTH_SQL = "least(size(titles) - 1, listed)"


class _ScoreInputs(NamedTuple):
    """Scoring inputs: target and candidate profiles, shared sums, and the class members' own ratings, negated."""

    asking: DataFrame
    candidates: DataFrame
    loans: SharedRatingSums
    taken_back: DataFrame


@dataclass(frozen=True)
class NeighbourhoodConfig:
    """Criteria for selecting a user's neighbours.

    A neighbour has rated more than the fraction `overlap` of a user's titles and at least `min_shared`
    of them, with an r of at least `min_correlation`. The other settings only affect task sizes.
    """

    overlap: float = 0.6
    min_correlation: float = 0.65
    min_shared: int = 2
    tile_users: int = 2048
    longest_array: int = 2048
    hit_rows: int = 4096

    def neighbours(
        self, matrix: DataFrame, targets: DataFrame | None = None
    ) -> DataFrame:
        """Return the neighbours of every user, or of each `user_id` in `targets`. The relation may be asymmetric."""
        cells = _materialise_ratings(matrix)
        heavy_users = self._heavy_users(cells)
        schema = (
            "user_id long, neighbour_id long, shared_titles int, correlation double"
        )
        users = materialise(
            self._profiles(_exclude_users(cells, heavy_users))
        ).withColumn("listed", size("titles"))
        pairs = self._in_tiles(
            _filter_to_users(users, targets),
            users,
            neighbour_rows,
            schema,
            few_ask=targets is not None,
        )
        if heavy_users is None:
            return pairs
        return pairs.union(
            self._by_rows(cells, heavy_users, targets).withColumn(
                "r", F.round("r", DECIMALS)
            )
        )

    def scores(
        self,
        matrix: DataFrame,
        ratings: DataFrame,
        threshold: float,
        targets: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's movies with a `score` above `threshold`.

        The score is the mean of r times rating over the neighbours' `ratings`. Each bundle pre-aggregates its pairs, so
        the pairs themselves are never shuffled. If one bundle holds all of a user's contributions, scores that miss the
        threshold are also dropped before the shuffle.
        """
        inputs = self._sources(matrix, ratings, targets)
        # A score rounds to a value above the threshold only if it exceeds it by half a unit in the last decimal place.
        min_score = threshold + 0.5 * 10.0**-DECIMALS
        shared_sum_users = inputs.loans.borrowers.selectExpr(
            "user_id", "true AS borrows"
        ).distinct()
        target_rows = explode_by_bundle(
            lookup_join(inputs.asking, shared_sum_users, ["user_id"], "left"),
            _TARGET_PREFIX_LENGTH_SQL,
        )
        target_rows = target_rows.withColumn(
            "is_complete",
            expr("borrows IS NULL AND array_min(bundles) = array_max(bundles)"),
        )

        def build_partials(num_shards: int) -> DataFrame:
            kernel = partial(summed_parts, pieces=num_shards, least_score=min_score)
            partials = self._in_bundles(
                target_rows,
                inputs.candidates,
                kernel,
                _PARTIAL_SCORES_SCHEMA,
                few_ask=targets is not None,
            )
            correction_exprs = (
                f"pmod(movie_id, {num_shards})",
                "array(movie_id)",
                "array(count)",
                "array(weighted)",
            )
            return partials.union(
                inputs.taken_back.selectExpr("user_id", *correction_exprs)
            )

        return inputs.loans.passing_scores(
            build_partials, inputs.asking.count(), min_score
        )

    def scores_of(
        self, matrix: DataFrame, ratings: DataFrame, requested: DataFrame
    ) -> DataFrame:
        """Add `ratings` and `score`, with no threshold, to a materialised table with one `movie_id` per `user_id`.

        If no neighbour has rated the movie, `ratings` is 0 and `score` is null.
        """
        keys = requested.select("user_id", "movie_id")
        inputs = self._sources(matrix, ratings, keys)
        target_rows = explode_by_bundle(
            inputs.asking.join(keys.withColumnRenamed("movie_id", "wanted"), "user_id"),
            _TARGET_PREFIX_LENGTH_SQL,
        )
        sums = (
            self._in_bundles(
                target_rows,
                inputs.candidates,
                wanted_sums,
                "user_id long, count long, weighted double",
            )
            .union(inputs.loans.toward(keys))
            .union(
                inputs.taken_back.join(keys, ["user_id", "movie_id"]).drop("movie_id")
            )
            .groupBy("user_id")
            .agg(
                expr("sum(count) AS ratings"),
                expr("try_divide(sum(weighted), sum(count)) AS score"),
            )
        )
        return requested.join(sums, "user_id", "left").fillna(0, ["ratings"])

    def _needed(self, size_expr: str) -> str:
        """Return SQL for the minimum number of titles a neighbour must share; r always requires at least two."""
        return f"greatest(int(floor({size_expr} * {self.overlap:.12f})) + 1, {self.min_shared}, 2)"

    def _heavy_users(self, df: DataFrame) -> DataFrame | None:
        heavy_users = (
            df.groupBy("user_id")
            .agg(count("*").alias("n"))
            .filter(f"n > {self.longest_array}")
            .drop("n")
        )
        return None if heavy_users.isEmpty() else materialise(heavy_users)

    def _profiles(self, cells: DataFrame, **extra_arrays: str) -> DataFrame:
        """Collect each user's `titles` and `ratings`, rarest first. Popular titles follow the first `listed` entries.

        `extra_arrays` maps the names of additional arrays, sorted the same way, to their source columns in `cells`.
        """
        cell = struct("rating_rows", "title_id", "rating", *extra_arrays.values())
        profile = sort_array(collect_list(cell)).alias("profile")
        return (
            cells.groupBy("user_id")
            .agg(profile)
            .selectExpr(
                "user_id",
                "profile.title_id AS titles",
                "profile.rating AS ratings",
                *(
                    f"profile.{column} AS {name}"
                    for name, column in extra_arrays.items()
                ),
                f"{self._needed('size(profile)')} AS needed",
                f"size(filter(profile.rating_rows, n -> n <= {self.hit_rows})) AS listed",
                "0 AS skipped",
                "false AS is_class",
            )
        )

    def _sources(
        self, matrix: DataFrame, ratings: DataFrame, targets: DataFrame | None
    ) -> _ScoreInputs:
        cells, history = run_concurrently(
            matrix.sparkSession,
            lambda: _materialise_ratings(matrix),
            lambda: materialise(aggregate_ratings(ratings)),
        )
        heavy_users = self._heavy_users(history)
        history_arrays = (
            _exclude_users(history, heavy_users)
            .groupBy("user_id")
            .agg(expr("collect_list(struct(movie_id, total, count)) AS seen"))
            .selectExpr(
                "user_id",
                "seen.movie_id AS movies",
                "seen.total AS totals",
                "seen.count AS counts",
            )
        )
        light_cells = _exclude_users(cells, heavy_users)
        bundles = assign_title_bundles(
            light_cells.filter(f"rating_rows <= {self.hit_rows}"), history
        )
        profiles = self._profiles(
            lookup_join(light_cells, bundles, ["title_id"], "left"), bundles="bundle"
        )
        users = materialise(profiles.join(history_arrays.hint("merge"), "user_id"))
        target_profiles = _filter_to_users(users, targets)
        popular_sql = "slice(ratings, listed + 1, size(ratings))"
        # A member is a neighbour of its own equivalence class, with r = 1.
        members = target_profiles.filter(
            f"size({popular_sql}) >= needed AND array_min({popular_sql}) < array_max({popular_sql})"
        )
        members = members.filter(lit(self.min_correlation <= 1))
        shared_sums, links = self._class_loans(members, users.drop("bundles"))
        if heavy_users is not None:
            heavy_contributions = _build_heavy_user_contributions(
                materialise(self._by_rows(cells, heavy_users, targets)),
                history,
                heavy_users,
            )
            shared_sums = shared_sums.union(heavy_contributions[0])
            links = links.union(heavy_contributions[1])
        member_ratings = members.selectExpr(
            "user_id",
            "inline(arrays_zip(movies, counts, totals)) AS (movie_id, count, total)",
        )
        return _ScoreInputs(
            target_profiles.union(members.withColumn("skipped", col("listed"))).drop(
                "movies", "totals", "counts"
            ),
            users,
            SharedRatingSums(
                *run_concurrently(
                    users.sparkSession,
                    partial(materialise, shared_sums),
                    partial(materialise, links),
                )
            ),
            member_ratings.selectExpr(
                "user_id", "movie_id", "-count AS count", "-total AS weighted"
            ),
        )

    def _class_loans(
        self, members: DataFrame, users: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the shared sums of each equivalence class and the links from its members to those sums.

        A class is identified by its lowest `user_id`, and its neighbours are matched on popular titles only.
        """
        normalise_sql = "transform(ratings, x -> (x - array_min(ratings)) / (array_max(ratings) - array_min(ratings)))"
        class_keys = ["titles", "ratings", "needed"]
        members = (
            _truncate_to_popular_titles(members)
            .withColumn("ratings", expr(normalise_sql))
            .select("user_id", *class_keys)
        )
        classes = materialise(
            members.groupBy(*class_keys).agg(F.min("user_id").alias("user_id"))
        )
        class_profiles = classes.selectExpr(
            "*", "size(titles) AS listed", "0 AS skipped", "true AS is_class"
        )
        class_id_sql = "concat('class of ', user_id) AS lender"
        shared_sums = (
            self._in_tiles(
                class_profiles,
                _truncate_to_popular_titles(users),
                score_parts,
                _PARTIAL_SCORES_SCHEMA,
            )
            .selectExpr(
                class_id_sql,
                "inline(arrays_zip(movies, counts, weighted)) AS (movie_id, count, total)",
            )
            .groupBy("lender", "movie_id")
            .agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
        )
        links = lookup_join(
            members, classes.selectExpr(*class_keys, class_id_sql), class_keys
        )
        return shared_sums, links.selectExpr("user_id", "lender", "1D AS r")

    def _in_tiles(
        self,
        targets: DataFrame,
        users: DataFrame,
        kernel: Callable[..., pa.Table],
        schema: str,
        few_ask: bool = False,
    ) -> DataFrame:
        """Apply `kernel` to tiles of targets and candidates, using each title in their prefixes as the `block` key."""
        targets = targets.selectExpr(
            "*",
            f"posexplode(slice(titles, 1, {_TARGET_PREFIX_LENGTH_SQL})) AS (position, block)",
        )
        candidates = users.selectExpr(
            "*", f"explode(slice(titles, 1, {_CANDIDATE_PREFIX_LENGTH_SQL})) AS block"
        )
        if few_ask:
            candidates = lookup_join(
                candidates, targets.select("block").distinct(), ["block"]
            )
        process_tile = partial(kernel, min_correlation=self.min_correlation)
        size_bytes = byte_size(
            targets.unionByName(candidates, allowMissingColumns=True)
        )
        return apply_to_tiles(
            targets,
            candidates,
            ["block"],
            process_tile,
            schema,
            self.tile_users,
            self.tile_users,
            size_bytes,
        )

    def _in_bundles(
        self,
        targets: DataFrame,
        users: DataFrame,
        kernel: Callable[..., pa.Table],
        schema: str,
        few_ask: bool = False,
    ) -> DataFrame:
        """Apply `kernel` to the neighbours in each bundle. `targets` must come from `explode_by_bundle`."""
        candidates = explode_by_bundle(users, _CANDIDATE_PREFIX_LENGTH_SQL)
        if few_ask:
            candidates = lookup_join(
                candidates, targets.select("bundle").distinct(), ["bundle"]
            )
        return apply_to_bundles(
            targets, candidates, self.min_correlation, kernel, schema
        )

    def _by_rows(
        self, cells: DataFrame, heavy_users: DataFrame, targets: DataFrame | None
    ) -> DataFrame:
        """Return the neighbour pairs that involve a heavy user, with unrounded `r`, using row-level joins.

        Prefix filtering still applies: a target is compared only with raters of its rarest titles who have rated
        enough titles.
        """
        counted = cells.withColumn("one", lit(1))
        ranked = with_running_totals(
            counted, ["rating_rows", "title_id"], ["one"], ["user_id"]
        )
        ranked = materialise(
            ranked.selectExpr(
                "user_id", "title_id", "one_before AS rarer", "one_total AS size"
            )
        )
        prefixes = _filter_to_users(ranked, targets).withColumn(
            "needed", expr(self._needed("size"))
        )
        prefixes = prefixes.filter("rarer <= size - needed").select(
            "user_id", "title_id", "needed"
        )

        def join_on_title(
            target_prefixes: DataFrame, candidates: DataFrame
        ) -> DataFrame:
            candidate_titles = candidates.selectExpr(
                "user_id AS neighbour_id", "title_id", "size"
            )
            return tiled_join(
                target_prefixes, candidate_titles, ["title_id"], self.tile_users
            )

        eligible = ranked.filter(
            col("size")
            >= _filter_to_users(prefixes, heavy_users).agg(F.min("needed")).scalar()
        )
        matches = join_on_title(
            _filter_to_users(prefixes, heavy_users), eligible
        ).union(
            join_on_title(
                _exclude_users(prefixes, heavy_users),
                _filter_to_users(ranked, heavy_users),
            )
        )
        pairs = matches.filter("user_id != neighbour_id AND size >= needed").select(
            "user_id", "neighbour_id", "needed"
        )
        candidate_ratings = cells.selectExpr(
            "user_id AS neighbour_id", "title_id", "rating AS other_rating"
        )
        return (
            tiled_join(
                materialise(pairs.distinct()),
                cells.select("user_id", "title_id", "rating"),
                ["user_id"],
            )
            .join(candidate_ratings, ["neighbour_id", "title_id"])
            .groupBy("user_id", "neighbour_id", "needed")
            .agg(
                expr("int(count(*)) AS shared_titles"),
                pearson("rating", "other_rating").alias("r"),
            )
            .filter(
                f"shared_titles >= needed AND round(r, {DECIMALS}) >= {literal(self.min_correlation)}"
            )
            .drop("needed")
        )


def _truncate_to_popular_titles(users: DataFrame) -> DataFrame:
    sliced_columns = {
        name: expr(f"slice({name}, listed + 1, size({name}))")
        for name in ("titles", "ratings")
    }
    return (
        users.filter("size(titles) > listed")
        .withColumns(sliced_columns)
        .withColumn("listed", size("titles"))
    )


def _build_heavy_user_contributions(
    pairs: DataFrame, history: DataFrame, heavy_users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the shared sums and user links for pairs that involve a heavy user.

    A heavy neighbour's ratings are stored once and shared. A heavy target may have very many neighbours, so it is
    linked to a single pre-aggregated sum of their ratings.
    """
    neighbour_key = "concat('rater ', neighbour_id) AS lender"
    target_key = "concat('neighbours of ', user_id) AS lender"
    light_target_pairs = _exclude_users(pairs, heavy_users)
    heavy_target_pairs = _filter_to_users(pairs, heavy_users)
    neighbour_history = history.withColumnRenamed("user_id", "neighbour_id")
    target_sums = (
        tiled_join(
            heavy_target_pairs,
            neighbour_history.join(heavy_target_pairs, "neighbour_id", "left_semi"),
            ["neighbour_id"],
        )
        .groupBy(expr(target_key), "movie_id")
        .agg(F.sum("count"), expr("sum(r * total)"))
    )
    neighbour_sums = (
        _filter_to_users(history, heavy_users)
        .toDF(*neighbour_history.columns)
        .selectExpr(neighbour_key, "movie_id", "count", "total")
    )
    target_links = heavy_target_pairs.selectExpr("user_id", target_key, "1D").distinct()
    return neighbour_sums.union(target_sums), light_target_pairs.selectExpr(
        "user_id", neighbour_key, "r"
    ).union(target_links)


def _materialise_ratings(matrix: DataFrame) -> DataFrame:
    return materialise(matrix.select("user_id", "title_id", "rating", "rating_rows"))


def _filter_to_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    return df if users is None else df.join(users, "user_id", "left_semi")


def _exclude_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    return df if users is None else df.join(users, "user_id", "left_anti")
