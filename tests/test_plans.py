"""Test physical plans and the code paths for large or skewed tables, triggered by lowering their thresholds."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallywise.jobs import experiments, retail, reviews
from tallywise.plans import blocks, skew
from tallywise.plans.staging import materialise, get_staging_dir
from tests.support import assert_same_rows, get_physical_plan, to_pandas, to_spark

LEFT = pd.DataFrame({"key": [0] * 90 + [1] * 40 + [2, 3], "a": range(132)})
RIGHT = pd.DataFrame({"key": [0] * 50 + [2] * 30 + [4], "b": range(81)})


def test_tiled_join_emits_each_matching_pair_once(spark):
    assert_same_rows(
        skew.tiled_join(to_spark(spark, **LEFT), to_spark(spark, **RIGHT), ["key"], 16),
        LEFT.merge(RIGHT),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_salted_when_too_large_to_broadcast(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1)
    monkeypatch.setattr(skew, "LOOKUP_TILE_ROWS", 10)
    lookup_pdf = RIGHT.drop_duplicates("key")
    joined_df = skew.lookup_join(
        to_spark(spark, **LEFT), to_spark(spark, **lookup_pdf), ["key"], how
    )
    assert_same_rows(joined_df, LEFT.merge(lookup_pdf, how=how))


def test_large_single_pass_lookup_join_evaluates_input_once(spark, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1)
    row_counter = spark.sparkContext.accumulator(0)
    lookup_pdf = RIGHT.drop_duplicates("key")
    df = to_spark(spark, **LEFT).mapInArrow(count_rows, "key long, a long")
    assert_same_rows(
        skew.lookup_join_single_pass(df, to_spark(spark, **lookup_pdf), ["key"]),
        LEFT.merge(lookup_pdf),
    )
    assert row_counter.value == len(LEFT)


def test_tile_size_is_bounded_for_hot_keys(spark):
    def get_tile_sizes(left, right):
        return pa.table({"lefts": [len(left)], "rights": [len(right)]})

    input_dfs = (to_spark(spark, **LEFT), to_spark(spark, **RIGHT))
    tiles = to_pandas(
        skew.apply_to_tiles(
            *input_dfs, ["key"], get_tile_sizes, "lefts long, rights long", 15, 15
        )
    )
    assert tiles.max().max() <= 30
    assert tiles.lefts @ tiles.rights == len(LEFT.merge(RIGHT))


def test_reduce_blocks_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    df = spark.range(0, 1000, numPartitions=11)
    assert (
        blocks.reduce_blocks(df, lambda batch: np.sum(batch["id"].to_numpy()))
        == 499_500
    )
    assert blocks.reduce_blocks(df.filter("id < 0"), len) is None


def test_materialise_uses_configured_checkpoint_dir(spark):
    assert materialise(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir", None) or "tallywise-"
    ) in get_staging_dir(spark)


def test_cluster_requires_configured_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_dir(cluster)


def test_top_reviews_limits_before_shuffle_and_prunes_review_text(spark, small):
    plan = get_physical_plan(reviews.top_reviews(spark, small))
    assert "row_number(), 20, Partial" in plan and "review_text" not in plan


def test_filters_are_pushed_down_to_scan(spark, small):
    pushed_filters = (
        get_physical_plan(retail.lifetime_summary(spark, small))
        .partition("PushedFilters")[2]
        .splitlines()[0]
    )
    assert (
        "GreaterThan(price,0.0)" in pushed_filters
        and "IsNotNull(customer_id)" in pushed_filters
    )


def test_t_tests_use_one_shuffle_and_no_python_udfs(spark, small):
    plan = get_physical_plan(experiments.t_tests(spark, small))
    assert plan.count("hashpartitioning") == 1 and "Python" not in plan
