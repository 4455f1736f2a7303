"""Test that each streaming job matches the batch result after restarting and replaying its last micro-batch."""

from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tallywise.jobs import experiments, patients
from tallywise.jobs.retail.sql import CUSTOMER_METRICS
from tallywise.jobs.reviews.sql import REVIEW_VOTE_SCORES
from tallywise.streaming import monitors, scoring
from tallywise.streaming.plumbing import ROCKSDB_STATE_STORE_CONF, Feed
from tests.support import assert_same_rows, load, run_sql, to_pandas


@pytest.fixture
def run_with_restart(spark, rough, tmp_path):
    def run(job, table: str, file_format: str = "parquet", **options) -> str:
        rows = pq.read_table(f"{rough}/{table}.parquet")
        input_dir = tmp_path / "arrivals"
        store = str(tmp_path / "store")
        input_dir.mkdir()
        write = pq.write_table if file_format == "parquet" else pyarrow.csv.write_csv
        rows_per_file = len(rows) // 3 + 1

        def write_and_process(*parts: int) -> None:
            for part in parts:
                write(
                    rows.slice(part * rows_per_file, rows_per_file),
                    input_dir / f"{part}.{file_format}",
                )
            job(
                spark,
                Feed(str(input_dir), file_format, files_per_batch=1),
                store,
                **options,
            ).awaitTermination()

        write_and_process(0, 1)
        # Simulate a crash after the second micro-batch is written but before it is committed to the checkpoint.
        for commit_file in Path(store, "progress", "commits").glob("*1*"):
            commit_file.unlink()
        write_and_process(2)
        return store

    return run


def test_customer_metrics(spark, rough, run_with_restart):
    store = run_with_restart(monitors.track_customers, "invoice_lines")
    assert_same_rows(
        monitors.read_customer_metrics(spark, store), run_sql(rough, CUSTOMER_METRICS)
    )
    assert any(Path(store, "progress", "state").rglob("*.changelog"))
    assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_STORE_CONF)


def test_experiment_monitor(spark, rough, run_with_restart):
    actual = monitors.read_comparisons(
        spark, run_with_restart(monitors.monitor_experiments, "restaurant_bills")
    )
    expected = (
        experiments.t_tests(spark, rough)
        .withColumnRenamed("welch_p", "p_value")
        .select(*actual.columns)
    )
    assert_same_rows(actual.filter("n_yes >= 2 AND n_no >= 2"), to_pandas(expected))
    valid_bills = load(rough, "restaurant_bills").query(
        "smoker in ('Yes', 'No') and total_bill.notna()"
    )
    assert (
        dict(actual.selectExpr("restaurant_id", "n_yes + n_no").collect())
        == valid_bills.restaurant_id.value_counts().to_dict()
    )


def test_review_scores_from_csv(spark, rough, run_with_restart):
    store = run_with_restart(scoring.score_reviews, "product_reviews", "csv")
    assert_same_rows(
        scoring.read_review_scores(spark, store), run_sql(rough, REVIEW_VOTE_SCORES)
    )


def test_risk_scores(spark, rough, run_with_restart, tmp_path):
    expected = to_pandas(
        patients.diabetes_logistic_scores(spark, rough, output=str(tmp_path))
    ).drop(columns="outcome")
    expected = load(rough, "patients")[["patient_id"]].merge(expected, how="left")
    expected.insert(1, "scored", expected.probability.notna())
    store = run_with_restart(
        scoring.score_patients, "patients", model=f"{tmp_path}/risk_model"
    )
    assert_same_rows(scoring.read_risk_scores(spark, store), expected)
