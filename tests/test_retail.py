"""Test retail ingestion, incremental merges, exports and approximate jobs."""

import numpy as np
import pytest

from tallywise.jobs import retail
from tallywise.jobs.retail.ledger import CustomerTotalsStore
from tallywise.jobs.retail.loading import QUARANTINE, read_stored_lines
from tallywise.jobs.retail.sql import RFM_SEGMENTS
from tallywise.sources.readers import read_table
from tallywise.sources.tables import INVOICE_LINES
from tests.support import assert_same_rows, read_exported_csv, load, run_sql, to_pandas


def test_reloading_sheet_overwrites_only_that_sheet(spark, tmp_path):
    def load_file(name, *lines):
        # Synthetic invoice lines.
        rows = [
            f'{invoice},K1,"cup, blue",{quantity},2010-01-02 03:04:05,2.5,{customer},Norland,{sheet}'
            for invoice, quantity, customer, sheet in lines
        ]
        (tmp_path / name).write_text(
            "\n".join([",".join(INVOICE_LINES.columns), *rows])
        )
        summary_df = retail.load_invoice_files(
            spark, str(tmp_path / name), warehouse=warehouse
        )
        return {
            (row.sheet, row.status): (row.line_count, row.amount)
            for row in summary_df.collect()
        }

    warehouse = str(tmp_path / "warehouse")
    first_load = load_file(
        "a.csv",
        ("1", 2, 7, "09/10"),
        ("C2", -1, 7, "09/10"),
        ("C3", 1, "", "10/11"),
        ("4", 0, 7, "10/11"),
    )
    later_sheet = {("10/11", "incomplete"): (1, 2.5), ("10/11", "not_positive"): (1, 0)}
    assert (
        first_load
        == {("09/10", "clean"): (1, 5), ("09/10", "cancelled"): (1, -2.5)} | later_sheet
    )
    assert (
        load_file("b.csv", ("5", 4, 8, "09/10"), ("5", 4, 8, "09/10"))
        == {("09/10", "clean"): (2, 20)} | later_sheet
    )
    assert (
        read_stored_lines(spark, warehouse, sheet="09/10").count()
        == read_stored_lines(spark, warehouse, QUARANTINE).count()
        == 2
    )


def test_merge_is_idempotent_and_recovers_from_failure(
    spark, rough, tmp_path, monkeypatch
):
    lines_df = read_table(spark, rough, INVOICE_LINES)
    store = CustomerTotalsStore(spark, str(tmp_path))
    batches = {
        f"part {part}": lines_df.filter(f"pmod(hash(stock_code), 3) = {part}")
        for part in range(3)
    }
    store.apply("part 0", batches["part 0"])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store.customers, "upsert", None)
        store.apply("part 1", batches["part 1"])
    for name in ("part 2", "part 1", "part 1", "part 0"):
        store.apply(name, batches[name])
    assert_same_rows(store.segments("2011-12-11"), run_sql(rough, RFM_SEGMENTS))


def test_exports_overwrite_previous_output(spark, small, tmp_path):
    retail.rfm_segments(spark, small, as_of="2015-01-01", output=str(tmp_path))
    segments = to_pandas(retail.rfm_segments(spark, small, output=str(tmp_path)))
    retail.rfm_segment_profile(spark, small, segment="champions", output=str(tmp_path))
    assert_same_rows(
        read_exported_csv(tmp_path, "rfm_segments"),
        segments[["customer_id", "recency", "frequency", "monetary", "segment"]],
    )
    assert_same_rows(
        read_exported_csv(tmp_path, "champions"),
        segments.query("segment == 'champions'")[["customer_id"]],
    )


def test_approx_scores_differ_only_near_quantile_boundaries(spark, medium):
    approx = to_pandas(retail.rfm_scores_approx(spark, medium))
    exact = run_sql(medium, RFM_SEGMENTS)
    assert_same_rows(approx.iloc[:, :4], exact.iloc[:, :4])
    for measure in ("recency", "frequency", "monetary"):
        scores = approx.sort_values(
            [measure, "customer_id"], ascending=measure != "recency"
        )[f"{measure}_score"]
        assert scores.is_monotonic_increasing
        rank_errors = np.cumsum(
            np.bincount(scores) - np.bincount(exact[f"{measure}_score"])
        )
        assert np.abs(rank_errors).max() <= 0.01 * len(approx) + 1


def test_approx_profile_is_within_tolerance(spark, rough):
    lines = load(rough, "invoice_lines")
    for name, non_nulls, nulls, distinct, *quantiles in retail.retail_profile_approx(
        spark, rough
    ).collect():
        values = np.sort(lines[name].dropna())
        assert (non_nulls, nulls) == (len(values), len(lines) - len(values))
        assert distinct == pytest.approx(lines[name].nunique(), rel=0.03)
        if name in ("quantity", "price"):
            ranks = np.rint(
                (non_nulls - 1) * np.array([0.01, 0.25, 0.5, 0.75, 0.99])
            ).astype(int)
            tolerance = non_nulls // 1000 + 1
            assert all(values[ranks - tolerance] <= quantiles) and all(
                quantiles <= values[ranks + tolerance]
            )
        else:
            assert quantiles == [None] * 5
