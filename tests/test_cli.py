import pytest

from tallywise.cli import build_parser, main
from tests.support import read_exported_csv, load


def test_derives_options_from_job_signature():
    parser = build_parser()
    options = parser.parse_args(
        ["similar_movies", "data", "--titles", "1917", "--count", "3"]
    )
    assert (options.titles, options.count, options.common_above) == ("1917", 3, 1000)
    options = parser.parse_args(
        ["user_recommendations", "data", "--users", "[1, 2]", "--exclude-seen"]
    )
    assert (options.users, options.exclude_seen) == ([1, 2], True)
    assert "rfm_segments" in parser.format_help()
    with pytest.raises(SystemExit):
        parser.parse_args(["user_recommendations", "data", "--users", "someone"])


def test_batch_job_processes_train_and_test_files(spark, small, tmp_path):
    houses = load(small, "houses").convert_dtypes()
    houses[houses.sale_price.notna()].to_csv(
        tmp_path / "train.csv", index=False, na_rep="NA"
    )
    houses[houses.sale_price.isna()].drop(columns="sale_price").to_csv(
        tmp_path / "test.csv", index=False, na_rep="NA"
    )
    main(
        [
            "profile_house_files",
            f"{tmp_path}/train.csv",
            "--test-files",
            f"{tmp_path}/test.csv",
            "--output",
            str(tmp_path),
        ]
    )
    profile = load(tmp_path, "profile_house_files").set_index("column_name")
    assert profile.missing.to_dict() == houses.isna().sum().to_dict()
    assert profile.q95.dropna().to_dict() == pytest.approx(
        houses.quantile(0.95, numeric_only=True).to_dict()
    )
    ids = sorted(houses.house_id)
    assert (
        sorted(read_exported_csv(tmp_path, "edge_houses").house_id)
        == ids[:3] + ids[-3:]
    )


def test_streaming_job_processes_available_data_and_stops(spark, small, tmp_path):
    reviews = load(small, "product_reviews").convert_dtypes()
    (tmp_path / "in").mkdir()
    reviews.to_csv(tmp_path / "in" / "a.csv", index=False)
    main(
        [
            "score_reviews",
            f"{tmp_path}/in",
            "--file-format",
            "csv",
            "--store",
            f"{tmp_path}/store",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/store/table").count() == len(reviews)
