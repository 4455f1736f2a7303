"""Tests for the corpus pipeline, with known cases injected into the input. The insult and credential are synthetic."""

import pandas as pd
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallywise.llm.words import ARROW_BATCH_BYTES
from tallywise.plans.staging import setting
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    make_random_text,
)

BENCHMARK_ITEM = make_random_text(-1, 20)


@pytest.fixture
def folder(tmp_path):
    pd.DataFrame({"doc_id": range(100), "toxic": [1] * 20 + [0] * 80}).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.DataFrame({"item_id": [0], "text": [BENCHMARK_ITEM]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_targeted_rows(spark, folder):
    texts = [
        make_random_text(1000 + n, 80, 400) + " you numbskull" * (n < 20)
        for n in range(100)
    ]
    texts += [
        texts[30],
        replace_random_words(texts[31], 1, 0),
        f"{make_random_text(7, 50)} {BENCHMARK_ITEM}",
        "password = madeupmadeup1",
        *EDGE_CASE_TEXTS,
    ]
    ids = list(range(len(texts)))
    docs = make_corpus(
        spark, [*texts, texts[40], "no id"], [*ids, 40, None]
    ).withColumn("n_chars", length("text"))
    dropped_ids_by_stage = dict(
        toxicity=range(20),
        near_duplicates=[100, 101, 40],
        decontamination=[102],
        secrets=[],
        packing=[],
    )
    expected_ids = [*ids, 40, None]
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        for doc_id in dropped_ids_by_stage.pop(name):
            expected_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            expected_ids, key=str
        )
        assert name == "packing" or docs.dtypes == expected_dtypes
        if name == "secrets":
            changed_rows = [
                row
                for row in docs.filter("doc_id >= 0").collect()
                if row.text != texts[row.doc_id]
            ]
            assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
                (103, "[REDACTED]", 10)
            ]
    assert not dropped_ids_by_stage


def test_stage_inherits_caller_conf_without_modifying_it(spark, folder):
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        original_conf = spark.conf.getAll
        stage_conf = corpus_pipeline.mask_secrets(
            spark, make_corpus(spark, ["fine"]), folder
        ).sparkSession.conf
        assert (
            spark.conf.getAll == original_conf
            and ARROW_BATCH_BYTES not in original_conf
        )
    assert (
        stage_conf.get("spark.sql.shuffle.partitions"),
        stage_conf.get(ARROW_BATCH_BYTES),
    ) == ("3", corpus_pipeline.BATCH_BYTES)


def test_empty_corpus_produces_empty_output(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
