"""Tests for the containment join, checked against a brute-force n-gram lookup."""

import hashlib

import numpy as np
import pytest

from tallywise.llm import queries
from tallywise.llm.bloom import BloomFilter
from tallywise.llm.decontamination import drop_contaminated, find_contamination
from tallywise.plans import skew
from tallywise.plans.bounded import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    tokenise_words,
)
from tests.support import load

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(texts, items):
    ngram_index = {}
    for item_id, words in (
        (item_id, tokenise_words(text, WORD_PATTERN)) for item_id, text in items
    ):
        for start in range(max(len(words) - 9, min(len(words), 1))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for words in (tokenise_words(text, WORD_PATTERN) for text in texts):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    return local_table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_finds_every_ngram_occurrence(spark, broadcast_bytes):
    item_words = make_random_text(1, 14).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[2:])),
        (9, "Short, ÉTEM"),
        (3, "solo"),
        (None, "no id here"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, make_random_text(2, 60, 2)),
        (7, "a " * 30),
        items[0],
    ]
    texts = [
        " ".join(item_words[:9]),
        " ".join(item_words[9:]),
        "-".join(item_words).upper(),
        " ".join(reversed(item_words)),
        "short étem",
    ]
    texts += [
        "SHORT_Étem solo",
        "no id here at all",
        "a " * 9,
        "a " * 11,
        make_random_text(3, 40_000, 2),
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        find_contamination(
            make_corpus(spark, texts),
            benchmark(spark, items),
            broadcast_bytes=broadcast_bytes,
        )
    )
    assert [actual[n][2:] for n in range(len(texts))] == list(
        brute_force_contamination(texts, items)
    )


def test_large_benchmark_scans_corpus_twice_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "LOOKUP_TILE_ROWS", 50)
    items = [(n, make_random_text(n, 40, 30)) for n in range(2000)]
    texts = [
        f"{make_random_text(-n, 30, 30)} {items[n % 3 and n][1][: 20 + n]}"
        for n in range(300)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    documents = (
        make_corpus(spark, texts)
        .select("doc_id", "text")
        .mapInArrow(count_rows, "doc_id long, text string")
    )
    actual = collect_by_id(
        find_contamination(documents, benchmark(spark, items), broadcast_bytes=1000)
    )
    assert [actual[n][2:] for n in range(len(texts))] == list(
        brute_force_contamination(texts, items)
    )
    assert rows_read.value == 2 * len(texts)


def test_shuffle_join_preserves_duplicates_and_handles_empty_tables(spark):
    documents = make_corpus(spark, ["leak", "leak", None], [None, None, 1])
    benchmark_df = benchmark(spark, [(1, "leak")])
    actual = find_contamination(documents, benchmark_df, broadcast_bytes=-1).collect()
    assert sorted(row[2:] for row in actual) == [
        (0, [], []),
        (1, [0], ["1"]),
        (1, [0], ["1"]),
    ]
    actual = find_contamination(
        documents, benchmark(spark, []), broadcast_bytes=-1
    ).collect()
    assert [row.hit_words for row in actual] == [[]] * 3
    assert (
        find_contamination(
            make_corpus(spark, []), benchmark_df, broadcast_bytes=-1
        ).collect()
        == []
    )


@pytest.mark.parametrize(("max_bytes", "false_share"), [(1 << 20, 0.01), (4096, 0.5)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, false_share):
    keys = spark.range(10_000).selectExpr("xxhash64(id) AS key")
    bloom = BloomFilter.of(keys, "key", max_bytes)
    hashes = keys.toArrow()["key"].to_numpy().view(np.uint64)
    assert bloom.cells.nbytes <= max_bytes and bloom.admits(hashes).all()
    assert bloom.admits(~hashes).mean() < false_share


def test_report_matches_brute_force_on_sample_corpus(spark, medium):
    documents = load(medium, "documents")
    actual = collect_by_id(queries.contamination_report(spark, medium))
    expected = brute_force_contamination(
        documents.text, load(medium, "benchmark").itertuples(index=False)
    )
    for doc_id, (n_words, hit_positions, matched_ids) in zip(
        documents.doc_id, expected
    ):
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        assert actual[doc_id][1:] == (
            n_words,
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        )
    assert any(row.contaminated for row in actual.values())


def test_drops_rows_by_text_not_id_and_handles_empty_tables(spark):
    documents = make_corpus(
        spark, ["leak", "fine", "fine", "leak", None], [1, 1, 1, None, None]
    )
    clean_df = drop_contaminated(documents, benchmark(spark, [(1, "leak")]))
    assert clean_df.columns == documents.columns and [
        row.text for row in clean_df.collect()
    ] == ["fine", "fine", None]
    assert drop_contaminated(documents, benchmark(spark, [])).count() == 5
    assert (
        find_contamination(
            make_corpus(spark, []), benchmark(spark, [(1, "leak")])
        ).collect()
        == []
    )
