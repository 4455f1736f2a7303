"""Tests for suffix-sort deduplication, checked against brute-force substring counts."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywise.llm import queries
from tallywise.llm.multikey import multikey_quicksort
from tallywise.llm.suffix_dedup import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TINY_SIZING,
    collect_by_id,
    make_corpus,
    replace_random_words,
    make_random_text,
)
from tests.support import load


def brute_force_dedup(texts, length):
    """Yield each text's size in bytes, removed spans and retained bytes."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


@given(st.integers(0, 60), st.integers(0, 30), st.integers(0, 1000))
@settings(deadline=None)
def test_multikey_quicksort_sorts_lexicographically(count, width, seed):
    strings = (
        255 * (np.random.default_rng(seed).random((count, width)) < 0.05)
    ).astype(np.uint8)
    assert list(map(bytes, strings[multikey_quicksort(strings)])) == sorted(
        map(bytes, strings)
    )


@pytest.mark.parametrize("length", [200, 24])
def test_finds_duplicate_substrings_within_and_across_buckets(spark, length):
    passage = make_random_text(1, 90)
    line = make_random_text(2, 25)
    boundary_text = make_random_text(3, 80)
    texts = [
        *(
            f"{make_random_text(seed, 20)} {passage[seed % 50 :]} {make_random_text(-seed, 20)}"
            for seed in range(100, 160)
        ),
        *(
            f"{make_random_text(seed, 30)} {make_random_text(seed % 70, 8)} {line} {make_random_text(seed % 45, 8)} {seed}"
            for seed in range(200, 330)
        ),
        *(
            replace_random_words(make_random_text(4, 150), 4, seed, choices=2)
            for seed in range(30)
        ),
        *(
            f"{delimiter}{boundary_text[:length]}{delimiter}{boundary_text[length + 1 : 2 * length]}{delimiter}"
            for delimiter in "<>"
        ),
        make_random_text(5, 60)[:150],
        make_random_text(5, 60)[150:],
        make_random_text(5, 60),
        *[
            "a" * length,
            "b" * (length + 1),
            "é😀" * 300,
            "\x00" * 900,
            make_random_text(6, 50) * 2,
            make_random_text(7, 8000, 3),
        ],
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        remove_repeats(make_corpus(spark, texts), length, TINY_SIZING)
    )
    for doc_id, expected in enumerate(brute_force_dedup(texts, length)):
        assert (
            actual[doc_id].n_bytes,
            list(map(tuple, actual[doc_id].spans)),
            actual[doc_id].kept,
        ) == expected


def test_report_matches_brute_force_on_sample_corpus(spark, small):
    documents = load(small, "documents")
    actual = collect_by_id(queries.repeat_report(spark, small))
    for doc_id, (n_bytes, spans, retained_bytes) in zip(
        documents.doc_id, brute_force_dedup(documents.text, 200)
    ):
        assert actual[doc_id][1:] == (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    actual = remove_repeats(
        make_corpus(
            spark,
            [make_random_text(0, 99), make_random_text(0, 99), "short"],
            [1, 1, None],
        )
    ).collect()
    assert Counter((row.doc_id, bytes(row.kept)) for row in actual) == {
        (1, b""): 2,
        (None, b"short"): 1,
    }
    assert remove_repeats(make_corpus(spark, [])).collect() == []
