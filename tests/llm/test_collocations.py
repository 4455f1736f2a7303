"""Test phrase counts and collocation scores against brute-force n-gram counting."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallywise.llm import queries
from tallywise.llm.collocations import (
    ShardingConfig,
    count_phrases,
    score_collocations,
    top_collocations,
)
from tallywise.llm.fm_index import LEFT, RIGHT, FMIndex
from tallywise.llm.phrase_trees import PhraseTree
from tallywise.plans.bounded import local_table
from tests.llm.support import EDGE_CASE_TEXTS, make_random_text, tokenise_words
from tests.support import load

SHARDING_CONFIGS = {
    "one shard": ShardingConfig(),
    "many shards and hops": ShardingConfig(
        shard_bytes=1500, fan=3, pilot_step=2, crowded_from=8, most_crowded=30
    ),
}


def brute_force_counts(rows, min_count, max_length=5):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = tokenise_words(segment, r"[^\x20\x09]+")
            counts[lang, ()] += len(words)
            for length in range(1, max_length + 1):
                counts.update(
                    (lang, phrase)
                    for phrase in zip(*(words[offset:] for offset in range(length)))
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def brute_force_report(counts, top_k, covered_percent=100):
    candidates = {
        (lang, " ".join(words)): (words, freq)
        for (lang, words), freq in counts.items()
        if len(words) > 1
    }
    scored = []
    for (lang, phrase), (words, freq) in candidates.items():
        containing_counts = (
            n
            for (other_lang, other), (_, n) in candidates.items()
            if other_lang == lang and f" {phrase} " in f" {other} "
        )
        if (
            sum(100 * count >= covered_percent * freq for count in containing_counts)
            == 1
        ):
            n_words = counts[lang, ()]
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * freq * n_words // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    freq,
                    left,
                    right,
                    n_words,
                    1000 * freq * n_words // (left * right),
                )
            )
    ranks, report = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        report += [(lang, ranks[lang], *rest)] * (ranks[lang] <= top_k)
    return sorted(report)


def documents(spark, rows):
    clashing_columns = (
        lit("extra").alias(name)
        for name in ("phrase", "count", "group", "words", "odd.name")
    )
    return local_table(spark, rows, "lang string, text string").select(
        "*", *clashing_columns
    )


def collect_counts(counts_df):
    rows = counts_df.collect()
    counts = {
        (row.lang, tuple(row.phrase.split(" "))[: row.words]): row["count"]
        for row in rows
    }
    assert len(counts) == len(rows)
    return counts


def reported(report_df):
    return sorted(tuple(row)[:8] for row in report_df.collect())


@pytest.fixture(scope="module")
def rows():
    """Synthetic documents covering fixed phrases, every separator, duplicates and texts larger than a small shard."""
    rng = random.Random(0)
    phrases = [
        "New York City",
        "new york",
        "ad hoc",
        "é \x00 😀",
        "￮ x",
        "one two three four five six",
        *"abcdef",
    ]

    def make_text(length, separators):
        return "".join(
            rng.choice(phrases) + rng.choice(separators) for _ in range(length)
        )

    separators = [*" " * 30, "\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    rows = [
        (rng.choice(["en", "en", "de", None, "und", ""]), make_text(40, separators))
        for _ in range(60)
    ]
    rows += [
        ("en", make_text(900, separators)),
        ("de", make_text(900, " ")),
        ("de", make_text(900, ",")),
        ("en", "a " * 3000),
    ]
    rows += [("fr", f"a b{' ' * 4000}c {'z' * 4000} d")] * 4
    return (
        rows
        + [rows[0]] * 20
        + [(lang, text) for lang in ("en", "xx") for text in EDGE_CASE_TEXTS]
        + [("none", None)]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=14), min_size=1, max_size=8
    ),
    st.lists(st.sampled_from([LEFT, RIGHT]), max_size=6),
)
def test_bidirectional_extension_finds_each_phrase_once(segments, directions):
    symbols, text = np.unique(
        [symbol for segment in segments for symbol in (*segment, 0)],
        return_inverse=True,
    )
    index = FMIndex(text, len(directions) + 1)
    phrases = index.words()
    decoded = [(symbol,) for symbol in symbols[phrases.symbol]]
    for length, direction in enumerate(directions, 2):
        phrases = index.extend(phrases, direction)
        extensions = zip(phrases.parent, symbols[phrases.symbol])
        decoded = [
            (
                (symbol, *decoded[parent])
                if direction == LEFT
                else (*decoded[parent], symbol)
            )
            for parent, symbol in extensions
        ]
        expected = Counter(
            phrase
            for segment in segments
            for phrase in zip(*(segment[offset:] for offset in range(length)))
        )
        assert sorted(zip(decoded, phrases.count)) == sorted(expected.items())


@pytest.mark.parametrize("sharding", SHARDING_CONFIGS)
def test_counts_are_exact_under_any_sharding(spark, rows, sharding):
    assert collect_counts(
        count_phrases(documents(spark, rows), 4, sharding=SHARDING_CONFIGS[sharding])
    ) == brute_force_counts(rows, 4)


@pytest.mark.parametrize("covered_percent", [100, 70])
def test_scores_subphrase_filtering_and_ranks_match_brute_force(
    spark, rows, covered_percent
):
    scored_df = score_collocations(
        count_phrases(documents(spark, rows), 4), covered_percent
    )
    assert reported(top_collocations(scored_df, 60)) == brute_force_report(
        brute_force_counts(rows, 4), 60, covered_percent
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = {
        (): 3 * 10**14 + 1,
        ("a",): 7 * 10**12 + 3,
        ("b",): 10**13 - 1,
        ("a", "b"): 6 * 10**12 + 7,
    }
    rows = [
        ("en", " ".join(words), len(words), count) for words, count in counts.items()
    ]
    scored_df = score_collocations(
        local_table(spark, rows, "lang string, phrase string, words int, count long")
    )
    assert reported(top_collocations(scored_df)) == brute_force_report(
        {("en", words): n for words, n in counts.items()}, 1
    )


def test_hot_key_extensions_are_balanced_across_buckets():
    text = " ".join(f"of the {word}" for word in make_random_text(0, 20_000).split())
    tree = PhraseTree.of_texts(pa.array([text]), pa.array(["en"]), 5)
    nodes = pa.Table.from_batches(tree.rows()).to_pandas()

    def get_max_bucket_fraction(hot_keys):
        sizes = [
            len(payload)
            for _, payload in tree.split(
                np.sort(hot_keys.to_numpy().view(np.uint64)), 40
            )
        ]
        return max(sizes) / sum(sizes)

    assert (
        get_max_bucket_fraction(nodes.key[nodes["count"] > 1000]) < 1.3 / 40
        and get_max_bucket_fraction(nodes.key[:0]) > 0.2
    )


def test_counts_very_large_document_without_punctuation(spark):
    df = spark.range(1).selectExpr(
        "'en' AS lang", "repeat('alphabetical betterments ', 1000000) AS text"
    )
    counts = collect_counts(count_phrases(df))
    assert counts["en", ()] == 2_000_000 and len(counts) == 11
    assert (
        counts["en", ("betterments", "alphabetical") * 2 + ("betterments",)] == 999_998
    )


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"]])
def test_input_without_words_returns_no_phrases(spark, texts):
    counts_df = count_phrases(documents(spark, [("en", text) for text in texts]), 1)
    assert top_collocations(score_collocations(counts_df)).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, medium):
    expected = brute_force_report(
        brute_force_counts(load(medium, "documents")[["lang", "text"]].to_numpy(), 100),
        2000,
    )
    assert (
        len(expected) > 20
        and reported(queries.collocation_report(spark, medium)) == expected
    )
