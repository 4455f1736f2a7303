"""Tests for the Pitman-Yor language model: sampler accuracy, normalisation and held-out perplexity.

Customers, tables and dishes are Chinese restaurant process terms.
"""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallywise.llm import queries
from tallywise.llm.keyed_draws import Draws
from tallywise.llm.language_model import score_texts
from tallywise.llm.parcels import PartitionSizing
from tallywise.llm.restaurants import PitmanYor
from tallywise.llm.seating import sample_table_counts
from tallywise.llm.stirling import log_scaled_stirling, log_stirling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TINY_SIZING,
    collect_by_id,
    make_corpus,
    make_random_text,
    tokenise_words,
)
from tests.support import assert_same_rows, load, to_pandas


def seatings(n_customers):
    """Yield the table sizes for every set partition of the customers."""
    if not n_customers:
        yield []
        return
    for sizes in seatings(n_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:table], size + 1, *sizes[table + 1 :]]
            for table, size in enumerate(sizes)
        )


def make_markov_text(seed, n_words=60):
    """Generate text from a noisy second-order Markov chain."""
    rng, states = random.Random(seed), [0, 1]
    while len(states) < n_words:
        states.append(
            (states[-1] + states[-2]) % 7 if rng.random() < 0.85 else rng.randrange(7)
        )
    return " ".join(f"s{state}" for state in states)


def make_draws(count):
    return Draws(np.arange(count)).branch(0)


def sequential_gibbs_scores(train_texts, texts, model, sweeps):
    """Return each text's log10 probability under a bigram model fitted by sequential Gibbs sampling."""
    rng = random.Random(0)
    table_sizes = defaultdict(lambda: defaultdict(list))
    base_prob = 1 / (
        len({word for text in train_texts for word in tokenise_words(text)}) + 2
    )

    def extract_bigrams(text):
        return [
            ((prev_word,), word)
            for prev_word, word in pairwise([None, *tokenise_words(text), None])
        ]

    def new_table_weight(context, word):
        n_tables = sum(map(len, table_sizes[context].values()))
        return (model.strength + model.discount * n_tables) * (
            predictive_prob((), word) if context else base_prob
        )

    def predictive_prob(context, word):
        discounted_count = sum(
            size - model.discount for size in table_sizes[context][word]
        )
        return (discounted_count + new_table_weight(context, word)) / (
            model.strength + sum(map(sum, table_sizes[context].values()))
        )

    def add_customer(context, word):
        sizes = table_sizes[context][word]
        weights = [
            *(size - model.discount for size in sizes),
            new_table_weight(context, word),
        ]
        if (table := rng.choices(range(len(weights)), weights)[0]) == len(sizes):
            sizes.append(0)
            if context:
                add_customer((), word)
        sizes[table] += 1

    def remove_customer(context, word):
        sizes = table_sizes[context][word]
        sizes[rng.choices(range(len(sizes)), sizes)[0]] -= 1
        if 0 in sizes:
            sizes.remove(0)
            if context:
                remove_customer((), word)

    customers = [bigram for text in train_texts for bigram in extract_bigrams(text)]
    prob_sums = Counter()
    query_bigrams = {bigram for text in texts for bigram in extract_bigrams(text)}
    for customer in customers:
        add_customer(*customer)
    for _ in range(sweeps):
        for customer in customers:
            remove_customer(*customer)
            add_customer(*customer)
        prob_sums.update({bigram: predictive_prob(*bigram) for bigram in query_bigrams})
    return [
        sum(math.log10(prob_sums[bigram] / sweeps) for bigram in extract_bigrams(text))
        for text in texts
    ]


def test_table_counts_match_enumerated_distribution():
    weights = np.zeros(7)
    for sizes in seatings(6):
        weights[len(sizes)] += 1.5 ** len(sizes) * math.prod(
            n - 0.6 for size in sizes for n in range(1, size)
        )
    draws = sample_table_counts(
        np.full(50_000, 6), np.full(50_000, 1.5), 0.6, make_draws(50_000)
    )
    np.testing.assert_allclose(
        np.bincount(draws) / len(draws), weights / weights.sum(), atol=0.01
    )


@pytest.mark.parametrize("pull", [1e-30, 0.05, 3.0, 80.0, 900.0, 20_000.0, 1e9])
def test_table_counts_match_exact_distribution_for_large_customer_counts(pull):
    counts = np.arange(801)
    log_weights = log_stirling(0.8, 800)[800] + counts * math.log(pull)
    weights = np.exp(log_weights - log_weights.max())
    draws = sample_table_counts(
        np.full(20_000, 800), np.full(20_000, pull), 0.8, make_draws(20_000)
    )
    frequencies = np.bincount(draws, minlength=801) / len(draws)
    np.testing.assert_allclose(
        frequencies.cumsum(), weights.cumsum() / weights.sum(), atol=0.012
    )


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.8, 0.95])
def test_stirling_integral_matches_recurrence(discount):
    actual = log_scaled_stirling(
        np.full(800, 800), np.arange(1, 801), discount
    ) + math.lgamma(800)
    np.testing.assert_allclose(
        actual, log_stirling(discount, 800)[800, 1:], rtol=0, atol=1e-8
    )


def test_stirling_numbers_satisfy_recurrence_for_a_billion_customers():
    n_customers = 10**9
    offsets = np.geomspace(2, 5e8, 60).astype(int)
    table_counts = np.concatenate((offsets, n_customers - offsets))
    actual, existing_table_term, new_table_term = (
        log_scaled_stirling(np.full(120, n), k, 0.8)
        for n, k in (
            (n_customers + 1, table_counts),
            (n_customers, table_counts),
            (n_customers, table_counts - 1),
        )
    )
    expected = np.logaddexp(
        existing_table_term + np.log(n_customers - 0.8 * table_counts), new_table_term
    ) - math.log(n_customers)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-4)


@pytest.mark.parametrize("shape", [0.2, 1.0, 7.5, 1e9])
def test_keyed_gamma_variates_have_expected_mean_and_variance(shape):
    samples = make_draws(400_000).gamma(np.full(400_000, shape))
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.03)


def test_draws_are_independent_of_batch_composition():
    rng = np.random.default_rng(0)
    customer_counts = (10 ** rng.uniform(0, 11, 3000)).astype(int)
    table_weights = 10 ** rng.uniform(-6, 11, 3000)
    table_counts = sample_table_counts(
        customer_counts, table_weights, 0.8, make_draws(3000)
    )
    subset = rng.permutation(3000)[:700]
    assert ((table_counts >= 1) & (table_counts <= customer_counts)).all()
    assert (
        sample_table_counts(
            customer_counts[subset],
            table_weights[subset],
            0.8,
            make_draws(3000)[subset],
        )
        == table_counts[subset]
    ).all()


def test_scores_are_independent_of_partition_sizing(spark):
    documents = make_corpus(
        spark,
        [
            *(make_random_text(seed, 60, 40) for seed in range(150)),
            "a b " * 2000,
            *EDGE_CASE_TEXTS,
        ],
    )
    tiny_sizing_scores, default_scores = (
        collect_by_id(score_texts(documents, None, PitmanYor(burn_in=2), sizing))
        for sizing in (TINY_SIZING, PartitionSizing())
    )
    assert tiny_sizing_scores == default_scores


def test_scores_match_sequential_gibbs_sampler(spark):
    texts = [make_markov_text(seed, 20) + f" w{seed % 13}" for seed in range(40)]
    model = PitmanYor(burn_in=8, samples=20)
    actual = collect_by_id(
        score_texts(make_corpus(spark, texts), col("doc_id") < 30, model)
    )
    expected = sequential_gibbs_scores(texts[:30], texts, model, 200)
    assert [actual[n].score for n in range(40)] == pytest.approx(expected, rel=0.02)
    assert sum(row.score for row in actual.values()) == pytest.approx(
        sum(expected), rel=0.003
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_closed_form_without_repeated_tokens(spark, order):
    model = PitmanYor(order, discount=0.5, strength=1.0, burn_in=0, samples=1)
    actual = collect_by_id(
        score_texts(make_corpus(spark, ["a b", "b"]), col("doc_id") == 0, model)
    )
    unigram_prob = (0.5 + 2.5 / 4) / 4
    bigram_prob = (0.5 + 1.5 * unigram_prob) / 2
    seen_prob = {
        1: unigram_prob**3,
        2: bigram_prob**3,
        3: bigram_prob * ((0.5 + 1.5 * bigram_prob) / 2) ** 2,
    }[order]
    unseen_prob = 0.75 * unigram_prob * bigram_prob if order > 1 else unigram_prob**2
    assert [10 ** actual[n].score for n in (0, 1)] == pytest.approx(
        [seen_prob, unseen_prob]
    )


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "", "", "a", "", "a a", ""] * 30
    all_texts = [""]
    for text in all_texts:
        all_texts += [f"{text} {word}" for word in "a?" if len(text) < 20]
    ids = [-1] * len(train_texts) + list(range(len(all_texts)))
    actual = score_texts(
        make_corpus(spark, train_texts + all_texts, ids),
        col("doc_id") < 0,
        PitmanYor(3, burn_in=2),
        TINY_SIZING,
    )
    assert sum(
        10**row.score for row in actual.filter("doc_id >= 0").collect()
    ) == pytest.approx(1, abs=2e-5)


def test_longer_context_lowers_held_out_perplexity_regardless_of_row_order(spark):
    documents = make_corpus(spark, [make_markov_text(seed) for seed in range(200)])

    def score_held_out(df, order):
        scored_df = score_texts(
            df, col("doc_id") >= 30, PitmanYor(order, burn_in=3), TINY_SIZING
        )
        return to_pandas(scored_df.filter("doc_id < 30"))

    bigram_scores = score_held_out(documents, 2)
    trigram_scores = score_held_out(documents, 3)
    assert (
        trigram_scores.perplexity.mean() < 2.4 and bigram_scores.perplexity.mean() > 5
    )
    assert_same_rows(score_held_out(documents.repartition(5), 3), trigram_scores)


def test_report_counts_every_training_token(spark, small):
    texts = [
        *load(small, "documents").text,
        *EDGE_CASE_TEXTS * 2,
        make_random_text(0, 50_000),
    ]
    tokens = [[*tokenise_words(text), None] for text in texts]
    held_out = [zlib.crc32(str(n).encode()) % 5 == 1 for n in range(len(texts))]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    total = counts.total()
    for n, row in collect_by_id(
        queries.language_model_scores(spark, make_corpus(spark, texts))
    ).items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens[n]
        )
        assert row[1:5] == (
            held_out[n],
            len(tokens[n]),
            sum(token in counts for token in tokens[n]),
            total,
        )
        assert row.base_score == pytest.approx(base_score) and -math.inf < row.score < 0


def test_handles_empty_training_set_and_empty_corpus(spark):
    fast_model = PitmanYor(burn_in=0, samples=1)
    actual = score_texts(
        make_corpus(spark, ["a a", None], [None, None]), col("doc_id") > 0, fast_model
    ).collect()
    assert sorted(row[1:] for row in actual) == [
        (1, 0, 0, 0.0, 0.0, 1.0),
        (3, 0, 0, 0.0, 0.0, 1.0),
    ]
    assert score_texts(make_corpus(spark, []), model=fast_model).collect() == []
