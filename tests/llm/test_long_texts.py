"""Truncation tests on a 20 MB text with the content to detect at the end. The insult and credential are synthetic."""

import pytest

from tallywise.llm.decontamination import find_contamination
from tallywise.llm.jaccard import cluster_near_duplicates
from tallywise.llm.language_model import score_texts
from tallywise.llm.restaurants import PitmanYor
from tallywise.llm.secrets import scan_secrets
from tallywise.llm.suffix_dedup import remove_repeats
from tallywise.llm.tokens import tokenise_into_pieces
from tallywise.llm.toxicity import fit_toxicity, score_toxicity
from tallywise.plans.bounded import local_table
from tallywise.plans.staging import materialise
from tests.llm.support import make_corpus, make_random_text

WORD_COUNT = 3_500_000
TEXT_SUFFIX = " you numbskull" * 5 + " password = madeupmadeup1"
SUFFIX_WORD_COUNT = len(TEXT_SUFFIX.split())


@pytest.fixture(scope="module")
def text():
    return make_random_text(0, WORD_COUNT) + TEXT_SUFFIX


@pytest.fixture(scope="module")
def documents(spark, text):
    return materialise(make_corpus(spark, [text]))


def test_counts_every_shingle(documents):
    suffix_shingles = {
        tuple(TEXT_SUFFIX.split()[start : start + 5])
        for start in range(SUFFIX_WORD_COUNT - 4)
    }
    assert [row.n_shingles for row in cluster_near_duplicates(documents).collect()] == [
        WORD_COUNT + len(suffix_shingles)
    ]


def test_detects_secret_at_end_of_text(documents, text):
    assert [
        (finding.kind, finding.end)
        for finding in scan_secrets(documents).first().findings
    ] == [("assign", len(text))]


def test_detects_toxicity_at_end_of_text(spark, documents):
    model = fit_toxicity(
        make_corpus(spark, []),
        local_table(spark, [], "doc_id long, toxic int"),
        ["numbskull"],
    )
    assert score_toxicity(documents, model).first().predicted == 1


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_detects_benchmark_item_at_end_of_text(spark, documents, broadcast_bytes):
    benchmark = local_table(
        spark, [("a", "password madeupmadeup1")], "item_id string, text string"
    )
    (row,) = find_contamination(
        documents, benchmark, broadcast_bytes=broadcast_bytes
    ).collect()
    assert (row.n_words, row.hit_words) == (
        WORD_COUNT + 12,
        [WORD_COUNT + 10, WORD_COUNT + 11],
    )


def test_scores_every_token(documents):
    (row,) = score_texts(documents, model=PitmanYor(burn_in=0, samples=1)).collect()
    assert (
        row.n_tokens
        == row.n_known
        == row.train_tokens
        == WORD_COUNT + SUFFIX_WORD_COUNT + 1
    )


def test_removes_prefix_repeated_at_end_of_text(spark, text):
    (row,) = (
        remove_repeats(make_corpus(spark, [text + text[:300]]))
        .select("spans")
        .collect()
    )
    assert row.spans == [(0, 300), (len(text), len(text) + 300)]


def test_token_chunks_are_contiguous(documents):
    starts, lengths = zip(
        *sorted(tokenise_into_pieces(documents).select("start", "length").collect())
    )
    assert starts == (0, *range(lengths[0], sum(lengths), 2048)) and set(
        lengths[1:]
    ) == {2048}
    assert sum(lengths) > 2 * WORD_COUNT
