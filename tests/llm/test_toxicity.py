"""Test fuzzy matching against reference edit distance and scoring on held-out data. The insults are synthetic."""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywise.llm import queries, toxicity
from tallywise.llm.levenshtein import FuzzyLexicon, allowed_edits
from tallywise.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tallywise.plans.bounded import local_table
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, make_random_text
from tests.support import assert_same_rows, load, pairwise_auc, to_pandas


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def make_labels(spark, rows):
    return local_table(spark, rows, "doc_id long, toxic int")


@given(
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=8),
    st.lists(st.text("abéz", max_size=11)),
)
@settings(deadline=None, max_examples=300)
def test_fuzzy_lexicon_matches_nearest_term(terms, words):
    words += [
        variant
        for term in terms
        for variant in (term[2:], f"z{term[1:]}", f"{term[:3]}zz{term[3:]}")
    ]
    matches = FuzzyLexicon(terms).match(pa.array(words, pa.string()))
    for word, term_index, edits in zip(words, *matches):
        candidates = [(edit_distance(word, term), n) for n, term in enumerate(terms)]
        allowed = [
            pair for pair in candidates if pair[0] <= allowed_edits(terms[pair[1]])
        ]
        assert (edits, term_index) == min(allowed, default=(0, -1))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where every fifth text has an insult and one of those has 30 copies with a harmless word added."""
    insults = ("numbskull", "dölt")
    texts = [
        f"{make_random_text(n, 30, 300)} {insults[n % 2] * (n % 5 == 0)} {make_random_text(-n, 30, 300)}"
        for n in range(300)
    ]
    texts += [f"{texts[0]} teapot"] * 30
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(330)]
    return fit_toxicity(
        make_corpus(spark, texts),
        make_labels(spark, [*labels, (None, 1), (1, None), (5, 1)]),
    )


def test_duplicates_do_not_bias_lexicon(model):
    assert set(model.terms) == {"numbskull", "dölt"}


def test_flags_misspellings_but_not_quotations(spark, model):
    cases = {
        "what a NUMBSKULL!": 1,
        "such a DÖLT": 1,
        "you numbsku11": 1,
        "you d*lt": 1,
        "you numbskull word": 1,
        "said you numbskull": 1,
        "numbskull slur said": 1,
        "it's a numbskull, isn't it": 1,
        '"fine" numbskull "fine"': 1,
        'the sign read "go away, numbskull" in red': 0,
        "they said “you numbskull” and left": 0,
        "il a dit «tu es un numbskull» hier": 0,
        "a numb hand and a skull": 0,
        make_random_text(0, 50_000) + " you numbskull dölt" * 5: 1,
    } | dict.fromkeys(EDGE_CASE_TEXTS, 0)
    rows = score_toxicity(make_corpus(spark, list(cases)), model).collect()
    assert [row.predicted for row in rows] == list(cases.values()) and all(
        0 <= row.score <= 1 for row in rows
    )


def brute_force_score(text, model):
    """Compute a reference score, assuming single spaces between words and quotes only at word boundaries."""
    tokens = text.split()
    context = model.context
    evidence = []
    words = [token.strip('"') for token in tokens]
    for pos, word in enumerate(words):
        candidates = [
            (edit_distance(word, term), term_index)
            for term_index, term in enumerate(model.terms)
        ]
        for edits, term_index in sorted(
            pair
            for pair in candidates
            if pair[0] <= allowed_edits(model.terms[pair[1]])
        )[:1]:
            start, stop = max(pos - context.window, 0), pos + context.window + 1
            before = " ".join(["", *tokens[start : pos + 1]]).rstrip('"')
            after = " ".join(tokens[pos:stop]).lstrip('"')
            quoted = (
                before.rpartition('"')[0].endswith(" ")
                and '"' in after
                and after[after.index('"') - 1] != " "
            )
            cues = words[start if quoted else max(pos - context.lead, 0) : pos]
            factor = context.quoted**quoted * context.reported ** any(
                cue in context.reporting_words for cue in cues
            )
            addressed = not quoted and any(
                cue in context.second_person for cue in words[start:stop]
            )
            evidence.append(
                model.weights[term_index, edits]
                * (context.addressed if addressed else factor)
            )
    density = 100 * sum(evidence) / max(len(words), 100)
    features = (
        1,
        max(evidence, default=0),
        math.log1p(sum(evidence)),
        math.log1p(density),
    )
    return 1 / (1 + math.exp(-math.sumprod(features, model.coefficients)))


def test_scores_match_brute_force(spark, model):
    rng = random.Random(0)
    words = [
        "numbskull",
        "numskul",
        "dölt",
        "dolt",
        "you",
        "said",
        *"abcdefghijklmnopq",
    ]
    templates = ["{}"] * 12 + ['"{}', '{}"', '"{}"']
    texts = [
        " ".join(rng.choice(templates).format(rng.choice(words)) for _ in range(n))
        for n in range(150)
    ]
    scores_df = score_toxicity(make_corpus(spark, texts), model)
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [brute_force_score(text, model) for text in texts]
    )
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


def test_keeps_all_terms_and_limits_training_examples(spark):
    insults = [*(f"q{n}" for n in range(6000)), "x" * 60]
    texts = [
        " ".join(
            random.Random(n).sample(insults, len(insults))
            if n < 4
            else [make_random_text(n, 9000)]
        )
        for n in range(60)
    ]
    documents = make_corpus(spark, texts)
    labels = make_labels(spark, [(n, int(n < 4)) for n in range(60)])
    assert set(
        toxicity._fit_term_strengths(toxicity._examples(documents, labels, 60))
    ) == set(insults)
    assert toxicity._examples(documents, labels, 7).count() == 7


def test_uses_only_known_terms_without_labels(spark):
    documents = make_corpus(
        spark, ["you numbskul", "fine", "fine", None], [1, 2, 2, None]
    )
    filtered_df = drop_toxic(
        documents,
        fit_toxicity(documents, make_labels(spark, []), known_terms=["Numbskull"]),
    )
    assert filtered_df.columns == documents.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [2, 2, None]


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    scores = to_pandas(queries.toxicity_scores(spark, medium))
    labels = load(medium, "labels")
    holdout = scores[scores.held_out].merge(labels, on="doc_id")
    assert (
        pairwise_auc(holdout.toxic, holdout.score) > 0.85
        and (holdout.predicted == holdout.toxic).mean() > 0.93
    )
    labels.loc[labels.doc_id.isin(holdout.doc_id), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    load(medium, "documents").to_parquet(tmp_path / "documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores)
