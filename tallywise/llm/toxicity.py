"""Score documents for toxicity using a learnt lexicon, fuzzy matching and context windows.

Fitting runs three steps on a bounded sample of the labelled documents. First, words significantly associated with
the toxic label form the lexicon. Next, each term gets a weight per edit distance, since some terms are one edit away
from harmless words. Finally, a logistic regression maps a text's weighted lexicon hits to a probability.
Scoring is a single pass with no shuffle and reads only the text column.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64

from tallywise.errors import ConvergenceError, DataCheckError
from tallywise.functions.arrays import changes, segment_ids
from tallywise.llm.abuse_hits import (
    ContextWeights,
    LexiconHits,
    find_lexicon_hits,
    tokenise_texts,
)
from tallywise.llm.levenshtein import MAX_EDITS, FuzzyLexicon
from tallywise.llm.words import shingle_hashes, split_words, slice_text_batches
from tallywise.plans.blocks import as_lists, as_matrix, reduce_blocks
from tallywise.plans.bounded import byte_size, local_table
from tallywise.plans.staging import materialise_and_free_shuffle

DEFAULT_THRESHOLD = 0.7
# The lexicon is sent to every task, so fitting fails above this size. Terms are never dropped to stay under it.
MAX_LEXICON_BYTES = 8 << 20
EXAMPLES_PER_TASK = 4096
# Prior log-odds coefficients: intercept, strongest hit, log of total evidence, and log of evidence per 100 words.
PRIOR_COEFFICIENTS = (-4.5, 4.0, 2.0, 1.5)
# Prior weight of a match by edit distance, and the strength of that prior as a pseudo-count of documents.
PRIOR_EDIT_WEIGHTS = (1.0, 0.85, 0.7)
PRIOR_DOCUMENTS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based classifier. `weights[term, edits]` is the weight of one hit before applying its context factor."""

    terms: tuple[str, ...]
    weights: np.ndarray
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS
    context: ContextWeights = ContextWeights()

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty text scores the same as text with no hits."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = FuzzyLexicon(self.terms)
            for batch in slice_text_batches(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                hits = find_lexicon_hits(batch["text"], lexicon, self.context)
                yield pa.array(
                    _sigmoid(
                        _build_features(hits, self.weights[hits.term, hits.edits])
                        @ self.coefficients
                    )
                )

        return arrow_udf(score_batches, "double")(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 50_000,
    context: ContextWeights = ContextWeights(),
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents with a `toxic` label of 0 or 1, sampled by id hash.

    Null labels and ids are ignored, and an id with both labels is treated as toxic. Exact and near duplicates are
    approximately deduplicated; otherwise every rare word in a heavily duplicated toxic text would look abusive.
    `known_terms` are treated as abusive regardless of the labels, and are the only terms if there are no labels.
    Every word that the labels show to be abusive becomes a term, with no truncation by word length or term count.
    """
    examples = _examples(documents, labels, max_examples)
    term_strengths = _fit_term_strengths(examples) | dict.fromkeys(
        map(str.lower, known_terms), (1.0, 1.0)
    )
    terms = tuple(
        sorted(term_strengths, key=lambda term: (-term_strengths[term][0], term))
    )
    model = ToxicityModel(terms, np.zeros((0, MAX_EDITS + 1)), context=context)
    if not terms:
        return model
    strengths, loo_strengths = np.array([term_strengths[term] for term in terms]).T
    clean_counts, toxic_counts = _count_spellings(examples, model)
    model = replace(
        model,
        weights=strengths[:, None] * _estimate_edit_weights(toxic_counts, clean_counts),
    )
    # Use leave-one-out counts for toxic examples so that they are scored like unseen text.
    loo_weights = loo_strengths[:, None] * _estimate_edit_weights(
        np.maximum(toxic_counts - 1, 0), clean_counts
    )
    return replace(model, coefficients=_calibrate(examples, model, loo_weights))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least `threshold`) for every row.

    Duplicate rows and null ids are kept, other columns are ignored, and empty input returns no rows. Each text is
    scored in full by a single task.
    """
    scores = documents.select("doc_id", model.score().alias("score"))
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return documents.filter(model.score() < threshold)


def _examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return `toxic` and `text` for up to `limit` documents, deduplicated by label and MinHash signature."""
    sample = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            min_hashes = np.zeros(batch.num_rows, np.int64)
            text_idx, hashes = shingle_hashes(split_words(batch["text"]), 3)
            np.minimum.at(min_hashes, text_idx, -(hashes >> 1).astype(np.int64))
            yield batch.append_column("signature", pa.array(min_hashes))

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).join(broadcast(sample), "doc_id")
    hashed = texts.mapInArrow(
        add_signatures, "doc_id long, text string, toxic long, signature long"
    )
    one_per_id = hashed.groupBy("doc_id", "toxic").agg(
        F.min(struct("signature", "text")).alias("first")
    )
    deduplicated = one_per_id.groupBy("toxic", "first.signature").agg(
        F.min("first.text").alias("text")
    )
    return materialise_and_free_shuffle(
        deduplicated.drop("signature").coalesce(limit // EXAMPLES_PER_TASK + 1)
    )


def _fit_term_strengths(examples: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each term's strength and its leave-one-out strength (with one toxic document removed).

    Strength is the toxic fraction of the documents containing the term, multiplied by the true discovery rate: the
    fraction of words with the same counts that is not explained by chance.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, spellings, _ = tokenise_texts(batch["text"])
            keys = np.sort(
                spellings.indices.to_numpy().astype(np.int64) * batch.num_rows
                + segment_ids(words.counts)
            )
            word_idx, text_idx = np.divmod(keys[changes(keys)], batch.num_rows)
            toxic_counts = np.bincount(
                word_idx, batch["toxic"].to_numpy()[text_idx]
            ).astype(np.int64)
            distinct_words = spellings.dictionary.cast(pa.string())
            yield pa.record_batch(
                {
                    "word": distinct_words,
                    "n": np.bincount(word_idx),
                    "toxic": toxic_counts,
                }
            )

    by_word = examples.mapInArrow(
        count_words, "word string, n long, toxic long"
    ).groupBy("word")
    counts = materialise_and_free_shuffle(
        by_word.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).filter(
            "n > 1"
        )
    )
    base_rate = counts.selectExpr("try_divide(sum(toxic), sum(n))").first()[0]
    if not base_rate or base_rate == 1:
        return {}
    candidates = counts.filter(f"toxic > 1 AND toxic > {(1 + base_rate) / 2} * n")
    # Words are counted once per example, so the sample size bounds both collected histograms.
    doc_freq_hist = dict(counts.groupBy("n").count().collect())
    joint_hist = {
        (n, toxic): num_words
        for n, toxic, num_words in candidates.groupBy("n", "toxic").count().collect()
    }

    def compute_strength(n: int, toxic: int) -> float:
        log_binom = (
            math.lgamma(n + 1) - math.lgamma(toxic + 1) - math.lgamma(n - toxic + 1)
        )
        expected = doc_freq_hist.get(n, 1) * math.exp(
            log_binom
            + toxic * math.log(base_rate)
            + (n - toxic) * math.log(1 - base_rate)
        )
        true_discovery_rate = 1 - expected / joint_hist.get((n, toxic), 1)
        return (
            true_discovery_rate * toxic / (n + 1)
            if toxic > 1 and true_discovery_rate >= 0.5
            else 0.0
        )

    significant = local_table(
        counts.sparkSession,
        [pair for pair in joint_hist if compute_strength(*pair)],
        "n long, toxic long",
    )
    terms = candidates.join(significant, ["n", "toxic"]).select("word", "n", "toxic")
    if byte_size(terms) > MAX_LEXICON_BYTES:
        raise DataCheckError(
            "Too many words go with the toxic label for them to be a lexicon of abuse."
        )
    return {
        word: (compute_strength(n, toxic), compute_strength(n - 1, toxic - 1))
        for word, n, toxic in terms.collect()
    }


def _count_spellings(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Count documents by label, term and edit distance."""
    shape = (2, len(model.terms), MAX_EDITS + 1)
    lexicon = FuzzyLexicon(model.terms)

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(shape)
        for chunk in slice_text_batches([batch]):
            text_idx, term_idx, edits = np.unique(
                find_lexicon_hits(chunk["text"], lexicon, model.context)[:3], axis=1
            )
            np.add.at(counts, (chunk["toxic"].to_numpy()[text_idx], term_idx, edits), 1)
        return counts

    counts = reduce_blocks(examples, count_batch)
    return np.zeros(shape) if counts is None else counts


def _estimate_edit_weights(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Return 1 for exact matches and, for misspellings, the smoothed margin of toxic over clean documents."""
    weights = np.maximum(
        toxic - clean + PRIOR_DOCUMENTS * np.array(PRIOR_EDIT_WEIGHTS), 0
    ) / (toxic + clean + PRIOR_DOCUMENTS)
    weights[:, 0] = 1
    return weights


def _build_features(hits: LexiconHits, weights: np.ndarray) -> np.ndarray:
    evidence = weights * hits.factor
    num_texts = len(hits.word_counts)
    max_evidence = np.zeros(num_texts)
    total_evidence = np.bincount(hits.text, evidence, num_texts)
    np.maximum.at(max_evidence, hits.text, evidence)
    density = 100 * total_evidence / np.maximum(hits.word_counts, 100)
    return np.column_stack(
        (np.ones(num_texts), max_evidence, np.log1p(total_evidence), np.log1p(density))
    )


def _calibrate(
    examples: DataFrame, model: ToxicityModel, loo_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression on the bounded sample, with a unit-variance normal prior at `PRIOR_COEFFICIENTS`."""
    label_weights = np.stack((model.weights, loo_weights))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(model.terms)
        for batch in slice_text_batches(batches):
            hits = find_lexicon_hits(batch["text"], lexicon, model.context)
            features = _build_features(
                hits,
                label_weights[
                    batch["toxic"].to_numpy()[hits.text], hits.term, hits.edits
                ],
            )
            yield pa.record_batch(
                {"toxic": batch["toxic"], "features": as_lists(features)}
            )

    features_df = examples.mapInArrow(
        extract_features, "toxic long, features array<double>"
    )
    table = (
        features_df.groupBy("toxic", "features")
        .count()
        .orderBy("toxic", "features")
        .toArrow()
    )
    prior = coefficients = np.array(PRIOR_COEFFICIENTS)
    features = as_matrix(table["features"]).reshape(-1, len(prior))
    labels = table["toxic"].to_numpy()
    counts = table["count"].to_numpy()
    for _ in range(500):
        probs = _sigmoid(features @ coefficients)
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, features.T @ (counts * (labels - probs)) + prior - coefficients
        )
        coefficients = coefficients + step / max(1, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            return tuple(coefficients.tolist())
    raise ConvergenceError("The toxicity scores could not be calibrated.")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
