"""Score texts with a hierarchical Pitman-Yor n-gram model trained on the corpus itself (Teh 2006).

The model contains every n-gram of every training document, and no part of it is collected or broadcast. Text blocks
request the counts of their distinct n-grams from the shards, the shards sample seating arrangements for the repeated
n-grams, and each block then receives the samples its texts need. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tallywise.functions.arrays import (
    lengths_to_offsets,
    distinct,
    concat_ranges,
    splitmix64,
)
from tallywise.llm.parcels import (
    TEXTS_KIND,
    Inbox,
    ParcelBatch,
    PartitionSizing,
    partition_by_shard,
    apply_to_shards,
    exchange_parcels,
    map_blocks,
    filter_by_kind,
    make_parcel,
    shard_of,
    build_text_blocks,
    total_size,
)
from tallywise.llm.restaurants import ROOT, PitmanYor, sample_seatings
from tallywise.llm.words import extend_hashes, split_words
from tallywise.plans.staging import materialise_and_free_shuffle

# Shards retain only repeated n-grams after counting, and every Gibbs step has a per-shard overhead.
DEFAULT_SIZING = PartitionSizing(shard_bytes=16 << 20)
_END_TOKEN = ROOT + 1
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    documents: DataFrame,
    train_filter: Column | None = None,
    model: PitmanYor = PitmanYor(),
    sizing: PartitionSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Train on the rows where `train_filter` is true (all rows by default) and score every row.

    Texts are lower-cased (A-Z only), split on ASCII whitespace and followed by an end token, which also serves as the
    context of a first word. A null or empty text consists of the end token only. Every row, including duplicates and
    rows with null ids, gets:

    - `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and `train_tokens`;
    - `base_score`, the log10 probability under a unigram model with add-0.5 smoothing and one unknown word;
    - `score`, the log10 probability with each token's prediction averaged over the sampled seatings;
    - `perplexity` per token, derived from `score`.

    With no training rows, every token is unknown and both scores are 0. Empty input returns no rows, and extra columns
    are ignored. Sampling depends on the seed and the corpus, not on row order, partitioning or `sizing`. A text is
    never split across tasks, so its task needs about 30 times the text's size in memory.
    """
    train_flag = lit(1) if train_filter is None else when(train_filter, 1).otherwise(0)
    texts = documents.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        train_flag.alias("trains"),
    )
    blocks, shards = build_text_blocks(texts, sizing, _tokenise)
    count_parcels = materialise_and_free_shuffle(
        exchange_parcels(
            _count, map_blocks(partial(_send_ngram_counts, model.order, shards), blocks)
        )
    )
    totals = filter_by_kind(count_parcels, "totals")
    ngrams = filter_by_kind(count_parcels, "grams")
    vocab_size = total_size(count_parcels)
    links = exchange_parcels(
        partial(_send_ngram_links, model.order, shards), blocks, totals
    )
    samples = sample_seatings(ngrams, links, model, shards, 1 / (vocab_size + 1))
    responses = exchange_parcels(
        partial(_answer_ngram_lookups, model),
        filter_by_kind(count_parcels, "askers"),
        samples,
    )
    scores = apply_to_shards(
        lambda _, inbox: _score(model, vocab_size, inbox),
        _SCORES_SCHEMA,
        blocks,
        totals,
        responses,
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


class NgramLevel(NamedTuple):
    """A block's distinct n-grams of one length, sorted by key. `ending` indexes the n-gram that ends at each token.

    `context` and `parent` are indices into the previous level. `context` is -1 where too few tokens precede.
    """

    keys: np.ndarray
    context: np.ndarray
    parent: np.ndarray
    ending: np.ndarray


def _tokenise(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    vocabulary, _, tokens = distinct(
        np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
    )
    return {"vocabulary": vocabulary, "tokens": tokens, "lengths": words.counts + 1}


def _build_ngram_levels(block: SimpleNamespace, order: int) -> list[NgramLevel]:
    """Build the levels for n-gram lengths 0 to `order`. The previous text's end token doubles as a start token."""
    root_indices = np.zeros(len(block.tokens), np.intp)
    levels = [
        NgramLevel(
            np.array([ROOT], np.uint64),
            root_indices[:1],
            root_indices[:1],
            root_indices,
        ),
        NgramLevel(
            block.vocabulary,
            root_indices[: len(block.vocabulary)],
            root_indices[: len(block.vocabulary)],
            block.tokens,
        ),
    ]
    hashes = token_hashes = block.vocabulary[block.tokens]
    for length in range(2, order + 1):
        incomplete_positions = concat_ranges(
            lengths_to_offsets(block.lengths)[:-1],
            np.minimum(block.lengths, length - 2),
        )
        placeholders = splitmix64(~hashes[incomplete_positions])
        hashes = extend_hashes(np.roll(hashes, 1), token_hashes)
        hashes[incomplete_positions] = placeholders
        keys, first_indices, ending = distinct(hashes)
        prev_ending = levels[-1].ending
        packed_indices = (np.roll(prev_ending, 1) << 32 | prev_ending).take(
            first_indices
        )
        levels.append(
            NgramLevel(keys, packed_indices >> 32, packed_indices & 0xFFFFFFFF, ending)
        )
        levels[-1].context[ending[incomplete_positions]] = -1
    return levels


def _has_state(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (counts > 1) | (keys == ROOT)


def _send_ngram_counts(
    order: int, shards: int, block: SimpleNamespace
) -> Iterator[ParcelBatch]:
    levels = _build_ngram_levels(block, order)
    train_mask = np.repeat(block.trains.to_numpy() == 1, block.lengths)
    keys = np.concatenate([level.keys for level in levels])
    counts = [
        np.bincount(level.ending[train_mask], minlength=len(level.keys))
        * (level.context >= 0)
        for level in levels
    ]
    lengths = np.arange(order + 1, dtype=np.int8).repeat(
        [len(level.keys) for level in levels]
    )
    return partition_by_shard(
        "asked",
        shard_of(keys, shards),
        key=keys,
        count=np.concatenate(counts),
        level=lengths,
    )


def _count(shard: int, inbox: Inbox) -> Iterator[ParcelBatch]:
    """Sum the counts, pick one block to send each repeated n-gram's links, and record which blocks requested it."""
    requests = inbox["asked"]
    keys, first_indices, inverse = distinct(requests.key)
    counts = np.bincount(inverse, requests.count).astype(np.int64)
    has_state = _has_state(keys, counts)
    totals = counts[inverse]
    sends_links = np.zeros(len(inverse), bool)
    sends_links[first_indices[has_state]] = True
    yield from partition_by_shard(
        "totals",
        requests.sender,
        count=totals,
        describes=sends_links,
        level=requests.level,
    )
    yield make_parcel(
        "vocabulary",
        shard,
        np.count_nonzero((requests.level[first_indices] == 1) & (counts > 0)),
    )
    if has_state.any():
        needs_state = _has_state(requests.key, totals)
        state_ranks = np.cumsum(has_state, dtype=np.uint64)
        yield make_parcel(
            "grams",
            shard,
            key=keys[has_state],
            count=counts[has_state],
            level=requests.level[first_indices[has_state]],
        )
        yield make_parcel(
            "askers",
            shard,
            block=requests.sender[needs_state],
            gram=state_ranks[inverse[needs_state]] - 1,
        )


def _send_ngram_links(
    order: int, shards: int, _: int, inbox: Inbox
) -> Iterator[ParcelBatch]:
    totals = inbox["totals"]
    for length, (prev_level, level) in enumerate(
        pairwise((levels := _build_ngram_levels(inbox[TEXTS_KIND], order))[:1] + levels)
    ):
        assigned = np.flatnonzero(totals.describes[totals.level == length])
        prev_keys = prev_level.keys.view(np.int64)
        link_columns = {
            "context": prev_keys[level.context[assigned]],
            "parent": prev_keys[level.parent[assigned]],
        }
        yield from partition_by_shard(
            "links",
            shard_of(level.keys[assigned], shards),
            key=level.keys[assigned],
            **link_columns,
        )


def _answer_ngram_lookups(
    model: PitmanYor, _: int, inbox: Inbox
) -> Iterator[ParcelBatch]:
    requests = inbox["askers"]
    summed_tables = inbox["summed_tables"].tables
    tables = summed_tables[requests.gram]
    yield from partition_by_shard(
        "summed_tables", requests.block[tables > 0], tables=tables[tables > 0]
    )
    lower_order_indices = np.cumsum(summed_tables == 0)[requests.gram[tables == 0]] - 1
    yield from partition_by_shard(
        "seatings",
        requests.block[tables == 0],
        seating=inbox["seatings"].seating[lower_order_indices],
    )


def _score(model: PitmanYor, vocab_size: int, inbox: Inbox) -> pa.Table:
    block, totals = inbox[TEXTS_KIND], inbox["totals"]
    levels = _build_ngram_levels(block, model.order)
    counts = [totals.count[totals.level == length] for length in range(model.order + 1)]
    seating_levels = totals.level[
        ((totals.count > 1) | (totals.level == 0)) & (totals.level < model.order)
    ]

    def get_seating_stats(length: int) -> np.ndarray:
        """Return the four seating statistics per sample and n-gram, padded with an empty restaurant at the end."""
        stats = np.tile(np.append(counts[length], 0.0), (4, model.samples, 1))
        sampled = np.flatnonzero(_has_state(levels[length].keys, counts[length]))
        stats[:, :, sampled] = inbox["seatings"].seating[seating_levels == length].T
        return stats

    probs = np.full((model.samples, 1), 1 / (vocab_size + 1))
    context_stats = get_seating_stats(0)[2:]
    for length, level in enumerate(levels[1:], 1):
        normaliser = 1 / (model.strength + context_stats[0])
        backoff_weights = normaliser * (
            model.strength + model.discount * context_stats[1]
        )
        if length < model.order:
            customers, tables, *context_stats = get_seating_stats(length)
            discounted_probs = (customers - model.discount * tables)[
                :, :-1
            ] * normaliser.take(level.context, 1)
        else:
            tables = counts[length].astype(np.float64)
            if "summed_tables" in inbox:
                tables[tables > 1] = inbox["summed_tables"].tables / model.samples
            discounted_probs = (counts[length] - model.discount * tables) * normaliser[
                0
            ].take(level.context)
        probs = probs.take(level.parent, 1)
        probs *= backoff_weights.take(level.context, 1)
        probs += discounted_probs

    def sum_per_text(values: np.ndarray, level: NgramLevel) -> np.ndarray:
        return np.add.reduceat(
            values[level.ending], lengths_to_offsets(block.lengths)[:-1]
        )

    return pa.table(
        {
            "doc_id": block.doc_id,
            "n_tokens": block.lengths,
            "n_known": sum_per_text(counts[1] > 0, levels[1]),
            "train_tokens": counts[0].repeat(len(block.lengths)),
            "base_score": sum_per_text(
                np.log10((counts[1] + 0.5) / (counts[0] + 0.5 * (vocab_size + 1))),
                levels[1],
            ),
            "score": sum_per_text(np.log10(probs.mean(axis=0)), levels[-1]),
        }
    )
