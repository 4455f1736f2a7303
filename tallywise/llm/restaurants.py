"""A sharded hierarchical Chinese restaurant process and its Gibbs sampler.

Every n-gram is a dish in the restaurant of its *context* (the n-gram without its last word), and each of its tables
is a customer of its *parent* (the n-gram without its first word). It is also the restaurant of the n-grams that
extend it. The empty n-gram, `ROOT`, is the unigram restaurant and holds the uniform base distribution.

An n-gram that occurs once always has one customer at one table, so only repeated n-grams need sampler state. They
are hash-partitioned across shards, which spreads out even the restaurant of the most frequent word. In each step, a
shard resamples its table counts, sends aggregated counts to the shards that own the contexts and parents, and sends
its subscribers the rates and probabilities they need for the next step. Every random draw is seeded by its n-gram,
so the samples do not depend on the number of shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame

from tallywise.functions.arrays import argsort_keys, distinct
from tallywise.llm.keyed_draws import Draws
from tallywise.llm.parcels import (
    Inbox,
    ParcelBatch,
    partition_by_shard,
    exchange_parcels,
    filter_by_kind,
    make_parcel,
    shard_of,
)
from tallywise.llm.seating import sample_table_counts
from tallywise.plans.staging import materialise_and_free_shuffle

ROOT = 0
STEPS_PER_CHECKPOINT = 6
_NO_SUBSCRIBERS = SimpleNamespace(
    home=np.zeros(0, np.int64), gram=np.zeros(0, np.uint64)
)


@dataclass(frozen=True)
class PitmanYor:
    """Model settings: maximum n-gram order, prior of every restaurant, burn-in steps and number of samples."""

    order: int = 2
    discount: float = 0.8
    strength: float = 5.0
    burn_in: int = 7
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and min(self.order, self.samples) > 0
        ):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength, order and samples above 0."
            )


def sample_seatings(
    ngrams: DataFrame, links: DataFrame, model: PitmanYor, shards: int, base: float
) -> DataFrame:
    """Run the Gibbs sampler and return each shard's samples.

    `ngrams` holds the keys, counts and levels of the n-grams, and `links` holds their contexts and parents.

    Predictions are linear in the table counts of the highest-order n-grams, so `summed_tables` is sufficient for
    those. For lower orders, `seatings` holds each sample's customer and table counts, as a dish and as a restaurant.
    """
    initialised = exchange_parcels(partial(_init_shard, shards), ngrams, links)
    static_state = materialise_and_free_shuffle(
        exchange_parcels(
            partial(_register_subscribers, model.order), ngrams, initialised
        )
    )
    messages = []
    num_steps = model.burn_in + model.samples + model.order
    for step in range(num_steps):
        outgoing = exchange_parcels(
            partial(_run_gibbs_step, model, base, step), static_state, *messages
        )
        messages = [
            (
                materialise_and_free_shuffle(outgoing)
                if (step + 1) % STEPS_PER_CHECKPOINT == 0 and step + 1 < num_steps
                else outgoing
            )
        ]
    return materialise_and_free_shuffle(
        filter_by_kind(messages[0], "summed_tables", "seatings")
    )


def _init_shard(shards: int, shard: int, inbox: Inbox) -> Iterator[ParcelBatch]:
    """Index the contexts and parents that this shard depends on, and subscribe to updates from their shards."""
    ngrams, links = inbox["grams"], inbox["links"]
    order = argsort_keys(links.key)
    keys, _, slots = distinct(
        np.concatenate((links.context[order], links.parent[order])).view(np.uint64)
    )
    context, parent = slots.reshape(2, -1)
    seed = ngrams.key.astype(np.uint32)
    yield make_parcel(
        "dishes",
        shard,
        seed=seed,
        count=ngrams.count,
        level=ngrams.level,
        context=context,
        parent=parent,
    )
    yield make_parcel("slots", shard, home=shard_of(keys, shards))
    yield from partition_by_shard("requests", shard_of(keys, shards), key=keys)


def _register_subscribers(
    order: int, shard: int, inbox: Inbox
) -> Iterator[ParcelBatch]:
    for kind in ("dishes", "slots"):
        yield make_parcel(
            kind,
            shard,
            **{
                name: column
                for name, column in vars(inbox[kind]).items()
                if name != "sender"
            },
        )
    if requests := inbox.get("requests"):
        ngram_indices = np.searchsorted(
            inbox["grams"].key[inbox["grams"].level < order], requests.key
        ).astype(np.uint64)
        yield make_parcel("listeners", shard, home=requests.sender, gram=ngram_indices)


def _run_gibbs_step(
    model: PitmanYor, base: float, step: int, shard: int, inbox: Inbox
) -> Iterator[ParcelBatch]:
    """Run one Gibbs step. Counts are reported as deficits from the occurrence counts, so singletons need no report."""
    dishes = inbox["dishes"]
    slots = inbox["slots"]
    subscribers = inbox.get("listeners", _NO_SUBSCRIBERS)
    draws = Draws(dishes.seed).branch(model.seed, step)
    lower_order = np.flatnonzero(dishes.level < model.order)
    reported_deficits = (
        inbox["reports"].shortfalls
        if "reports" in inbox
        else np.zeros((len(subscribers.gram), 3))
    )
    total_deficits = [
        np.bincount(subscribers.gram.view(np.int64), column, len(lower_order))
        for column in reported_deficits.T
    ]
    customers = dishes.count.copy()
    customers[lower_order], total_customers, total_tables = customers[
        lower_order
    ] - np.array(total_deficits, np.int64)

    rates, normalisers, probabilities = (
        inbox["news"].values.T.copy() if step else np.ones((3, len(slots.home)))
    )
    table_weight = rates[dishes.context] * probabilities[dishes.parent]
    tables = sample_table_counts(
        customers, table_weight, model.discount, draws.branch(0)
    )
    # Updates propagate from the root one level per step. Until they arrive, use the prior's expected table growth.
    tables[dishes.level > step] = np.ceil(
        customers[dishes.level > step] ** model.discount
    )
    tables[dishes.level == 0] = customers[dishes.level == 0] = dishes.count[
        dishes.level == 0
    ]

    contributions = (
        (dishes.parent, tables),
        (dishes.context, customers),
        (dishes.context, tables),
    )
    deficits = np.column_stack(
        [
            np.bincount(slot, dishes.count - counts, len(slots.home))
            for slot, counts in contributions
        ]
    )
    yield from partition_by_shard(
        "reports",
        slots.home,
        shortfalls=deficits.astype(np.min_scalar_type(int(deficits.max()))),
    )

    level = dishes.level[lower_order].astype(int)
    customers = customers[lower_order]
    dish_tables = tables[lower_order]
    rate = model.discount * draws[lower_order].branch(1).gamma(
        model.strength / model.discount + total_tables
    )
    normaliser = (level < model.order - 1) / (model.strength + total_customers)
    mass = (
        draws[lower_order].branch(2).gamma(customers - model.discount * dish_tables)
        + table_weight[lower_order]
    )
    values = np.column_stack(
        (
            rate,
            normaliser,
            np.where(level, mass * normalisers[dishes.context[lower_order]], base),
        )
    )
    yield from partition_by_shard(
        "news",
        subscribers.home,
        values=values.astype(np.float32).take(subscribers.gram.view(np.int64), 0),
    )

    if (sampling_step := step - model.burn_in) >= 0:
        # A level's customers are the previous step's tables one level up, so each level is recorded at a step offset.
        table_sums = inbox["summed_tables"].tables if sampling_step else 0
        should_accumulate = (dishes.level == model.order) & (
            sampling_step < model.samples
        )
        yield make_parcel(
            "summed_tables", shard, tables=table_sums + tables * should_accumulate
        )
        seatings = (
            inbox["seatings"].seating
            if sampling_step
            else np.zeros((len(lower_order), model.samples, 4), np.int64)
        )
        sample_index = sampling_step - model.order + level
        to_record = np.flatnonzero((sample_index >= 0) & (sample_index < model.samples))
        seatings[to_record, sample_index[to_record]] = np.column_stack(
            (customers, dish_tables, total_customers, total_tables)
        )[to_record]
        yield make_parcel("seatings", shard, seating=seatings)
