"""Tests for word tokenisation and batched shuffles."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywise.llm.parcels import (
    TEXTS_KIND,
    partition_by_shard,
    apply_to_shards,
    exchange_parcels,
    map_blocks,
    build_text_blocks,
)
from tallywise.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TINY_SIZING,
    make_corpus,
    make_random_text,
    tokenise_words,
)


@given(st.lists(st.none() | st.text("aA é\n\x00😀", max_size=40), max_size=6))
@settings(deadline=None)
def test_words_and_hashes_are_consistent_with_reference_tokeniser(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in tokenise_words(text)]
    assert words.spellings().to_pylist() == expected and list(words.counts) == [
        len(tokenise_words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_responses_preserve_request_order(spark):
    texts = [make_random_text(seed, seed * 9) for seed in range(40)] + EDGE_CASE_TEXTS
    blocks, num_shards = build_text_blocks(
        make_corpus(spark, texts).select("doc_id", "text"), TINY_SIZING
    )

    def build_requests(block):
        ids = np.sort(block.doc_id.to_numpy())
        return partition_by_shard("ids", ids // 10, value=ids)

    def negate(_, inputs):
        return partition_by_shard(
            "negated", inputs["ids"].sender, value=-inputs["ids"].value
        )

    def pair_with_responses(_, inputs):
        return pa.table(
            {
                "asked": inputs[TEXTS_KIND].doc_id.sort(),
                "answer": inputs["negated"].value,
            }
        )

    rows = apply_to_shards(
        pair_with_responses,
        "asked long, answer long",
        blocks,
        exchange_parcels(negate, map_blocks(build_requests, blocks)),
    ).collect()
    assert (
        num_shards > 1
        and blocks.count() > 5
        and sorted(map(tuple, rows)) == [(n, -n) for n in range(len(texts))]
    )
