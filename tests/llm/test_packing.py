"""Tests for token chunking and sequence packing, checked against the tokenizer and a list-based bin packer."""

import math
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallywise.llm import queries, tokens
from tallywise.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from tallywise.llm.tokens import (
    DEFAULT_VOCABULARY,
    WordCachingEncoder,
    tokenise_into_pieces,
)
from tallywise.plans.bounded import local_table
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, make_random_text
from tests.support import load, to_pandas

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    " ",
    " ",
    "\x1c",
    "the",
    "'s",
    "é",
    "7",
    ".",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return WordCachingEncoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_text("utf-8")
    )


def reference_token_chunks(encoder, text, capacity):
    ids = np.array(
        [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    return [
        (max(end - capacity, 0), ids[max(end - capacity, 0) : end])
        for end in range(len(ids), 0, -capacity)
    ][::-1]


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join),
        max_size=5,
    )
)
@example(["\n\n", "the", "\n\n<|endoftext|>"])
@settings(deadline=None, max_examples=500)
def test_word_caching_encoder_matches_full_text_encoding(encoder, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "REMEMBERED_WORDS", 20)
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 4))
@settings(deadline=None)
def test_packer_uses_best_fit_bin_and_closes_fullest(lengths, open_bins):
    packer, remaining_capacities = BestFitPacker(20, open_bins), []
    for length in lengths:
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=20,
        )
        if best_fit < 20:
            remaining_capacities.remove(best_fit)
        remaining_capacities = sorted([*remaining_capacities, best_fit - length])[
            -open_bins:
        ]
        assert packer.place(length)[1] == 20 - best_fit


def test_report_packs_every_chunk_without_gaps(spark, medium, encoder):
    texts = [
        *load(medium, "documents").text,
        *EDGE_CASE_TEXTS,
        " a" * 2047,
        " a" * 2048,
        make_random_text(0, 20_000),
    ]
    actual = to_pandas(queries.packed_pieces(spark, make_corpus(spark, texts)))
    assert sorted(actual.iloc[:, :5].itertuples(index=False, name=None)) == [
        (doc_id, chunk_index, start, len(ids), zlib.crc32(ids))
        for doc_id, text in enumerate(texts)
        for chunk_index, (start, ids) in enumerate(
            reference_token_chunks(encoder, text, 2048)
        )
    ]
    actual = actual.sort_values("offset")
    end_offsets = actual.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == actual.offset + actual.length
    ).all() and end_offsets.max() == 2048
    assert actual.sequence_id.nunique() <= 1.01 * math.ceil(actual.length.sum() / 2048)


def test_multi_stream_packing_includes_every_token_exactly_once(spark, encoder):
    texts = [make_random_text(seed % 7, seed % 40) for seed in range(90)]
    chunks_df = tokenise_into_pieces(
        make_corpus(spark, texts, [None] * 30 + [1] * 60), capacity=32
    )
    actual = []
    for row in assemble_sequences(
        pack_pieces(chunks_df, 32, open_bins=3, stream_pieces=40)
    ).collect():
        assert len(row.ids) == 4 * sum(chunk.length for chunk in row.pieces) <= 4 * 32
        actual += [
            bytes(row.ids[4 * chunk.offset :][: 4 * chunk.length])
            for chunk in row.pieces
        ]
    assert sorted(actual) == sorted(
        ids.tobytes()
        for text in texts
        for _, ids in reference_token_chunks(encoder, text, 32)
    )


def test_handles_null_length_and_conflicting_columns_and_rejects_oversized_chunk(spark):
    chunks_df = local_table(
        spark,
        [(n, "x", "y") for n in (5, None, 3)],
        "length long, offset string, sequence_id string",
    )
    packed_df = pack_pieces(chunks_df, capacity=10)
    assert packed_df.dtypes == [
        ("length", "bigint"),
        ("sequence_id", "bigint"),
        ("offset", "bigint"),
    ]
    assert [tuple(row) for row in packed_df.orderBy("offset").collect()] == [
        (5, 0, 0),
        (3, 0, 5),
        (None, 0, 8),
    ]
    with pytest.raises(PythonException, match="cannot go into a sequence of 4"):
        pack_pieces(chunks_df, capacity=4).collect()


def test_handles_empty_corpus_and_rejects_non_byte_level_vocabulary(spark):
    assert queries.packed_pieces(spark, make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        tokenise_into_pieces(
            make_corpus(spark, []),
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
