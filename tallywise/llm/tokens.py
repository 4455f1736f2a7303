"""Tokenise documents and split the token ids into chunks that fit a training sequence."""

import codecs
import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallywise.functions.arrays import lengths_to_offsets, segment_ids, concat_ranges
from tallywise.llm.words import (
    byte_class,
    flatten,
    byte_class_mask,
    slice_text_batches,
    unflatten,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
PIECES = "doc_id long, piece int, start long, length long, ids binary"
SLICE_BYTES = 2 << 20
REMEMBERED_WORDS = 1 << 20

# Bytes that cannot start a special token or a UTF-8 whitespace character.
_STARTS_TEXT = byte_class(rb"[^<\x09-\x0D\x1C-\x20\xC2\xE1-\xE3]")
_LETTERS = byte_class(rb"[A-Za-z]")
_STOPS = byte_class(rb"[.,]")
# Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = (
    bytes(range(256))
    .decode("latin-1")
    .translate(dict(zip(_HIDDEN_BYTES, range(0x100, 0x200))))
)


def tokenise_into_pieces(
    documents: DataFrame,
    vocabulary: str | os.PathLike | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise documents and return `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32) per chunk.

    `end_id` is appended to each document's tokens, so a null or empty text yields only that id. Documents longer
    than `capacity` ids are split, and only the first chunk may be shorter than `capacity`. Duplicate rows and null
    ids are processed like any other row, other columns are ignored, and empty input returns no rows. Each text is
    tokenised in full by a single task. `vocabulary` is the path to a byte-level BPE file for the tokenizers library
    and defaults to `DEFAULT_VOCABULARY` in TOKENIZER_DIR.
    """
    definition = Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")
    _require_byte_level(json.loads(definition))
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers keep their copy of a broadcast value, so storing the encoder there reuses its cache across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = WordCachingEncoder(
                broadcast.value["definition"]
            )
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            packed = unflatten(
                np.insert(ids, offsets[1:], end_id).astype("<u4"),
                4 * lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": packed.cast(pa.binary()),
                }
            )

    return documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenise_batches, PIECES
    )


class WordCachingEncoder:
    """Tokenizer wrapper that produces identical token ids but encodes each distinct word only once.

    Byte-level BPE splits text into pre-tokens and never merges across them, so it is safe to split at their
    boundaries. Token ids are cached by word, for up to `REMEMBERED_WORDS` words.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = pa.array([], pa.large_binary())
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten(texts)
        splits = _safe_split_points(data, text_offsets)
        dict_encoded = unflatten(data, splits).dictionary_encode()
        words = dict_encoded.dictionary
        word_idx = dict_encoded.indices.to_numpy()
        # Look up the cached words in this batch's words, not the reverse, to build the smaller hash table.
        batch_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.words) + np.arange(len(misses))
        new_ids, new_lengths = self._tokenize(words.take(misses))
        ids = np.concatenate((self.ids, new_ids))
        offsets = np.append(self.bounds, len(self.ids) + new_lengths.cumsum())
        if len(self.words) < REMEMBERED_WORDS and len(ids) < 8 * REMEMBERED_WORDS:
            self.words, self.ids, self.bounds = (
                pa.concat_arrays([self.words, words.take(misses)]),
                ids,
                offsets,
            )
        lengths = offsets[cache_idx + 1] - offsets[cache_idx]
        counts = lengths[word_idx]
        token_ids = ids[concat_ranges(offsets[cache_idx], lengths)]
        return (
            token_ids[concat_ranges(lengths_to_offsets(lengths)[word_idx], counts)],
            lengths_to_offsets(counts)[np.searchsorted(splits, text_offsets)],
        )

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word.

        A run of Latin letters is a single pre-token, so it is passed directly to the BPE model.
        """
        data, offsets = flatten(words)
        printable = codecs.charmap_decode(data, "strict", _BYTE_ALPHABET)[0]
        latin_mask = pc.match_substring_regex(
            words.cast(pa.large_string()), "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
        )
        bpe_tokenize = self.tokenizer.model.tokenize
        encode = self.tokenizer.encode
        ids, ends = [], [0]
        for (start, end), is_latin in zip(
            pairwise(offsets.tolist()), np.asarray(latin_mask).tolist()
        ):
            if is_latin:
                ids += [token.id for token in bpe_tokenize(printable[start:end])]
            else:
                ids += encode(data[start:end].decode(), add_special_tokens=False).ids
            ends.append(len(ids))
        return np.array(ids, np.uint32), np.diff(ends)


def _safe_split_points(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the byte offsets within texts that are guaranteed pre-token boundaries.

    It is safe to split before the last space or newline preceding other text, after such a newline, and between an
    ASCII letter and a full stop or comma.
    """
    byte_values = np.frombuffer(data, np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    precedes_text = byte_class_mask(data, _STARTS_TEXT)[1:] & ~is_split[1:-1]
    newlines = (byte_values[:-1] == ord("\n")) & precedes_text
    is_split[:-2] |= newlines | (byte_values[:-1] == ord(" ")) & precedes_text
    is_split[1:-1] |= (
        newlines
        | byte_class_mask(data, _LETTERS)[:-1] & byte_class_mask(data, _STOPS)[1:]
    )
    return np.flatnonzero(is_split)


def _require_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = pre_tokenizer.get("add_prefix_space") or any(
        definition[step] for step in ("normalizer", "truncation")
    )
    special_tokens_supported = all(
        re.fullmatch(r"<[^\s.,]+", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    if (
        not splits_words
        or alters_text
        or definition["padding"]
        or not special_tokens_supported
    ):
        raise ValueError(
            "The vocabulary must be a byte-level BPE that neither alters nor pads its input."
        )
