"""Vectorised tokenisation and word hashing for Arrow text columns, without creating a Python object per word."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywise.functions.arrays import (
    segment_ids,
    batch_slices,
    concat_ranges,
    splitmix64,
)

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps the bytes of a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([code]))) for code in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.translate(table), bool)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about `max_bytes` of `text` and under `SLICE_ROWS` rows, to bound a kernel's scratch memory."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + max_bytes // SLICE_ROWS
            + 1
        )
        for chunk in batch_slices(row_sizes, max_bytes):
            yield batch[chunk]
            pa.default_memory_pool().release_unused()


def flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    _, offsets_buffer, data = (
        texts := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unflatten(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Tokenised texts, stored as byte offsets into `data`. Text i has the words from `bounds[i]` to `bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        words_and_gaps = unflatten(
            self.data,
            np.append(np.column_stack((self.starts, self.ends)), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        lengths = self.ends - self.starts
        sums = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_chunks = (
            uint64_view[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            sums,
            word_idx,
            splitmix64(
                splitmix64(tail_chunks)
                + byte_offsets.astype(np.uint64) * _HASH_MULTIPLIER
            ),
        )
        return splitmix64(sums)


def split_words(texts: pa.Array, word_chars: bytes = NOT_SPACE) -> Words:
    """Tokenise each text into maximal runs of `word_chars`, lower-casing A-Z."""
    data, offsets = flatten(texts)
    return find_words(data.lower(), offsets, byte_class_mask(data, word_chars))


def find_words(data: bytes, offsets: np.ndarray, is_word_byte: np.ndarray) -> Words:
    """Find the maximal runs of bytes flagged in `is_word_byte`. Words never cross a text boundary."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def extend_hashes(ngram_hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one more word."""
    return splitmix64(ngram_hashes * _HASH_MULTIPLIER + next_word_hashes)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every `width`-word shingle. A shorter, non-empty text yields one shingle."""
    word_counts = words.counts
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    text_idx = segment_ids(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    word_hashes = words.hashes()
    text_lengths = word_counts[text_idx]
    hashes = word_hashes[starts]
    for offset in range(1, width):
        hashes = np.where(
            offset < text_lengths,
            extend_hashes(hashes, word_hashes.take(starts + offset, mode="clip")),
            hashes,
        )
    return text_idx, hashes
