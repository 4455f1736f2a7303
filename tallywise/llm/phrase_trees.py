"""Trie of phrase counts, the format in which shards exchange and merge them.

The top level holds languages and the next level their words. Each deeper level extends a phrase by one word,
alternating between right and left, in the order the FM-index enumerates them. A node therefore stores one word
regardless of phrase length. Every tree carries its own vocabulary: hashes are used only for partitioning, never as
phrase identity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywise.functions.arrays import lengths_to_offsets, distinct
from tallywise.llm.fm_index import LEFT, RIGHT, FMIndex
from tallywise.llm.words import (
    Words,
    byte_class,
    extend_hashes,
    flatten,
    byte_class_mask,
    split_words,
    unflatten,
)
from tallywise.plans.partials import pack, unpack

SEGMENT_DELIMITERS = rb".,;:!?\x0A-\x0D"
BLANKS = rb"\x20\x09"
_DELIMITER_CLASS = byte_class(b"[%s]" % SEGMENT_DELIMITERS)
_WORD_CLASS = byte_class(b"[^%s%s]" % (SEGMENT_DELIMITERS, BLANKS))


class TreeLevel(NamedTuple):
    """Nodes of one level, sorted by parent: parent index in the level above, added word ID and occurrence count."""

    parent: np.ndarray
    word: np.ndarray
    count: np.ndarray


def extension_side(length: int) -> int:
    """Return the side on which a phrase of `length` words was last extended."""
    return LEFT if length % 2 else RIGHT


@dataclass(frozen=True)
class PhraseTree:
    """Phrase counts by level. A zero-count node is a placeholder ancestor whose count is aggregated in another tree."""

    words: pa.Array
    levels: list[TreeLevel]

    @classmethod
    def of_texts(
        cls, texts: pa.Array, langs: pa.Array, max_length: int, weight: int = 1
    ) -> "PhraseTree | None":
        """Count phrases of up to `max_length` words, adding `weight` per occurrence. Return None if no words occur."""
        tokens, words_per_text, segment_ends = _split_segments(texts)
        if not len(tokens):
            return None
        langs = langs.cast(pa.large_binary()).dictionary_encode()
        vocab_size = len(tokens.dictionary)
        totals = np.bincount(langs.indices, words_per_text).astype(np.int64)
        levels = [
            TreeLevel(
                np.zeros_like(totals),
                vocab_size + np.arange(len(totals)),
                weight * totals,
            )
        ]
        # Each symbol is a (language, word) pair, so a single index keeps the languages of a shard separate.
        lang_offsets = langs.indices.to_numpy().astype(np.int64) * vocab_size
        symbols, _, text = distinct(
            lang_offsets.repeat(words_per_text) + tokens.indices.to_numpy()
        )
        lang_of_symbol, word_of_symbol = np.divmod(symbols, vocab_size)
        text = np.insert(text.astype(np.int32) + 1, segment_ends, 0)

        index = FMIndex(text, max_length)
        phrases = index.words()._replace(parent=lang_of_symbol)
        for length in range(1, max_length + 1):
            if length > 1:
                phrases = index.extend(phrases, extension_side(length))
            columns = (
                phrases.parent,
                word_of_symbol[phrases.symbol - 1],
                weight * phrases.count,
            )
            levels.append(TreeLevel(*(column.astype(np.int32) for column in columns)))
        return cls(pa.concat_arrays([tokens.dictionary, langs.dictionary]), levels)

    @classmethod
    def summed(
        cls, parcels: Sequence[pa.Buffer], min_count: int | None = None
    ) -> "PhraseTree":
        """Merge trees serialised by `split`, summing counts. Phrases below `min_count` are pruned with their subtrees."""
        word_bytes, lengths, *columns = zip(*map(unpack, parcels))
        words = unflatten(
            np.concatenate(word_bytes), lengths_to_offsets(np.concatenate(lengths))
        ).dictionary_encode()
        word_maps = _split_like(words.indices.to_numpy(), lengths)
        vocab_size = len(words.dictionary)
        node_maps, levels = [np.zeros(1, np.int64)] * len(parcels), []
        for parent_deltas, word_ids, counts in zip(
            columns[::3], columns[1::3], columns[2::3]
        ):
            parent = np.concatenate(
                [
                    node_map.take(deltas.cumsum())
                    for node_map, deltas in zip(node_maps, parent_deltas)
                ]
            )
            unpruned = np.flatnonzero(parent >= 0)
            word = np.concatenate(
                [
                    word_map.take(local_ids)
                    for word_map, local_ids in zip(word_maps, word_ids)
                ]
            )
            nodes, _, inverse = distinct(parent[unpruned] * vocab_size + word[unpruned])
            totals = np.zeros(len(nodes), np.int64)
            np.add.at(totals, inverse, np.concatenate(counts)[unpruned])
            keep_mask = (
                np.ones(len(nodes), bool)
                if min_count is None
                else (totals >= min_count) | (totals == 0)
            )
            levels.append(
                TreeLevel(*np.divmod(nodes[keep_mask], vocab_size), totals[keep_mask])
            )
            parent[unpruned] = (keep_mask.cumsum() * keep_mask - 1)[inverse]
            node_maps = _split_like(parent, parent_deltas)
        return cls(words.dictionary, levels)

    def split(
        self, hot_keys: np.ndarray, num_buckets: int
    ) -> Iterator[tuple[int, bytes]]:
        """Partition the tree and yield (bucket, serialised tree) for each non-empty bucket.

        A phrase inherits its parent's bucket unless the parent is a language or its key is in `hot_keys`, which must be
        sorted ascending. In that case the phrase is bucketed by its own key, which avoids skew by spreading the
        extensions of a very common phrase across all buckets.
        """
        buckets_by_level = self._routes(hot_keys, num_buckets)
        # Working bottom-up, give each bucket its own nodes and their ancestors, encoded as bucket * num_nodes + node.
        bucketed_levels = []
        ancestor_buckets = np.zeros(0, np.int64)
        ancestor_nodes = np.zeros(0, np.int64)
        for level in reversed(self.levels):
            num_nodes = max(len(level.word), 1)
            owned = buckets_by_level.pop() * num_nodes + np.arange(len(level.word))
            entries, first_index, inverse = distinct(
                np.concatenate((owned, ancestor_buckets * num_nodes + ancestor_nodes))
            )
            if bucketed_levels:
                bucketed_levels[-1][1].parent[:] = inverse[len(owned) :]
            ancestor_buckets, node = np.divmod(entries, num_nodes)
            ancestor_nodes = level.parent[node]
            bucketed = TreeLevel(
                np.zeros(len(node), np.int32),
                level.word[node],
                level.count[node] * (first_index < len(owned)),
            )
            bucketed_levels.append((ancestor_buckets.astype(np.int32), bucketed))

        local_word_ids = np.empty(len(self.words), np.int32)
        for bucket in np.unique(bucketed_levels[-1][0]):
            owned = [
                slice(*bucket_ids.searchsorted([bucket, bucket + 1]))
                for bucket_ids, _ in bucketed_levels
            ]
            levels = [
                TreeLevel(*(column[span] for column in bucketed))
                for span, (_, bucketed) in zip(owned, bucketed_levels)
            ][::-1]
            is_used = np.zeros(len(self.words), bool)
            is_used[np.concatenate([level.word for level in levels])] = True
            used_ids = np.flatnonzero(is_used)
            local_word_ids[used_ids] = np.arange(len(used_ids))
            word_bytes, offsets = flatten(self.words.take(used_ids))
            columns = [np.frombuffer(word_bytes, np.uint8), np.diff(offsets)]
            for level, first_parent in zip(
                levels, np.int32([0, *(span.start for span in owned[::-1])])
            ):
                columns += [
                    np.diff(level.parent, prepend=first_parent),
                    local_word_ids[level.word],
                    level.count,
                ]
            yield int(bucket), pack(*columns)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """Yield `lang`, `phrase`, `words`, `count` and `key` for nodes with a positive count.

        Each language's total is reported as its empty phrase.
        """
        space, empty = pa.array([b" ", b""], pa.large_binary())
        hashes = self._word_hashes()
        keys = np.zeros(1, np.uint64)
        for length, level in enumerate(self.levels):
            keys = extend_hashes(keys[level.parent], hashes[level.word])
            added_words = self.words.take(level.word)
            if length == 0:
                langs = added_words
                phrases = pa.repeat(empty, len(added_words))
            else:
                langs = langs.take(level.parent)
                parent_phrases = phrases.take(level.parent)
                parts = (
                    (added_words, parent_phrases)
                    if extension_side(length) == LEFT
                    else (parent_phrases, added_words)
                )
                phrases = (
                    added_words
                    if length == 1
                    else pc.binary_join_element_wise(*parts, space)
                )
            text_columns = {
                "lang": langs.cast(pa.binary()),
                "phrase": phrases.cast(pa.binary()),
            }
            numeric_columns = {
                "words": np.full(len(keys), length),
                "count": level.count,
                "key": keys,
            }
            batch = pa.record_batch(
                text_columns
                | {
                    name: column.astype(np.int64)
                    for name, column in numeric_columns.items()
                }
            )
            yield batch.filter(level.count > 0)

    def _routes(self, hot_keys: np.ndarray, num_buckets: int) -> list[np.ndarray]:
        hashes, buckets_by_level = self._word_hashes(), []
        keys = np.zeros(1, np.uint64)
        bucket_ids = np.zeros(1, np.int64)
        rehash_children = np.ones(1, bool)
        for level in self.levels:
            rehashed = np.flatnonzero(rehash_children[level.parent])
            node_keys = extend_hashes(
                keys[level.parent[rehashed]], hashes[level.word[rehashed]]
            )
            bucket_ids = bucket_ids[level.parent]
            bucket_ids[rehashed] = node_keys % np.uint64(num_buckets)
            keys = np.zeros(len(bucket_ids), np.uint64)
            rehash_children = np.full(len(bucket_ids), not buckets_by_level)
            keys[rehashed] = node_keys
            if len(hot_keys):
                rehash_children[rehashed] |= (
                    hot_keys.take(hot_keys.searchsorted(node_keys), mode="clip")
                    == node_keys
                )
            buckets_by_level.append(bucket_ids)
        return buckets_by_level

    def _word_hashes(self) -> np.ndarray:
        word_bytes, offsets = flatten(self.words)
        return Words(
            word_bytes, offsets[:-1], offsets[1:], np.arange(len(offsets))
        ).hashes()


def _split_segments(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded words, the word count per text and the end offset of each segment, in words."""
    words = split_words(texts, _WORD_CLASS)
    is_end = np.zeros(len(words.starts) + 1, bool)
    is_end[
        words.starts.searchsorted(
            np.flatnonzero(byte_class_mask(words.data, _DELIMITER_CLASS))
        )
    ] = True
    is_end[words.bounds] = True
    return (
        words.spellings().dictionary_encode(),
        words.counts,
        np.flatnonzero(is_end[1:]) + 1,
    )


def _split_like(values: np.ndarray, parts: Sequence[np.ndarray]) -> list[np.ndarray]:
    return np.split(
        values, np.cumsum([len(part) for part in parts[:-1]], dtype=np.int64)
    )
