"""Fuzzy matching of lexicon terms in text, with each hit weighted by its surrounding context."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywise.functions.arrays import lengths_to_offsets
from tallywise.llm.levenshtein import FuzzyLexicon
from tallywise.llm.words import Words, byte_class, find_words, flatten, byte_class_mask

# Letters, digits, and the symbols substituted for letters in obfuscated words.
_WORD_BYTES = byte_class(rb"[0-9A-Za-z*@$\x80-\xFF]")
_QUOTE_BYTES = byte_class(rb"[\"']")
# The last UTF-8 bytes of guillemets (after C2) and of curly quotation marks (after E2 80).
_GUILLEMETS = (0xAB, 0xBB)
_CURLY_QUOTES = tuple(range(0x98, 0xA0))


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers for a hit's weight, based on the `window` words on either side of it.

    A term is `quoted` if a quotation opens before it and closes after it within the window. An unquoted term is
    `addressed` if the window contains a `second_person` word, which overrides other cues. Any other term is `reported`
    if one of `reporting_words` precedes it by at most `lead` words, or anywhere in the window if the term is quoted.
    """

    window: int = 8
    lead: int = 3
    quoted: float = 0.2
    reported: float = 0.5
    addressed: float = 1.25
    reporting_words: tuple[str, ...] = (
        "said",
        "says",
        "wrote",
        "called",
        "quoted",
        "reported",
        "word",
        "term",
        "slur",
    )
    second_person: tuple[str, ...] = ("you", "your", "yours", "yourself", "ur")


class LexiconHits(NamedTuple):
    """The text index, term index, edit distance and context multiplier per hit, plus the word count per text."""

    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    factor: np.ndarray
    word_counts: np.ndarray


def tokenise_texts(texts: pa.Array) -> tuple[Words, pa.DictionaryArray, np.ndarray]:
    """Return the words, their dictionary-encoded lowercase tokens, and the offset of each quotation mark's last byte."""
    data, bounds = flatten(texts)
    byte_values = np.frombuffer(data, np.uint8)
    word_mask = byte_class_mask(data, _WORD_BYTES).copy()
    quote_mask = byte_class_mask(data, _QUOTE_BYTES)
    latin1_symbols = np.flatnonzero(byte_values == 0xC2) + 1
    punctuation = (
        np.flatnonzero((byte_values[:-1] == 0xE2) & (byte_values[1:] == 0x80)) + 2
    )
    word_mask[
        np.concatenate(
            (
                latin1_symbols - 1,
                latin1_symbols,
                punctuation - 2,
                punctuation - 1,
                punctuation,
            )
        )
    ] = False
    guillemets = latin1_symbols[np.isin(byte_values[latin1_symbols], _GUILLEMETS)]
    curly_quotes = punctuation[np.isin(byte_values[punctuation], _CURLY_QUOTES)]
    words = find_words(data.lower(), bounds, word_mask)
    tokens = words.spellings().dictionary_encode()
    lowercase_vocab = pc.utf8_lower(tokens.dictionary.cast(pa.large_string()))
    quote_offsets = np.sort(
        np.concatenate((np.flatnonzero(quote_mask), guillemets, curly_quotes))
    )
    return (
        words,
        pa.DictionaryArray.from_arrays(tokens.indices, lowercase_vocab),
        quote_offsets,
    )


def find_lexicon_hits(
    texts: pa.Array, lexicon: FuzzyLexicon, context: ContextWeights
) -> LexiconHits:
    words, tokens, quote_offsets = tokenise_texts(texts)
    token_ids = tokens.indices.to_numpy()
    term_ids, edit_distances = lexicon.match(tokens.dictionary)
    hit_positions = np.flatnonzero((term_ids >= 0)[token_ids])
    text_ids = np.searchsorted(words.bounds, hit_positions, "right") - 1
    window_first = np.maximum(hit_positions - context.window, words.bounds[text_ids])
    window_last = np.minimum(
        hit_positions + context.window, words.bounds[text_ids + 1] - 1
    )

    def contains_cue(
        cues: tuple[str, ...], start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        is_cue = pc.is_in(
            tokens.dictionary, pa.array(cues, pa.large_string())
        ).to_numpy(zero_copy_only=False)
        cumulative_cues = lengths_to_offsets(is_cue[token_ids])
        return cumulative_cues[stop] > cumulative_cues[start]

    quote_text_ids = np.searchsorted(
        np.cumsum(pc.binary_length(texts).fill_null(0)), quote_offsets, "right"
    )
    is_quoted = _is_quoted(
        words, quote_offsets, quote_text_ids, hit_positions, window_first, window_last
    )
    lookback_start = np.where(
        is_quoted, window_first, np.maximum(window_first, hit_positions - context.lead)
    )
    is_reported = contains_cue(context.reporting_words, lookback_start, hit_positions)
    factor = np.where(is_quoted, context.quoted, 1) * np.where(
        is_reported, context.reported, 1
    )
    factor[
        contains_cue(context.second_person, window_first, window_last + 1) & ~is_quoted
    ] = context.addressed
    return LexiconHits(
        text_ids,
        term_ids[token_ids[hit_positions]],
        edit_distances[token_ids[hit_positions]],
        factor,
        words.counts,
    )


def _is_quoted(
    words: Words,
    quote_offsets: np.ndarray,
    text_ids: np.ndarray,
    hit_positions: np.ndarray,
    window_first: np.ndarray,
    window_last: np.ndarray,
) -> np.ndarray:
    """Check whether each hit's nearest marks are an opening quote before it and a closing quote after it.

    A mark is an opening quote if a word immediately follows it. If that word has only one or two letters and the mark
    is also adjacent to the previous word, it is an apostrophe. Marks and words in different texts are never adjacent.
    """
    starts = np.append(words.starts, -1)
    ends = np.append(words.ends, -1)
    next_word = np.searchsorted(words.starts, quote_offsets)
    is_opening = (starts[next_word] == quote_offsets + 1) & (
        next_word < words.bounds[text_ids + 1]
    )
    has_word_before = next_word > words.bounds[text_ids]
    last_bytes = np.frombuffer(words.data, np.uint8)[quote_offsets]
    byte_widths = np.select(
        (last_bytes < 0x80, np.isin(last_bytes, _GUILLEMETS)), (1, 2), 3
    )
    is_apostrophe = (
        is_opening
        & (ends[next_word - 1] + byte_widths == quote_offsets + 1)
        & (ends[next_word] <= quote_offsets + 3)
    )
    is_delimiter = np.where(has_word_before, ~is_apostrophe, is_opening)
    next_word = np.concatenate(([-1], next_word[is_delimiter], [len(starts) + 1]))
    is_opening = np.concatenate(([False], is_opening[is_delimiter], [True]))
    next_quote = np.searchsorted(next_word, hit_positions, "right")
    return (
        is_opening[next_quote - 1]
        & (next_word[next_quote - 1] >= window_first)
        & ~is_opening[next_quote]
        & (next_word[next_quote] <= window_last + 1)
    )
