"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Texts are lower-cased (A-Z) and split into segments at punctuation and line breaks; phrases never span segments.
Each text shard is indexed by the task that reads it. Its FM-index enumerates all phrases and their counts without
local pruning, and the partial counts are summed across shards. The threshold is applied only to the global counts.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallywise.llm.phrase_trees import BLANKS, SEGMENT_DELIMITERS, PhraseTree
from tallywise.llm.words import ARROW_BATCH_BYTES, slice_text_batches
from tallywise.operators.ranking import top_rows_per_group
from tallywise.plans.partials import MAX_FAN_OUT, ShuffleStage, plan_shuffle_stages
from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import (
    materialise,
    setting,
    materialise_and_free_shuffle,
    compute_partition_count,
)

GROUPS_PER_TASK = 2
_PARTIAL_COUNTS_SCHEMA = "group int, parcel binary"
_COUNTS_SCHEMA = "lang binary, phrase binary, words long, count long, key long"
_SEPARATOR = re.compile(b"[%s%s]|\\Z" % (SEGMENT_DELIMITERS, BLANKS))


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings for phrase counting. They do not affect the resulting counts.

    Each index covers `shard_bytes` of text, and each aggregation group receives the phrases from the same amount;
    a task needs about 30 times that in memory. A phrase is a hot key, and its extensions are spread over many
    groups, if it occurs at least `crowded_from` times in a sample of one in `pilot_step` texts. Up to
    `most_crowded` of the most frequent hot keys are broadcast.
    """

    shard_bytes: int = 8 << 20
    fan: int = MAX_FAN_OUT
    pilot_step: int = 256
    crowded_from: int = 256
    most_crowded: int = 1 << 21


def count_phrases(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Count phrases of up to `max_words` words that occur at least `min_count` times.

    Returns `lang`, `phrase`, `words` and the exact `count`. The empty phrase holds the total word count of its
    language. Overlapping occurrences and duplicate rows are all counted. A null `text` is treated as empty, a null
    `lang` becomes `und`, and other columns are ignored. Texts larger than a shard are indexed in chunks, with the
    same result. Input without any words returns no rows.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("Both min_count and longest must be 1 or more.")
    texts = documents.selectExpr(
        "binary(coalesce(string(lang), 'und')) AS lang", "binary(string(text)) AS text"
    )
    total_bytes = texts.agg(expr("coalesce(sum(length(text)), 0)")).first()[0]
    # Larger Arrow batches would only add copying before being split into shards.
    with setting(
        documents.sparkSession, ARROW_BATCH_BYTES, str(sharding.shard_bytes * 9 // 10)
    ):
        counts = _aggregate_phrase_counts(
            texts, total_bytes, min_count, max_words, sharding
        )
        cast_exprs = (
            "string(lang) AS lang",
            "string(phrase) AS phrase",
            "int(words) AS words",
        )
        return materialise_and_free_shuffle(counts.selectExpr(*cast_exprs, "count"))


def with_extension_counts(counts: DataFrame) -> DataFrame:
    """Add `left_extension` and `right_extension`: the highest count among one-word extensions on each side.

    The value is 0 if `counts` contains no such extension.
    """
    subphrases = counts.filter("words > 1").selectExpr(
        "lang",
        """stack(2, substring_index(phrase, ' ', 1 - words), count, 0L, substring_index(phrase, ' ', words - 1), 0L,
            count) AS (phrase, left_extension, right_extension)""",
    )
    extension_cols = subphrases.columns[2:]
    max_extensions = subphrases.groupBy("lang", "phrase").agg(
        *(F.max(name).alias(name) for name in extension_cols)
    )
    return counts.join(max_extensions, ["lang", "phrase"], "left").fillna(
        0, extension_cols
    )


def score_collocations(counts: DataFrame, covered_percent: int = 100) -> DataFrame:
    """Score the phrases of two or more words returned by `count_phrases`.

    A phrase that occurs `a` times among the `n` words of its language is split in two at every word boundary. A
    split whose parts occur `l` and `r` times scores exactly floor(1000 a n / (l r)). The phrase's `score` is the
    minimum, with ties going to the first split. A phrase is dropped if a longer phrase containing it accounts for
    at least `covered_percent` of its occurrences. Counts never increase as a phrase grows, so checking one-word
    extensions is sufficient.
    """
    candidates = with_extension_counts(counts).filter(
        f"words > 1 AND 100 * greatest(left_extension, right_extension) < {int(covered_percent)} * count"
    )
    splits = candidates.withColumnRenamed("count", "a").selectExpr(
        "*", "explode(sequence(1, words - 1)) AS cut"
    )
    # The join keys are skewed: common words are part of many phrases, and every phrase looks up the empty phrase.
    for count_col, word_count_expr in {
        "l": "cut",
        "r": "cut - words",
        "n": "0",
    }.items():
        keyed_splits = materialise(
            splits.withColumn(
                "part", expr(f"substring_index(phrase, ' ', {word_count_expr})")
            )
        )
        splits = lookup_join(
            keyed_splits,
            counts.selectExpr("lang", "phrase AS part", f"count AS {count_col}"),
            ["lang", "part"],
        )
    score_expr = (
        "(1000 * CAST(a AS decimal(38, 0)) * n) DIV (CAST(l AS decimal(38, 0)) * r)"
    )
    return (
        splits.groupBy("lang", "phrase", "a", "n", "left_extension", "right_extension")
        .agg(expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest"))
        .selectExpr("*", "weakest.*")
        .select(
            "lang",
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
            "left_extension",
            "right_extension",
        )
    )


def top_collocations(scored: DataFrame, top_n: int = 2000) -> DataFrame:
    """Return the `top_n` phrases per language with a 1-based `rank`, by descending score and count, then byte order."""
    ranked = top_rows_per_group(
        scored, ["lang"], [desc("score"), desc("a"), "phrase"], top_n
    )
    return ranked.select(
        "lang", col("place").cast("long").alias("rank"), *scored.drop("lang").columns
    )


def _aggregate_phrase_counts(
    texts: DataFrame,
    total_bytes: float,
    min_count: int,
    max_words: int,
    sharding: ShardingConfig,
) -> DataFrame:
    """Aggregate phrase counts over about `total_bytes` of text, returning rows in the `PhraseTree.rows` format."""
    stages = plan_shuffle_stages(
        math.ceil(total_bytes / sharding.shard_bytes), sharding.fan
    )
    hot_keys = texts.sparkSession.sparkContext.broadcast(
        _find_hot_keys(texts, total_bytes, max_words, sharding)
    )

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, weight in _iter_shards(batches, sharding.shard_bytes, max_words):
            if tree := PhraseTree.of_texts(
                shard["text"], shard["lang"], max_words, weight
            ):
                yield _partition_partial_counts(
                    tree, hot_keys, TaskContext.get().partitionId(), stages[0]
                )

    def merge_and_repartition(
        partial_counts: DataFrame, stage: ShuffleStage, next_stage: ShuffleStage
    ) -> DataFrame:
        def merge_group(rows: pa.Table) -> pa.Table:
            return pa.table(
                _partition_partial_counts(
                    _merge_partial_counts(rows),
                    hot_keys,
                    stage.team(rows["group"][0].as_py()),
                    next_stage,
                )
            )

        return _grouped(partial_counts, stage).applyInArrow(
            merge_group, _PARTIAL_COUNTS_SCHEMA
        )

    def finalise_counts(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_merge_partial_counts(rows, min_count).rows())

    partial_counts = texts.mapInArrow(index_shards, _PARTIAL_COUNTS_SCHEMA)
    for stage, next_stage in zip(stages, stages[1:]):
        partial_counts = merge_and_repartition(partial_counts, stage, next_stage)
    return _grouped(partial_counts, stages[-1]).applyInArrow(
        finalise_counts, _COUNTS_SCHEMA
    )


def _find_hot_keys(
    texts: DataFrame, total_bytes: float, max_words: int, sharding: ShardingConfig
) -> np.ndarray:
    if total_bytes <= sharding.shard_bytes or max_words == 1:
        return np.zeros(0, np.uint64)
    sample = texts.filter(
        f"pmod(xxhash64({max_words}, text), {sharding.pilot_step}) = 0"
    )
    counts = _aggregate_phrase_counts(
        sample,
        total_bytes / sharding.pilot_step,
        sharding.crowded_from,
        max_words - 1,
        sharding,
    )
    top_keys = (
        counts.orderBy(desc("count"), "words")
        .limit(sharding.most_crowded)
        .select("key")
    )
    return np.sort(top_keys.toArrow()["key"].to_numpy().view(np.uint64))


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int, max_words: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield (shard, weight) pairs, where a shard holds about `shard_bytes` of text and `weight` scales its counts.

    Longer texts are split at word boundaries. Each chunk overlaps the last words of the previous one, so every phrase
    is fully contained in some chunk. Phrases within the overlap are counted twice, so the overlap is also yielded
    with weight -1.
    """
    overlap_pattern = re.compile(
        b"(?:[%s]*+[^%s%s]++){0,%d}"
        % (BLANKS, SEGMENT_DELIMITERS, BLANKS, max_words - 1)
    )
    for batch in slice_text_batches(batches, shard_bytes):
        if len(batch) > 1 or batch["text"].null_count:
            yield batch, 1
            continue
        text = memoryview(batch["text"][0].as_buffer())
        start = 0
        overlap = b""
        while start < len(text):
            stop = _SEPARATOR.search(text, start + shard_bytes).start()
            chunk = overlap + bytes(text[start:stop])
            for shard_text, weight in ((chunk, 1), (overlap, -1)):
                yield pa.record_batch(
                    {"lang": batch["lang"], "text": [shard_text]}
                ), weight
            start = stop
            overlap = overlap_pattern.match(chunk[::-1])[0][::-1]


def _partition_partial_counts(
    tree: PhraseTree, hot_keys: Broadcast, source_id: int, stage: ShuffleStage
) -> pa.RecordBatch:
    buckets, payloads = zip(*tree.split(hot_keys.value, stage.buckets))
    return pa.record_batch(
        {"group": stage.group(source_id, np.int32(buckets)), "parcel": payloads}
    )


def _merge_partial_counts(
    partial_counts: pa.Table, min_count: int | None = None
) -> PhraseTree:
    return PhraseTree.summed(
        [payload.as_buffer() for payload in partial_counts["parcel"]], min_count
    )


def _grouped(partial_counts: DataFrame, stage: ShuffleStage) -> GroupedData:
    num_partitions = max(
        min(compute_partition_count(partial_counts.sparkSession), stage.groups),
        stage.groups // GROUPS_PER_TASK,
    )
    return partial_counts.repartitionById(num_partitions, "group").groupBy("group")
