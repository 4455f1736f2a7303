"""Aggregation of partial counts with too many keys to store one Spark row per key.

Each task emits its counts as a few rows of compressed arrays, one row per key bucket. With very many tasks and
buckets, those rows would shrink to single keys, and a hot key would be sent to its bucket once per task. The counts
are therefore summed in stages, like a salted aggregation: each group sums one coarse bucket for a bounded set of
senders (a team), and forwards the sums in finer buckets. Row and group sizes stay constant at any scale. Only the
number of stages grows, by one each time the data grows by a factor of `MAX_FAN_OUT`.
"""

import itertools
import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_FAN_OUT = 256


class ShuffleStage(NamedTuple):
    """A single shuffle, with one group per combination of sender team and key bucket."""

    teams: int
    buckets: int

    @property
    def groups(self) -> int:
        return self.teams * self.buckets

    def group(self, team: int, bucket: int) -> int:
        """Return the destination group for a sender's keys whose hash modulo `buckets` equals `bucket`.

        In the first stage, each sender is its own team.
        """
        return team % self.teams * self.buckets + bucket

    def team(self, group: int) -> int:
        return group // self.buckets


def plan_shuffle_stages(
    min_buckets: int, max_fan_out: int = MAX_FAN_OUT
) -> list[ShuffleStage]:
    """Plan the fewest stages that reach at least `min_buckets` buckets with at most `max_fan_out` groups per sender."""
    if max_fan_out < 2:
        raise ValueError("A sender must be able to write to two groups.")
    num_stages = next(
        count for count in itertools.count(1) if max_fan_out**count >= min_buckets
    )
    fan_out = next(
        size for size in itertools.count(1) if size**num_stages >= min_buckets
    )
    return [
        ShuffleStage(fan_out ** (num_stages - stage), fan_out**stage)
        for stage in range(1, num_stages + 1)
    ]


def pack(*columns: np.ndarray) -> bytes:
    """Serialise and compress integer arrays of any length.

    Each byte plane is compressed separately, since the high-order bytes vary little.
    """
    codec, packed = pa.Codec("zstd", 1), []
    for column in columns:
        base = int(column.min(initial=0))
        span = int(column.max(initial=0)) - base
        downcast = (column - base if base else column).astype(np.min_scalar_type(span))
        planes = (
            downcast.view(np.uint8)[i :: downcast.itemsize].copy()
            for i in range(-(-span.bit_length() // 8))
        )
        chunks = [codec.compress(plane, asbytes=True) for plane in planes]
        packed.append(
            (column.dtype.char, downcast.dtype.char, len(column), base, chunks)
        )
    return pickle.dumps(packed)


def unpack(data: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialise the arrays encoded by `pack`."""
    codec, columns = pa.Codec("zstd"), []
    for original_dtype, storage_dtype, length, base, chunks in pickle.loads(data):
        downcast = np.zeros(length, storage_dtype)
        for i, chunk in enumerate(chunks):
            downcast.view(np.uint8)[i :: downcast.itemsize] = np.frombuffer(
                codec.decompress(chunk, length), np.uint8
            )
        column = downcast.astype(original_dtype, copy=False)
        columns.append(column + base if base else column)
    return columns
