"""A size-bounded Bloom filter for dropping most unmatched keys before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywise.plans.skew import BROADCAST_BYTES

_KEYS_PER_BLOCK = 2
# A hash's low bits select a 64-bit block. The six bits at each of these offsets select one bit within that block.
_HASH_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with no false negatives. Its size is capped, so large inputs yield more false positives."""

    cells: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: str, max_bytes: int = BROADCAST_BYTES
    ) -> "BloomFilter":
        """Build a filter from uniformly distributed 64-bit hashes in a materialised DataFrame.

        The bits of each block are aggregated in Spark.
        """
        blocks = np.zeros(
            min(df.count() // _KEYS_PER_BLOCK + 1, max_bytes // 8), np.int64
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({hash_col}, {shift}) & 63))"
            for shift in _HASH_BIT_SHIFTS
        )
        block_index = expr(f"int(({hash_col} & {2**32 - 1}) % {len(blocks)}) AS cell")
        block_masks = (
            df.groupBy(block_index).agg(expr(f"bit_or({mask_expr}) AS bits")).toArrow()
        )
        blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks.view(np.uint64))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        blocks = self.cells[
            (hashes & np.uint64(2**32 - 1)) % np.uint64(len(self.cells))
        ]
        might_contain = np.ones(len(hashes), np.uint64)
        for shift in _HASH_BIT_SHIFTS:
            might_contain &= blocks >> (hashes >> shift & 63)
        return might_contain.astype(bool)
