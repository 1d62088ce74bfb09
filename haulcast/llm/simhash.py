"""SimHash fingerprints (Charikar, 2002) and a pigeonhole block index (Manku et al., 2007) using the DataFrame API."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

SIMHASH_BITS = 64
# Average number of unrelated fingerprints per bucket above which it is cheaper to index each under more buckets.
RANDOM_BUCKET_SIZE = 64


def _signed_long_sql(bits: int) -> str:
    """Return the SQL literal for the signed long with this 64-bit pattern."""
    return f"({bits - (1 << SIMHASH_BITS) * (bits >> (SIMHASH_BITS - 1))}L)"


def simhash(feature_hash: str, weight: str, counter_bits: int = 32) -> Column:
    """Aggregate a group's feature hashes into a 64-bit SimHash by taking the weighted majority of each bit.

    Several counters are packed into each sum, so narrower counters need fewer sums. ``counter_bits`` must divide
    64, and a group's total weight must be less than 2^(``counter_bits`` - 1).
    """
    low_bit_mask = f"{sum(1 << bit for bit in range(0, SIMHASH_BITS, counter_bits))}L"
    flag_bit = counter_bits - 2
    # With this bias, a counter carries into its flag bit if and only if it holds more than half of the total weight.
    bias = f"({2**flag_bit - 1} - shiftright(sum({weight}), 1)) * {low_bit_mask}"
    packed_sums = (
        f"sum((shiftright({feature_hash}, {bit}) & {low_bit_mask}) * {weight})"
        for bit in range(counter_bits)
    )
    majorities = (
        f"shiftright({bias} + {packed_sum}, {flag_bit}) & {low_bit_mask}"
        for packed_sum in packed_sums
    )
    return expr(
        " | ".join(
            f"shiftleft({majority}, {bit})" for bit, majority in enumerate(majorities)
        )
    )


def hamming_radius_for_cosine(cosine: float, miss_rate: float) -> int:
    """Return the Hamming radius that covers all but ``miss_rate`` of fingerprint pairs at this cosine similarity."""
    flip_prob = math.acos(cosine) / math.pi
    pmf = (
        math.comb(SIMHASH_BITS, distance)
        * flip_prob**distance
        * (1 - flip_prob) ** (SIMHASH_BITS - distance)
        for distance in range(SIMHASH_BITS + 1)
    )
    return sum(cumulative_prob < 1 - miss_rate for cumulative_prob in accumulate(pmf))


@dataclass(frozen=True)
class BlockIndex:
    """Indexes each fingerprint under every combination of ``blocks - radius`` of its bit blocks.

    Fingerprints within Hamming distance ``radius`` match on at least one combination. Using more blocks gives more,
    smaller buckets but does not change the resulting pairs.
    """

    radius: int
    blocks: int

    @classmethod
    def for_items(cls, count: int, radius: int) -> BlockIndex:
        """Create an index with the fewest blocks that keep buckets small for ``count`` unrelated fingerprints."""
        blocks = radius + 1
        while blocks < SIMHASH_BITS and count > RANDOM_BUCKET_SIZE * 2 ** (
            SIMHASH_BITS * (blocks - radius) / blocks
        ):
            blocks += 1
        return cls(radius, blocks)

    def entries(self, items: DataFrame) -> DataFrame:
        bucket_exprs = ", ".join(
            f"xxhash64({mask}, sketch & {mask})" for mask in self._masks()
        )
        return items.selectExpr("*", f"explode(array({bucket_exprs})) AS bucket")

    def are_close(self, a: str, b: str) -> Column:
        return expr(f"bit_count({a} ^ {b}) <= {self.radius}")

    def _masks(self) -> list[str]:
        block_masks = [
            sum(1 << bit for bit in range(first_bit, SIMHASH_BITS, self.blocks))
            for first_bit in range(self.blocks)
        ]
        return [
            _signed_long_sql(sum(subset))
            for subset in combinations(block_masks, self.blocks - self.radius)
        ]
