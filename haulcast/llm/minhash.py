"""Word shingles, b-bit MinHash signatures (Li and König, 2010) and multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from haulcast.llm.texts import (
    TokenizedTexts,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    splitmix64,
)

SYMBOL_BITS = 8
MAX_CHUNKS = 32

# Each chunk is packed into one long. Each symbol has a guard bit above it, set by a carry if the symbol is nonzero.
_LANE_BITS = SYMBOL_BITS + 1
_SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
_MAX_CHUNK_SYMBOLS = 63 // _LANE_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    # Zero-pad each text so that the single shingle of a short text does not overlap the next text.
    padded = np.zeros(words.bounds[-1] + width * len(counts), np.uint64)
    padded[np.arange(words.bounds[-1]) + width * segment_ids(words.counts)] = (
        words.hashes()
    )
    starts = np.repeat(
        words.bounds[:-1] + width * np.arange(len(counts)), counts
    ) + segment_positions(counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + padded[starts + offset])
    return [
        _deduplicate_hashes(hashes[start:stop])
        for start, stop in pairwise(lengths_to_offsets(counts))
    ]


@dataclass(frozen=True)
class MultiIndex:
    """Index for Hamming-distance joins on signatures of ``chunks`` times ``symbols`` one-byte MinHash values.

    If two signatures differ in at most ``radius`` symbols, at least one chunk differs in at most one symbol. Each
    signature is therefore indexed under every chunk with each symbol masked in turn, which guarantees that all
    pairs within the radius share a bucket.
    """

    chunks: int
    symbols: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> MultiIndex:
        """Return the most selective index that misses at most ``miss_rate`` of the pairs at ``similarity``."""
        for symbols in range(_MAX_CHUNK_SYMBOLS, 1, -1):
            for chunks in range(1, MAX_CHUNKS + 1):
                if cls(chunks, symbols).miss_rate(similarity) <= miss_rate:
                    return cls(chunks, symbols)
        raise ValueError(
            f"no signature finds a similarity of {similarity} with a miss rate of {miss_rate}"
        )

    @property
    def radius(self) -> int:
        return 2 * self.chunks - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that sets with this Jaccard similarity have signatures more than ``radius`` apart."""
        size = self.chunks * self.symbols
        p_mismatch = (1 - similarity) * (1 - 2**-SYMBOL_BITS)
        missed_distances = range(self.radius + 1, size + 1)
        return sum(
            math.comb(size, k) * p_mismatch**k * (1 - p_mismatch) ** (size - k)
            for k in missed_distances
        )

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature as one row of packed chunks. Empty sets get all zeros."""
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        values = np.concatenate(shingle_sets).astype(np.uint32)
        seeds = splitmix64(
            np.arange(1, self.chunks * self.symbols + 1, dtype=np.uint64)
            * _HASH_MULTIPLIER
        )
        min_hashes = np.zeros((len(seeds), len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for row, (multiplier, increment) in zip(
            min_hashes, seeds.view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        symbols = (
            splitmix64(min_hashes.T.astype(np.uint64)) & np.uint64(_SYMBOL_MASK)
        ).astype(np.int64)
        signatures = np.zeros((len(shingle_sets), self.chunks), np.int64)
        signatures[sizes > 0] = symbols.reshape(
            -1, self.chunks, self.symbols
        ) @ np.array(self._units)
        return signatures

    def entries(self, items: DataFrame) -> DataFrame:
        buckets = ", ".join(
            self._bucket("chunk", "number", f"{low_bit}L") for low_bit in self._units
        )
        chunked = items.selectExpr("*", "posexplode(sketch) AS (number, chunk)")
        return chunked.selectExpr(
            *items.columns, f"explode(array({buckets})) AS bucket"
        )

    def are_close(self, a: str, b: str) -> Column:
        chunk_distances = (
            f"zip_with({a}, {b}, (x, y) -> bit_count({self._differences('x', 'y')}))"
        )
        return (
            expr(f"aggregate({chunk_distances}, 0, (total, found) -> total + found)")
            <= self.radius
        )

    @property
    def _units(self) -> list[int]:
        """The least significant bit of each symbol in a chunk."""
        return [1 << (_LANE_BITS * position) for position in range(self.symbols)]

    def _differences(self, a: str, b: str) -> str:
        """Return SQL for a bitmask with the guard bit set for each symbol that differs between two chunks."""
        low_bits = sum(self._units)
        return (
            f"((({a} ^ {b}) + {low_bits * _SYMBOL_MASK}L) & {low_bits << SYMBOL_BITS}L)"
        )

    @staticmethod
    def _bucket(chunk: str, chunk_idx: str, low_bit: str) -> str:
        """Return SQL for a bucket key: the chunk with one symbol replaced by the chunk index and its guard bit set."""
        return f"(({chunk} & ~({low_bit} * {_SYMBOL_MASK})) | ({low_bit} * ({1 << SYMBOL_BITS} + {chunk_idx})))"


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
    return np.delete(hashes, duplicate_indices) if len(duplicate_indices) else hashes
