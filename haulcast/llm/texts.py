"""Arrow and NumPy helpers for processing text within a task: size-bounded chunking, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulcast.functions.values import as_column

# Intermediate arrays take tens of bytes per byte of text, so tasks process their texts in small chunks.
CHUNK_BYTES = 512 << 10
CHUNK_ROWS = 4096
# Word-level processing needs little memory and looks each word up once per chunk, so it uses larger chunks.
WORD_CHUNK_BYTES = 8 << 20
CACHED_WORDS = 1_500_000
CACHED_BYTES = 64 << 20

_TEXT = "_text"


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each with about ``chunk_bytes`` bytes and at most ``CHUNK_ROWS`` rows."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop_by_size = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + chunk_bytes,
                side="right",
            )
        )
        stop = min(max(stop_by_size, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[Column | str],
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns of each row, followed by the columns that ``compute`` derives from its text.

    ``compute`` receives a chunk of texts, with nulls replaced by empty strings, and returns one array per
    field of ``schema``.
    """
    input_df = df.select(*map(as_column, keep), text_or_empty(text).alias(_TEXT))
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch[_TEXT], chunk_bytes):
                result = batch[rows].drop_columns(_TEXT)
                for field, values in zip(
                    arrow_schema, compute(batch[_TEXT][rows]), strict=True
                ):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result
            pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(
        map_batches, StructType(input_df.schema.fields[:-1] + computed_schema.fields)
    )


def filter_texts(
    df: DataFrame,
    text: str,
    predicate: Callable[[pa.Array], np.ndarray],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Filter rows by their text, keeping all columns. ``predicate`` receives chunks of texts as in ``map_texts``."""
    # Only null or invalid UTF-8 texts get a sanitized copy, to avoid serializing every text twice.
    sanitized_text = when(
        ~coalesce(is_valid_utf8(as_column(text)), lit(False)), text_or_empty(text)
    )
    input_df = df.select(struct("*").alias("row"), sanitized_text.alias("mended"))

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["row"].field(text)
            for rows in chunks(texts, chunk_bytes):
                yield batch[rows].select(["row"]).filter(
                    predicate(pc.coalesce(batch["mended"][rows], texts[rows]))
                )
            pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(filter_batches, input_df.select("row").schema).select(
        "row.*"
    )


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(name).cast("string"), lit("")))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace: spaces, tabs, line breaks, vertical tabs and form feeds."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word occurrence, in order."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


class WordCache:
    """Applies ``compute`` to distinct words and caches the results for the lifetime of a Python worker.

    The cache is cleared when it exceeds ``CACHED_WORDS`` words or ``CACHED_BYTES`` bytes.
    """

    def __init__(self, spark: SparkSession, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        # A worker unpickles a broadcast only once, so this list's contents persist across that worker's tasks.
        self._memory = spark.sparkContext.broadcast([])

    def __call__(self, words: pa.Array) -> pa.Array:
        cache = self._memory.value
        cached_words, results = cache or (words[:0], self._compute(words[:0]))
        # Build the hash table on the few requested words: it is much smaller than one on the cached words.
        request_idx = (
            pc.index_in(cached_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(words), -1)
        cache_idx[request_idx[request_idx >= 0]] = np.flatnonzero(request_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(cached_words) + np.arange(len(misses))
        cached_words = pa.concat_arrays([cached_words, words.take(misses)])
        results = pa.concat_arrays([results, self._compute(words.take(misses))])
        is_full = (
            len(cached_words) > CACHED_WORDS
            or cached_words.nbytes + results.nbytes > CACHED_BYTES
        )
        cache[:] = () if is_full else (cached_words, results)
        return results.take(cache_idx)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, and the length of each text."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.fromiter(
        map(len, texts), np.int64
    )


def map_characters(
    points: np.ndarray, convert: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``convert`` to code points, calling it once per distinct character."""
    counts = np.bincount(points)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[counts > 0] = [convert(chr(point)) for point in np.flatnonzero(counts)]
    return lookup_table[points]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of contiguous segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values[offsets[i]:offsets[i + 1]]`` along the first axis for every ``i``."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.diff(offsets) > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, offsets[:-1][non_empty], dtype=np.float64
        )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
