"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

from __future__ import annotations

import string
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from tokenizers import Tokenizer

from haulcast.functions.values import as_column
from haulcast.llm.texts import (
    WORD_CHUNK_BYTES,
    WordCache,
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    chunks,
    map_texts,
    segment_positions,
)

ID_TYPE = np.dtype("<u4")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    word_by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into chunks of ``max_length`` tokens plus any remainder.

    Each chunk has the document id, ``start``, ``length``, ``doc_tokens`` and its ``ids`` as little-endian unsigned
    32-bit integers. ``tokenizer_file`` is in the ``tokenizers`` library's format and is only needed on the driver.
    For a tokenizer that drops whitespace and splits letters from punctuation, ``word_by_word`` gives the same
    ids several times faster, because each distinct word is tokenized once.

    Edge cases: a null or empty text yields one chunk containing only ``eos_id``. Texts are never truncated.
    Duplicate rows and null ids are chunked like any other row, an empty input gives an empty result, and other
    columns are ignored.
    """
    tokenizer = _LazyTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    word_cache = WordCache(docs.sparkSession, tokenizer.words)

    def tokenize_batch(texts: pa.Array) -> tuple:
        if word_by_word:
            words = TokenizedTexts.of(texts)
            word_parts = _split_trailing_punctuation(words.vocabulary, tokenizer)
            encoded = _gather_token_ids(
                words, _gather_token_ids(word_parts, word_cache(word_parts.vocabulary))
            )
        else:
            encoded = tokenizer.texts(texts)
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        doc_lengths = np.diff(offsets) + 1
        return doc_lengths, _pieces(
            np.insert(encoded.values.to_numpy(), offsets[1:], eos_id),
            doc_lengths,
            max_length,
        )

    schema = (
        "doc_tokens long, pieces array<struct<start: long, length: long, ids: binary>>"
    )
    chunked_df = map_texts(
        docs,
        text_col,
        [as_column(id_col).alias("id")],
        tokenize_batch,
        schema,
        WORD_CHUNK_BYTES,
    )
    return chunked_df.select(col("id").alias(id_col), inline("pieces"), "doc_tokens")


class _LazyTokenizer:
    """A tokenizer that is serialized as its JSON definition and built on first use."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def texts(self, texts: pa.Array) -> pa.ListArray:
        ids = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )
        return pa.array([np.array(row, ID_TYPE) for row in ids], pa.list_(pa.uint32()))

    def words(self, words: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], pa.list_(pa.uint32()))]
        for rows in chunks(words):
            word_batch = words[rows].to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
            )
            id_arrays.append(to_list_array(np.array(encoding.ids, ID_TYPE), lengths))
        return pa.concat_arrays(id_arrays)

    def stay_apart(self, letters: pa.Array) -> pa.Array:
        """Return whether each letter is tokenized separately from punctuation that follows it.

        Normalization can leave a combining mark after a letter, as lowercasing does with a dotted capital I.
        """
        distinct = letters.dictionary_encode()
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        is_separable = [
            encode(f"{letter}.").ids == encode(letter).ids + encode(".").ids
            for letter in distinct.dictionary.to_pylist()
        ]
        return pa.array(is_separable, pa.bool_()).take(distinct.indices)


def _split_trailing_punctuation(
    words: pa.Array, tokenizer: _LazyTokenizer
) -> TokenizedTexts:
    """Split trailing punctuation off alphabetic words, which leaves far fewer distinct strings to tokenize."""
    stripped = pc.ascii_rtrim(words, string.punctuation)
    is_separable = pc.and_(
        pc.utf8_is_alpha(stripped),
        tokenizer.stay_apart(pc.utf8_slice_codeunits(stripped, -1)),
    )
    split_points = pc.binary_length(
        pc.if_else(is_separable, stripped, words)
    ).to_numpy()
    _, offsets, data = words.cast(pa.large_string()).buffers()
    part_offsets = np.repeat(np.frombuffer(offsets, np.int64, len(words) + 1), 2)[:-1]
    part_offsets[1::2] += split_points
    parts = pa.Array.from_buffers(
        pa.large_string(), 2 * len(words), [None, pa.py_buffer(part_offsets), data]
    )
    encoded = parts.cast(pa.string()).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), 2 * np.arange(len(words) + 1)
    )


def _gather_token_ids(words: TokenizedTexts, ids: pa.ListArray) -> pa.ListArray:
    """Return the token ids of each text, given the token ids of each vocabulary word."""
    ids_per_word = ids.take(words.codes)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.bounds), ids_per_word.values
    )


def _pieces(ids: np.ndarray, doc_lengths: np.ndarray, max_length: int) -> pa.ListArray:
    """Split the concatenated token ids of documents into chunks. The chunks are zero-copy views of ``ids``."""
    chunk_counts = -(-doc_lengths // max_length)
    starts = segment_positions(chunk_counts) * max_length
    lengths = np.minimum(np.repeat(doc_lengths, chunk_counts) - starts, max_length)
    offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    packed_ids = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts, lengths, packed_ids], ["start", "length", "ids"]
        ),
        chunk_counts,
    )
