import os
import zlib
from collections import defaultdict
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulcast.llm import jobs, texts
from haulcast.llm.packing import BestFitPacker, assemble_sequences, pack_chunks
from haulcast.llm.tokens import tokenize_and_chunk
from tests.llm.support import DOCS_SCHEMA, random_text, with_conflicting_columns
from tests.support import rows

# Synthetic inputs that could break word-by-word tokenization.
EDGE_CASE_TEXTS = [
    "It's  'S\tDON'T\r\n'll",
    "e \u0301e e\u0301 J\u030c İ ΟΔΟΣ Σ",
    "a\xa0b\u2003c\u3000 \x85 \x1c\x00 \u200b",
    "word. word, it's. 'em' dogs' ça!! ,x. .a 1. a<|endoftext|> b|>",
    "12,345.6!?<|endoftext|> x<|startoftext|>y 🚚漢字",
]


def get_tokenizer_path(filename: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_text(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


def encode_by_word(table, input_texts: list[str]) -> list[bytes]:
    docs_df = table(enumerate(input_texts), DOCS_SCHEMA).coalesce(1)
    chunks_df = tokenize_and_chunk(
        docs_df, get_tokenizer_path(), 10**6, 2, word_by_word=True
    )
    return [ids for _, ids in rows(chunks_df["doc_id", "ids"])]


@settings(max_examples=200)
@given(st.sampled_from([16, 21]), st.lists(st.integers(1, 16), max_size=60))
def test_packer_selects_best_fit_bin(capacity, lengths):
    packer, bin_loads = BestFitPacker(capacity), []
    for length in lengths:
        bin_idx, offset = packer.place(length)
        assert offset == max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_loads += [0] * (offset == 0)
        assert bin_loads[bin_idx] == offset
        bin_loads[bin_idx] += length


@pytest.mark.parametrize(
    "name, word_by_word", [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(
    table, monkeypatch, name, word_by_word
):
    monkeypatch.setattr(texts, "CHUNK_ROWS", 3)
    monkeypatch.setattr(texts, "CACHED_WORDS", 50)
    input_texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        random_text(0, 20_000),
        *EDGE_CASE_TEXTS,
        *(random_text(1, n) for n in range(40)),
    ]
    docs_df = with_conflicting_columns(
        table(enumerate(input_texts), DOCS_SCHEMA)
    ).coalesce(2)
    packed_df = pack_chunks(
        tokenize_and_chunk(docs_df, get_tokenizer_path(name), 64, 2, word_by_word),
        64,
        pieces_per_shard=500,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    reconstructed = defaultdict(bytes)
    for chunk in packed_df.orderBy("doc_id", "start").collect():
        assert chunk.start == len(reconstructed[chunk.doc_id]) // 4
        assert chunk.length == min(64, chunk.doc_tokens - chunk.start)
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id].ids[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert list(reconstructed.values()) == [
        encode_text(tokenizer, text).tobytes() for text in input_texts
    ]
    for sequence in sequences.values():
        assert sequence.padding == (
            0 if sequence.tokens.bit_count() == 1 else 64 - sequence.tokens
        )
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.tokens :].tolist()
            == [7] * sequence.padding
        )


@given(
    st.lists(
        st.text(
            st.characters(codec="utf-8") | st.sampled_from("İǅaZ .,'!"), max_size=12
        ),
        min_size=40,
    )
)
def test_word_by_word_encoding_matches_tokenizer_on_arbitrary_text(
    table, tokenizer, input_texts
):
    assert encode_by_word(table, input_texts) == [
        encode_text(tokenizer, text).tobytes() for text in input_texts
    ]


def test_word_by_word_encoding_matches_tokenizer_on_letters_before_punctuation(
    table, tokenizer
):
    characters = pa.array(
        [
            chr(code_point)
            for code_point in range(0x20000)
            if not 0xD800 <= code_point < 0xE000
        ]
    )
    letters = characters.filter(pc.utf8_is_alpha(characters)).to_pylist()
    input_texts = [
        "GELDİ.",
        *(
            " ".join(f"a{letter}!," for letter in batch)
            for batch in batched(letters, 2000)
        ),
    ]
    assert encode_by_word(table, input_texts) == [
        encode_text(tokenizer, text).tobytes() for text in input_texts
    ]


def test_packing_is_deterministic_with_duplicate_rows_and_ties(table):
    data = [(None, 6, "old")] * 4 + [(n, 4, "old") for n in range(4)] + [(9, 10, "old")]
    chunks_df = with_conflicting_columns(
        table(data, "doc_id long, length long, offset string")
    )
    packed_df = pack_chunks(chunks_df, 10)
    assert rows(packed_df["sequence_id", "offset", "length"]) == sorted(
        [
            (0, 0, 10),
            *(
                (sequence_id, *span)
                for sequence_id in range(1, 5)
                for span in [(0, 6), (6, 4)]
            ),
        ]
    )
    assert rows(packed_df) == rows(pack_chunks(chunks_df.repartition(4), 10))


def test_assemble_sequences_skips_duplicate_and_null_chunks(table):
    first_ids, second_ids = (np.array(ids, "<u4").tobytes() for ids in ([5], [6, 7]))
    data = [
        (0, 1, 2, second_ids),
        (0, 0, 1, first_ids),
        (0, 0, 1, first_ids),
        (None, 0, 1, first_ids),
        (1, 0, 1, None),
    ]
    chunks_df = with_conflicting_columns(
        table(data, "sequence_id long, offset long, length long, ids binary")
    )
    assert rows(assemble_sequences(chunks_df, 5)) == [
        (0, first_ids + second_ids + bytes(8), [0, 1], 3, 2)
    ]
    assert assemble_sequences(chunks_df.limit(0), 5).count() == 0


def test_empty_input_returns_no_chunks(table):
    assert jobs.build_packing_manifest(table([], DOCS_SCHEMA)).count() == 0


def test_job_packs_every_token_exactly_once_with_low_padding(spark, corpus, documents):
    chunks_pdf = jobs.packed_sequences(spark, corpus).toArrow().to_pandas()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in documents["text"].items():
        ids = encode_text(tokenizer, text)
        doc_chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in doc_chunks.items()
        ]
    assert sorted(chunks_pdf.iloc[:, :5].itertuples(index=False, name=None)) == expected

    chunks_pdf = chunks_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = chunks_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        chunks_pdf["offset"] == end_offsets - chunks_pdf["length"]
    ).all() and end_offsets.max() <= 4096
    assert (
        chunks_pdf["length"].sum() >= 0.99 * 4096 * chunks_pdf["sequence_id"].nunique()
    )
