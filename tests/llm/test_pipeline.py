from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from haulcast.llm import jobs
from haulcast.llm.frames import store
from tests.llm.support import (
    DOCS_SCHEMA,
    replace_words,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def outputs(spark, table, corpus):
    """Return each stage's output for the corpus plus injected edge-case and synthetic rows with negative IDs."""
    docs_df = jobs.read_corpus_table(spark, corpus, "documents")
    passage = random_text(0, 300)
    # Use different line breaks so that line deduplication does not remove the copy.
    rewrapped = replace_words(
        passage, {n: f"{passage.split()[n]}\n" for n in range(9, 290, 10)}
    )
    injected_texts = {
        -1: None,
        -2: "",
        -3: rewrapped,
        -4: passage,
        -5: random_text(1, 30_000),
        -6: "A footer line",
    }
    injected_texts[-7] = f"{random_text(2, 20)}\na FOOTER line.\nA footer line"
    injected_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_texts.items(), (-4, passage), (None, "no id")]
    ]
    docs_df = with_conflicting_columns(
        docs_df.union(table(injected_rows, docs_df.schema))
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = store(stage(spark, docs_df, corpus))
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df, stage_outputs[name] = (
            result_df,
            result_df.toArrow().to_pandas().fillna({"doc_id": -9}),
        )
    return stage_outputs


def get_injected_doc_ids(output_pdf: pd.DataFrame) -> list[int]:
    return sorted(output_pdf.query("doc_id < 0")["doc_id"], reverse=True)


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(outputs, corpus):
    labels_pdf = pd.read_parquet(f"{corpus}/labels.parquet")
    keep_rates = (
        labels_pdf["doc_id"]
        .isin(outputs["toxicity"]["doc_id"])
        .groupby(labels_pdf["toxic"])
        .mean()
    )
    assert keep_rates[0] >= 0.99 and keep_rates[1] <= 0.2
    assert get_injected_doc_ids(outputs["toxicity"]) == [
        -1,
        -2,
        -3,
        -4,
        -4,
        -5,
        -6,
        -7,
        -9,
    ]


def test_line_dedup_removes_duplicate_lines(outputs):
    docs_pdf = (
        outputs["line_dedup"].dropna(subset="text").drop_duplicates(["doc_id", "text"])
    )
    assert max(Counter("\n".join(docs_pdf["text"]).split("\n")).values()) == 1
    assert (docs_pdf["n_chars"] == docs_pdf["text"].str.len()).all()
    assert get_injected_doc_ids(outputs["line_dedup"]) == [
        -1,
        -2,
        -3,
        -4,
        -4,
        -5,
        -7,
        -9,
    ]


@pytest.mark.parametrize(
    "given, expected",
    [("int(NULL)", [3, 3]), ("'many'", ["many", "many"]), (None, None)],
)
def test_line_dedup_updates_n_chars_only_if_present_and_numeric(
    spark, table, corpus, given, expected
):
    docs_df = table([(1, "one"), (2, "one\ntwo")], DOCS_SCHEMA)
    docs_df = docs_df.selectExpr("*", f"{given} AS n_chars") if given else docs_df
    cleaned_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, corpus)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert not given or [doc.n_chars for doc in cleaned_df.collect()] == expected


def test_near_dedup_keeps_one_document_per_group(outputs):
    assert get_injected_doc_ids(outputs["near_dedup"]) == [-1, -2, -4, -5, -7, -9]


def test_copy_with_edits_in_every_line_is_removed_before_mixing(spark, table, corpus):
    # Synthetic data: a document with long lines, and a copy with four words changed per line.
    lines = [random_text(seed, 80) for seed in range(10, 20)]
    edited_lines = [
        replace_words(
            line, {position: f"changed{position}" for position in (5, 25, 45, 65)}
        )
        for line in lines
    ]
    docs_df, stage_names = table(
        [(1, "\n".join(lines)), (2, "\n".join(edited_lines))], DOCS_SCHEMA
    ), list(dict(corpus_pipeline.STAGES))
    for _, stage in corpus_pipeline.STAGES[
        stage_names.index("line_dedup") : stage_names.index("mixing")
    ]:
        docs_df = store(stage(spark, docs_df, corpus))
    assert [(doc.doc_id, doc.text) for doc in docs_df.collect()] == [
        (1, "\n".join(lines))
    ]


def test_mixing_upsamples_and_downsamples_filtered_documents(outputs):
    sample_counts = outputs["mixing"]["doc_id"].value_counts()
    assert 1 < sample_counts.max() <= 3
    assert set(sample_counts.index) < set(outputs["near_dedup"]["doc_id"]) - {-1, -2}


def test_packing_includes_every_mixed_row(outputs):
    chunks_by_doc = outputs["packing"].groupby("doc_id")
    packed_counts = chunks_by_doc["length"].sum() / chunks_by_doc["doc_tokens"].max()
    assert (
        packed_counts.to_dict() == outputs["mixing"]["doc_id"].value_counts().to_dict()
    )


def test_pipeline_handles_empty_input(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_corpus_table(spark, corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    packed_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
