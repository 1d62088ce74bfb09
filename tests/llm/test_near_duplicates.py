import random
import string
from collections import Counter, defaultdict
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulcast.llm import jobs, jobs_sql, linking
from haulcast.llm.jaccard import JaccardVerifier
from haulcast.llm.minhash import MultiIndex, compute_shingle_sets
from haulcast.llm.near_duplicates import NearDuplicateDetector
from tests.llm.support import (
    DOCS_SCHEMA,
    split_on_ascii_whitespace,
    replace_words,
    random_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple]:
    words = split_on_ascii_whitespace((text or "").translate(ASCII_LOWERCASE_MAP))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(texts: dict[int, str | None], threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_idx, shingle_set in enumerate(shingle_sets.values()):
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_idx)
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    ids = np.array(list(shingle_sets))
    for batch in batched(Counter(map(tuple, inverted_index.values())).items(), 500):
        membership = np.stack(
            [
                np.bincount(doc_indices, minlength=len(shingle_sets))
                for doc_indices, _ in batch
            ]
        ).astype(float)
        intersections += (
            membership.T * [count for _, count in batch] @ membership
        ).astype(np.int64)
    unions = (
        intersections.diagonal() + intersections.diagonal()[:, None] - intersections
    )
    edges = ids[
        np.argwhere(
            np.triu(
                (intersections > 0) & (100 * intersections >= threshold_pct * unions), 1
            )
        )
    ].tolist()
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in find_connected_components(texts, edges).items()
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.text("aAéÉ \t\n\x0b\x0c\r\x1c\xa0", max_size=30), min_size=2, max_size=4
    )
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts):
    hashed = compute_shingle_sets(pa.array(texts), 5)
    assert list(map(len, hashed)) == [len(shingles(text)) for text in texts]
    assert len(np.intersect1d(*hashed[:2])) == len(
        shingles(texts[0]) & shingles(texts[1])
    )


def test_signature_distances_match_binomial_mean_and_variance():
    index = MultiIndex.for_similarity(0.85, 1e-4)
    rng = np.random.default_rng(0)
    unions = rng.integers(2**63, size=(2000, 200), dtype=np.uint64)
    diff_bits = index.sign(list(unions[:, :185])) ^ index.sign(list(unions[:, 15:]))
    distances = sum(
        (diff_bits >> (9 * symbol)) & 255 != 0 for symbol in range(index.symbols)
    ).sum(axis=1)
    signature_length = index.chunks * index.symbols
    assert distances.mean() == pytest.approx(0.15 * signature_length, rel=0.03)
    assert distances.var() == pytest.approx(0.15 * 0.85 * signature_length, rel=0.15)


def test_pairs_within_hamming_radius_share_a_bucket(table):
    index = MultiIndex(chunks=6, symbols=7)
    base = np.random.default_rng(1).integers(255, size=(6, 7))
    variants = [base]
    # Two mismatches in every chunk but one: the largest, most evenly spread distance within the radius.
    for closest_chunk in range(6):
        for position in range(7):
            mismatches = np.zeros((6, 7), int)
            mismatches[:, [position, position - 1]] = 1
            mismatches[closest_chunk, position - 1] = 0
            variants.append(base + mismatches)
    variants.append(base + (np.arange(7) < 2))
    packed = [(variant @ (1 << 9 * np.arange(7))).tolist() for variant in variants]
    entries_df = index.entries(table(enumerate(packed), "id long, sketch array<long>"))
    candidates_df = (
        entries_df.alias("a").join(entries_df.alias("b"), "bucket").filter("a.id = 0")
    )
    matches_df = candidates_df.filter(index.are_close("a.sketch", "b.sketch"))
    assert rows(matches_df.select("b.id").distinct()) == [
        (variant_id,) for variant_id in range(len(variants) - 1)
    ]


def test_groups_match_brute_force_on_edge_cases(table, without_broadcasts):
    base_text = random_text(1, 104)
    long_text = random_text(2, 120_000)
    chain_words = random_text(3, 400).split()
    texts = [None, "", " \n\t", None, "one", "ONE", "one two", "two one", "É a", "é a"]
    texts += ["x " * 50, "x x x x x", "x x x x"]
    texts += [
        long_text,
        replace_words(long_text, {119_999: "end"}),
        random_text(2, 60_000),
    ]
    # One pair with a Jaccard similarity of exactly 85%, and another with 84%.
    texts += [base_text, random_text(1, 89), random_text(4, 104), random_text(4, 88)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 10)]
    texts += [
        replace_words(random_text(5, 60), {n % 60: f"variant{n}"}) for n in range(120)
    ] + [random_text(6, 30)] * 100
    # A common prefix with suffixes of varying length: some are near-duplicates, others only share buckets.
    texts += [
        f"{random_text(7, 100)} {random_text(n, 1 + n % 40)}" for n in range(100, 300)
    ]
    docs = dict(zip(range(len(texts), 0, -1), texts))
    groups_df = NearDuplicateDetector(similarity=0.85).groups(
        with_conflicting_columns(table(docs.items(), DOCS_SCHEMA)).repartition(3)
    )
    assert rows(groups_df) == brute_force_groups(docs, 85)


def versions(num_docs: int, edit_counts: tuple[int, ...]) -> dict[int, str]:
    """Generate synthetic versions of one text with a few words changed, so many pairs are near 85% similarity."""
    rng = random.Random(num_docs)
    base_text = random_text(8, 200)
    edits_per_doc = (
        {
            position: f"new{n}"
            for position in rng.sample(range(200), rng.choice(edit_counts))
        }
        for n in range(num_docs)
    )
    return {n: replace_words(base_text, edits) for n, edits in enumerate(edits_per_doc)}


def test_pairs_and_tiled_rows_scale_linearly_with_version_count(table, monkeypatch):
    monkeypatch.setattr(linking, "TILE_LOAD", 100_000)
    pair_counts = Counter()
    tiled_row_counts = Counter()
    original_confirm = JaccardVerifier.confirm
    original_compare = JaccardVerifier.compare

    def confirm_spy(verifier, pairs_df):
        pair_counts[num_docs] += pairs_df.count()
        return original_confirm(verifier, pairs_df)

    def compare_spy(verifier, unmatched_df, candidates_df):
        edges_df = original_compare(verifier, unmatched_df, candidates_df)
        pair_counts[num_docs] += edges_df.count()
        tiled_row_counts[num_docs] += unmatched_df.count() + candidates_df.count()
        return edges_df

    monkeypatch.setattr(JaccardVerifier, "confirm", confirm_spy)
    monkeypatch.setattr(JaccardVerifier, "compare", compare_spy)
    for num_docs in (250, 2000):
        docs = versions(num_docs, (1, 2, 3, 4))
        assert rows(
            NearDuplicateDetector(similarity=0.85).groups(
                table(docs.items(), DOCS_SCHEMA)
            )
        ) == brute_force_groups(docs, 85)
        assert (
            pair_counts[num_docs] <= 2 * num_docs
            and 0 < tiled_row_counts[num_docs] <= 2 * num_docs
        )


def test_groups_near_duplicates_that_do_not_match_their_pivot(table, monkeypatch):
    monkeypatch.setattr(linking, "TILE_LOAD", 30_000)
    docs = versions(600, (2, 3))
    expected = brute_force_groups(docs, 85)
    assert 1 < sum(is_kept for *_, is_kept in expected) < 600
    assert (
        rows(
            NearDuplicateDetector(similarity=0.85).groups(
                table(docs.items(), DOCS_SCHEMA)
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(table):
    a = random_text(1, 200)
    b = random_text(2, 200)
    c = random_text(3, 200)
    data = [
        (5, a),
        (5, a),
        (7, replace_words(a, {9: "other"})),
        (None, a),
        (None, b),
        (5, c),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(table(data, DOCS_SCHEMA))
    deduplicated_df = NearDuplicateDetector().keep_one(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(rows(deduplicated_df["doc_id", "text"])) == Counter(
        [(5, a), (None, b), (5, c), (8, None), (9, None)]
    )


def test_empty_input_returns_no_groups(table):
    assert NearDuplicateDetector().groups(table([], DOCS_SCHEMA)).count() == 0


def test_job_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, corpus),
        jobs_sql.NEAR_DUPLICATE_GROUPS,
        corpus,
    )
