import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from haulcast.llm.merkle import (
    Manifest,
    MerkleScheme,
    compute_root_from_proof,
    proof_digest,
)
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import get_physical_plan, rows

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """Return the Merkle root of the nodes and, for each node, the sibling hashes on its path to the root."""
    siblings, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(siblings, positions):
            start = position - position % arity
            proof += nodes[start:position] + nodes[position + 1 : start + arity]
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], siblings


def brute_force_proofs(data: list[tuple], arity: int) -> Counter:
    groups = defaultdict(list)
    for row in sorted(
        data, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        groups[row[2]].append(row)
    groups = [
        groups[lang]
        for lang in sorted(
            groups, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    subtrees = [tree(list(map(leaf_of, group)), arity) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return Counter(
        (row[0], leaf_of(row), subroot, root, digest(*leaf_proof, *subroot_proof))
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    )


def listed(proofs_df) -> Counter:
    return Counter(
        rows(
            proofs_df.select("doc_id", "leaf", "subroot", "root", proof_digest("proof"))
        )
    )


@pytest.fixture(scope="module")
def data() -> list[tuple]:
    """Return synthetic rows with group sizes around powers of eight, one heavily skewed group, and edge cases."""
    group_sizes = {
        "en": 700,
        "de": 65,
        "fr": 64,
        "es": 9,
        "": 8,
        "Z": 2,
        "\uffff": 1,
        "\U00010000": 1,
        "é": 7,
        None: 17,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    records = [
        (n * 7919 % 1009 - 500, "web", lang, n, random_text(n, 3))
        for n, lang in enumerate(langs)
    ]
    records += [
        (None,) * 5,
        (None, "", "en", 0, ""),
        (600, "-", "en", None, "naïve 😀"),
    ]
    records += [(601, None, "en", -1, "x " * 10**6)]
    return (
        records
        + [(602, "a", "en", 1, "first"), (602, "a", "en", 1, "second")]
        + [(603, "b", "en", 4, "copy")] * 400
    )


@pytest.fixture(scope="module")
def manifest(table, data):
    return MerkleScheme().build(
        with_conflicting_columns(table(data, DOCS_SCHEMA)).repartition(5)
    )


def test_proofs_match_brute_force_on_edge_cases(manifest, data, without_broadcasts):
    assert listed(manifest.proofs()) == brute_force_proofs(data, 8)
    assert rows(manifest.subroots()["lang", "n_rows"])[:3] == [
        (None, 18),
        ("", 8),
        ("Z", 2),
    ]


def test_root_can_be_recomputed_from_stored_leaf_and_proof(spark, manifest, tmp_path):
    manifest.proofs().write.parquet(f"{tmp_path}/proofs")
    roots_df = (
        spark.read.parquet(f"{tmp_path}/proofs")
        .select(compute_root_from_proof("leaf", "proof"))
        .distinct()
    )
    assert rows(roots_df) == [(manifest.root,)]


def test_saved_manifest_detects_modified_missing_and_added_rows(
    spark, table, manifest, data, tmp_path
):
    manifest.save(str(tmp_path))
    updates = {
        data[0]: (*data[0][:4], "other text"),
        data[1]: (*data[1][:2], "moved", *data[1][3:]),
    }
    updates[602, "a", "en", 1, "second"] = (602, "a", "en", 1, "third")
    tampered_data = [updates.get(row, row) for row in data if row != data[2]] + [
        (999, "web", "en", 3, "new")
    ]
    results = (
        Manifest.load(spark, str(tmp_path))
        .verify(with_conflicting_columns(table(tampered_data, DOCS_SCHEMA)))
        .collect()
    )
    failed = sorted(
        (row.doc_id, bool(row.leaf), bool(row.folded_root))
        for row in results
        if not row.verified
    )
    modified = [(row[0], True, True) for row in updates]
    assert failed == sorted([*modified, (data[2][0], True, False), (999, False, False)])
    assert len(results) == len(data) + 1


@pytest.mark.parametrize(("size", "arity"), [(1, 8), (5, 2)])
def test_small_trees_and_other_arities(table, size, arity):
    data = [(n, "web", "en", 1, "x") for n in range(size)]
    assert listed(
        MerkleScheme(arity=arity).build(table(data, DOCS_SCHEMA)).proofs()
    ) == brute_force_proofs(data, arity)


def test_proof_plan_avoids_whole_group_windows_and_shuffling_siblings_with_leaves(
    manifest,
):
    plan = get_physical_plan(manifest.proofs())
    assert "SinglePartition" not in plan and "collect_list" not in plan
    assert all(
        "stretch" in keys
        for keys in re.findall(r"windowspecdefinition\((.*?)specified", plan)
    )
    assert re.search("Exchange|Window", plan)[0] == "Window"


def test_empty_input_has_no_root(table):
    empty_df = table([], DOCS_SCHEMA)
    manifest = MerkleScheme().build(empty_df)
    assert manifest.root is None and manifest.verify(empty_df).count() == 0
