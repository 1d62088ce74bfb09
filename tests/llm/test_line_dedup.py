import random
import re
from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import regex
import xxhash
from pyspark.sql.functions import explode, split

from haulcast.llm import jobs
from haulcast.llm.line_dedup import FuzzyLineDedup, _compute_sketches
from haulcast.llm.line_probes import BlockingProbes
from haulcast.llm.simhash import BlockIndex, simhash
from tests.llm.support import (
    DOCS_SCHEMA,
    replace_words,
    random_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows


def normalise_line(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def fingerprint(line: str) -> int:
    """Compute the reference SimHash of a line, using XXH64 with seed 42 to match Spark's ``xxhash64``."""
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in line.split()], np.uint64
    )
    weights = np.array([len(word.encode()) for word in line.split()])
    bit_weights = weights @ (hashes.view(np.int64)[:, None] >> np.arange(64) & 1)
    return sum(1 << bit for bit in range(64) if 2 * bit_weights[bit] > weights.sum())


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    char_masks = defaultdict(int)
    all_ones = (1 << len(a)) - 1
    for n, char in enumerate(a):
        char_masks[char] |= 1 << n
    v_pos, v_neg = all_ones, 0
    for char in b:
        diag_zero = (
            (((char_masks[char] & v_pos) + v_pos) ^ v_pos) | char_masks[char] | v_neg
        )
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & all_ones
        v_neg = h_pos & diag_zero & all_ones
    return len(b) + v_pos.bit_count() - v_neg.bit_count()


def find_similar_pairs(lines: list[str]) -> list[tuple[str, str]]:
    """Return all pairs of lines with an edit similarity of at least 0.8.

    Positional q-gram filtering prunes candidates: an edit breaks at most four 4-grams and shifts the rest by at most one.
    """
    lines, pairs = sorted(lines, key=len), []
    lengths = np.array([len(line) for line in lines])
    inverted_index = defaultdict(lambda: (array("i"), array("i")))
    for n, line in enumerate(lines):
        padded, max_edits, hit_ids, hit_offsets, counts = (
            f"^^^{line}$$$",
            len(line) // 5,
            array("i"),
            array("i"),
            [],
        )
        min_id = bisect_left(lines, len(line) - max_edits, key=len)
        postings = [inverted_index[padded[i : i + 4]] for i in range(len(line) + 3)]
        for line_ids, offsets in postings:
            start = bisect_left(line_ids, min_id)
            hit_ids += line_ids[start:]
            hit_offsets += offsets[start:]
            counts.append(len(line_ids) - start)
        hit_ids = np.asarray(hit_ids)
        shifts = np.repeat(np.arange(len(counts)), counts) - hit_offsets
        within_budget = (
            np.abs(shifts) + np.abs(len(line) - lengths[hit_ids] - shifts) <= max_edits
        )
        candidates = np.flatnonzero(
            np.bincount(hit_ids[within_budget]) >= len(line) + 3 - 4 * max_edits
        )
        pairs += [
            (line, lines[other])
            for other in candidates
            if edit_distance(line, lines[other]) <= max_edits
        ]
        for i, (line_ids, offsets) in enumerate(postings):
            line_ids.append(n)
            offsets.append(i)
    return pairs


def brute_force_line_dedup(texts: dict[int, str | None]) -> list[tuple]:
    lines_by_doc = {
        doc_id: [] if text is None else text.split("\n")
        for doc_id, text in sorted(texts.items())
    }
    first_seen = {}
    for doc_id, lines in lines_by_doc.items():
        for line_number, line in enumerate(lines):
            first_seen.setdefault(normalise_line(line), (doc_id, line_number))
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in find_similar_pairs([key for key in first_seen if key])
    ]
    canonical = find_connected_components(first_seen.values(), edges)
    report = []
    for doc_id, lines in lines_by_doc.items():
        removed = [
            n
            for n, line in enumerate(lines)
            if (key := normalise_line(line))
            and canonical[first_seen[key]] != (doc_id, n)
        ]
        text = texts[doc_id] and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        report.append((doc_id, text, len(lines), len(removed), removed))
    return report


def test_simhash_takes_weighted_majority_of_each_bit(table):
    lines = [
        random_text(seed, num_words)
        for seed, num_words in enumerate([1, 2, 3, 4, 126, 127, 128, 70_000])
    ]
    words_df = table(enumerate(lines), "n int, line string").select(
        "n", explode(split("line", " ")).alias("word")
    )
    sketches_df = words_df.groupBy("n").agg(
        simhash("xxhash64(word)", "octet_length(word)")
    )
    assert [sketch % 2**64 for _, sketch in rows(sketches_df)] == list(
        map(fingerprint, lines)
    )


def test_simhash_with_16_bit_counters_is_exact_up_to_counter_limit(table):
    lines = [
        random_text(seed, num_words)
        for seed, num_words in enumerate([1, 2, 3, 4, 2000])
    ]
    lines += [
        "x" * (2**15 - 1),
        f"{'x' * 2**14} {'y' * (2**14 - 1)}",
        f"{'x' * 16_383} {'y' * 16_383}",
    ]
    words_df = table(enumerate(lines), "n int, line string").select(
        "n", explode(split("line", " ")).alias("word")
    )
    sketches_df = words_df.groupBy("n").agg(
        simhash("xxhash64(word)", "octet_length(word)", counter_bits=16)
    )
    assert [sketch % 2**64 for _, sketch in rows(sketches_df)] == list(
        map(fingerprint, lines)
    )


def test_sketches_are_correct_for_lines_that_overflow_16_bit_counters(table):
    unspaced = random_text(1, 9000).replace(" ", "")
    lines = [unspaced[:size] for size in (100, 8191, 8192, 30_000)]
    data = [(n, len(line), n, line) for n, line in enumerate(lines)]
    sketches_df = _compute_sketches(
        table(data, "digest long, length int, id long, line string"),
        BlockingProbes(0.8, 0.03),
    )
    ngrams = (
        " ".join({line[i : i + 4] for i in range(len(line) - 3)}) for line in lines
    )
    assert [
        sketch % 2**64 for _, sketch in rows(sketches_df["id", "sketch"])
    ] == list(map(fingerprint, ngrams))


def test_block_count_grows_with_corpus_size():
    assert [
        BlockIndex.for_items(count, 3).blocks for count in (0, 10**6, 10**9, 10**11)
    ] == [4, 4, 5, 6]


def test_report_matches_brute_force_on_edge_cases(
    table, without_broadcasts, stored_plans
):
    base = random_text(1, 150)
    variants = [replace_words(base, {n: f"changed{n}"}) for n in range(12)] + [
        f"inserted {base}",
        base.partition(" ")[2],
    ]
    shuffled = " ".join(sorted(base.split()))
    texts = [
        None,
        "",
        "\n\n",
        "---\n---",
        "Sign up, NOW!\nown line\nsign   up now",
        "sign up now\r\n\nÉCOLE",
        "école",
    ]
    texts += [
        f"{random_text(n + 9, 12)}\n{line}\nThe footer"
        for n, line in enumerate([*variants, base, shuffled])
    ]
    texts += [random_text(2, 60_000), random_text(2, 60_000).upper(), "again\n" * 3000]
    docs = dict(zip(range(len(texts), 0, -1), texts))
    report_df = FuzzyLineDedup().report(
        with_conflicting_columns(table(docs.items(), DOCS_SCHEMA)).repartition(3)
    )
    assert rows(report_df) == brute_force_line_dedup(docs)

    remaining = "\n".join(text or "" for _, text, *_ in rows(report_df)).split("\n")
    assert (
        shuffled in remaining and sum(variant in remaining for variant in variants) == 0
    )
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*stored_plans, get_physical_plan(report_df)])
    )


def test_transitively_similar_lines_form_one_cluster(table):
    words = random_text(3, 70, "abcdefgh").split()
    lines = [" ".join(words[start : start + 40]) for start in range(0, 30, 1)]
    assert 5 * edit_distance(lines[0], lines[-1]) > len(lines[0])
    assert all(
        (fingerprint(a) ^ fingerprint(b)).bit_count() > 0
        for a, b in combinations(lines[::10], 2)
    )
    actual = rows(
        FuzzyLineDedup(radius=12).report(table(enumerate(lines), DOCS_SCHEMA))
    )
    assert actual == brute_force_line_dedup(dict(enumerate(lines)))
    assert [text for _, text, *_ in actual if text] == lines[:1]


def test_removes_near_duplicates_regardless_of_simhash_distance(table):
    # Synthetic lines of varying length, with every sixth word replaced or with typos.
    lines = [
        random_text(seed, num_words)
        for seed, num_words in enumerate([*range(1, 60), 95, 300, 310, 500])
    ]
    reworded = [
        replace_words(line, dict.fromkeys(range(5, line.count(" "), 6), "other"))
        for line in lines[::2]
    ]
    mistyped = [re.sub(r"(.{11}).", r"\g<1>0", line) for line in lines[1::2]]
    truncated = [
        random_text(size + 99, 500).replace(" ", "x")[:size]
        for size in (25, 80, 250, 2000, 15, 35, 110)
    ]
    truncated += [line[: len(line) * 4 // 5] for line in truncated]
    docs = dict(enumerate([*lines, *reworded, *mistyped, *truncated, "house", "mouse"]))
    actual = rows(FuzzyLineDedup().report(table(docs.items(), DOCS_SCHEMA)))
    assert actual == brute_force_line_dedup(docs)
    assert [text for _, text, *_ in actual if text] == [*lines, *truncated[:7], "house"]


def test_recall_is_at_least_90_percent_across_lengths_and_edit_rates(table):
    # Synthetic near-duplicates with random character substitutions, or with word insertions, deletions and substitutions.
    rng, scenarios, texts = random.Random(0), [], []

    def add_typos(line: str, edit_rate: float) -> str:
        positions = set(rng.sample(range(len(line)), int(edit_rate * len(line))))
        return "".join(
            rng.choice("0123456789") if i in positions else char
            for i, char in enumerate(line)
        )

    def edit_words(line: str, edit_rate: float) -> str:
        words, total_edits = line.split(), 0
        for i in rng.sample(range(len(words)), len(words)):
            replacement = rng.choice(["", f"{words[i]} {i:05}", f"{i:05}"])
            total_edits += edit_distance(f"{words[i]} ", f"{replacement} ".lstrip())
            words[i] = (
                replacement
                if total_edits <= edit_rate * len(line) / (1 + edit_rate)
                else words[i]
            )
        return " ".join(filter(None, words))

    for scenario in product((12, 40, 120), (0.1, 0.15, 0.19), (add_typos, edit_words)):
        num_words, edit_rate, apply_edits = scenario
        for _ in range(100):
            texts += [
                line := random_text(len(texts), num_words),
                apply_edits(line, edit_rate),
            ]
            scenarios.append(scenario)
    removed_counts = [
        n
        for _, n in rows(
            FuzzyLineDedup().report(table(enumerate(texts), DOCS_SCHEMA))[
                "doc_id", "n_removed"
            ]
        )
    ]
    detected = Counter(
        scenario
        for scenario, n_removed in zip(scenarios, removed_counts[1::2])
        if n_removed
    )
    assert (
        not any(removed_counts[::2])
        and min(detected[scenario] for scenario in scenarios) >= 90
    )


def test_very_long_lines_and_lines_without_spaces_are_compared_in_full(table):
    long_line = random_text(1, 40_000)
    ideographs = "".join(map(chr, range(0x4E00, 0x4F00)))
    unspaced = random_text(2, 60, ideographs).replace(" ", "")
    duplicates = [
        replace_words(long_line, dict.fromkeys(range(0, 40_000, 50), "")),
        re.sub(r"(.{19})\w", r"\g<1>0", long_line),
    ]
    duplicates += [f"新{unspaced[:150]}文字{unspaced[150:-1]}"]
    originals = [
        long_line,
        unspaced,
        random_text(3, 800),
        f"{random_text(3, 560)} {random_text(4, 240)}",
    ]
    actual = rows(
        FuzzyLineDedup().report(
            table(enumerate([*originals, *duplicates]), DOCS_SCHEMA)
        )
    )
    assert [n_removed for *_, n_removed, _ in actual] == [0] * len(originals) + [
        1
    ] * len(duplicates)


def test_clean_preserves_schema_and_drops_only_emptied_documents(table):
    data = [
        (None, "first"),
        (1, "first\nsecond"),
        (1, "first\nsecond"),
        (2, "second\n--"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(table(data, DOCS_SCHEMA))
    cleaned_df = FuzzyLineDedup().clean(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert rows(cleaned_df["doc_id", "text"]) == [
        (None, "first"),
        (1, "second"),
        (1, "second"),
        (3, None),
        (4, ""),
    ]


def test_empty_input_returns_empty_report(table):
    assert FuzzyLineDedup().report(table([], DOCS_SCHEMA)).count() == 0


def test_job_matches_brute_force(spark, corpus, documents):
    assert rows(jobs.deduplicated_lines(spark, corpus)) == brute_force_line_dedup(
        documents["text"].to_dict()
    )
