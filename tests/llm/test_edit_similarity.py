import random
from fractions import Fraction

from pyspark.sql.functions import collect_list, sort_array

from haulcast.llm import linking
from haulcast.llm.edit_similarity import EditSimilarity, EditDistanceVerifier
from tests.llm.support import random_text
from tests.llm.test_line_dedup import edit_distance
from tests.support import rows


def test_large_block_is_split_into_plausible_candidate_groups(table, monkeypatch):
    monkeypatch.setattr(linking, "_SCREENED_PER_SIDE", 4)
    # Synthetic lines: a shared passage followed by words unique to each line.
    passage = " ".join(f"quoted{n}" for n in range(10))
    texts = [
        " ".join([passage, *(f"w{line:02}x{n:02}" for n in range(10 + line))])
        for line in range(30)
    ]
    texts += [
        f"{texts[3]} a",
        texts[7].replace("x", "y"),
        "short one",
        "short ones",
        f"{texts[0]} ab",
    ]
    data = [(n, text, len(text), 0) for n, text in enumerate(texts)]
    lines_df = table(data, "id long, line string, length int, sketch long")
    members_df = lines_df.selectExpr(
        "0L AS pivot", "id", "id AS component", "0L AS main"
    )
    described_df = EditDistanceVerifier(
        lines_df, EditSimilarity(Fraction(4, 5), reach=20)
    ).describe(members_df)
    blocks = described_df.groupBy("pivot").agg(sort_array(collect_list("id"))).collect()
    assert sorted(ids for _, ids in blocks) == [[0, 3, 30, 34], [7, 31], [32, 33]]


def add_character_noise(line: str, edit_rate: float, seed: int) -> str:
    """Return a copy of the line with characters randomly inserted and deleted."""
    rng = random.Random(seed)
    chars = (
        rng.choice(["", f"{char}é"]) if rng.random() < edit_rate else char
        for char in line
    )
    return " ".join("".join(chars).split())


def evaluate_condition(
    table, pairs: list[tuple[str, str]], condition: str
) -> list[bool]:
    data = [
        (n, *((line, len(line), 0) for line in pair)) for n, pair in enumerate(pairs)
    ]
    line_type = "struct<line: string, length: int, sketch: long>"
    return [
        result
        for _, result in rows(
            table(data, f"n int, a {line_type}, b {line_type}").selectExpr(
                "n", condition
            )
        )
    ]


def test_long_lines_with_indels_match_without_full_edit_distance(table):
    lines = [random_text(num_words, num_words) for num_words in (100, 300, 5000)]
    pairs = [
        (line, f"{random_text(1, 5)} {add_character_noise(line, 0.07, 0)}")
        for line in lines
    ]
    condition = EditSimilarity(Fraction(4, 5), reach=20).holds()
    for full_distance_call in ("levenshtein(a.line", "levenshtein(reverse(a.line)"):
        condition = condition.replace(
            full_distance_call, "levenshtein(string(raise_error('compared in full'))"
        )
    assert evaluate_condition(table, pairs, condition) == [True] * 3


def test_condition_matches_edit_distance_on_both_sides_of_threshold(table):
    pairs = []
    for seed in range(150):
        line, edit_rate = random_text(seed, 30 + 2 * seed), 0.1 + seed % 25 / 100
        words = line.split()
        new_words = random_text(
            seed + 999, int(1.3 * edit_rate * line.count(" "))
        ).split()
        replaced_ends = (
            new_words + words[len(new_words) :],
            words[: -len(new_words)] + new_words,
        )
        variants = add_character_noise(line, edit_rate, seed), *map(
            " ".join, replaced_ends
        )
        pairs += [
            (line, variant) if seed % 2 else (variant, line) for variant in variants
        ]
    expected = [5 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs]
    assert 100 < sum(expected) < len(pairs) - 100
    assert (
        evaluate_condition(
            table, pairs, EditSimilarity(Fraction(4, 5), reach=20).holds()
        )
        == expected
    )


def test_lines_sharing_only_a_prefix_are_rejected_without_full_edit_distance(table):
    passage = random_text(0, 8)
    pairs = [
        [f"{passage} {random_text(size + n, size)}"[:size] for n in range(2)]
        for size in (400, 1500, 6000)
    ]
    condition = EditSimilarity(Fraction(4, 5), reach=20).holds()
    for full_distance_call in ("levenshtein(a.line", "levenshtein(reverse(a.line)"):
        condition = condition.replace(
            full_distance_call, "levenshtein(string(raise_error('compared in full'))"
        )
    assert evaluate_condition(table, pairs, condition) == [False] * 3


def test_missing_substring_filter_never_rejects_similar_pairs(table):
    # Synthetic variants that use the full edit budget, with edits either spread out or maximally shifting the line.
    pairs = []
    for first_codepoint in (0x100, 0x4E00, 0x20000):
        for size in range(20, 140):
            line, max_edits = (
                "".join(map(chr, range(first_codepoint, first_codepoint + size))),
                size // 5,
            )
            spread = [
                "".join(new if i % 5 == 4 else old for i, old in enumerate(line))
                for new in ("", "x")
            ]
            dense = "".join(
                "x" if i % 2 and i < 2 * max_edits else old
                for i, old in enumerate(line)
            )
            variants = (
                *spread,
                dense,
                line[max_edits:],
                line[:-max_edits],
                line[max_edits // 2 :] + "x" * (max_edits // 2),
            )
            pairs += [
                pair
                for variant in variants
                for pair in ((line, variant), (variant, line))
            ]
    assert all(5 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs)
    assert set(
        evaluate_condition(
            table,
            pairs,
            EditSimilarity(Fraction(4, 5), reach=20).too_many_runs_are_missing(),
        )
    ) == {False}


def test_lines_with_long_common_prefix_or_suffix_are_compared_on_the_remainder(table):
    # Synthetic lines: with a two-letter alphabet, the distance bounds cannot decide whether the middles are similar.
    pairs = []
    for size in range(100, 700, 10):
        head, tail, *middles = (
            random_text(size + n, size, "aé").replace(" ", "")[:size] for n in range(4)
        )
        for prefix, suffix in ((head, ""), ("", tail), (head, tail[:40])):
            pairs.append(
                [
                    f"{prefix}{middle[:100]}{middle[::-1][:300]}{suffix}"
                    for middle in middles
                ]
            )
    pairs += [("a" * 400, "a" * size) for size in (499, 500, 501)]
    expected = [5 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs]
    assert 5 < sum(expected) < len(pairs) - 5
    assert (
        evaluate_condition(
            table, pairs, EditSimilarity(Fraction(4, 5), reach=20).holds()
        )
        == expected
    )
