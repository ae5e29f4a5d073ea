import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import tiles
from rooftally.llm.edit_distance import within_edit_distance
from rooftally.llm.line_dedup import deduplicate_lines
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, generate_edge_case_texts, words_of


def close(left: str, right: str, max_distance: int) -> bool:
    if abs(len(left) - len(right)) > max_distance:
        return False
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1] <= max_distance


@settings(max_examples=3000, deadline=None, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_levenshtein(left, right, max_distance):
    assert within_edit_distance(left, right, max_distance) == close(
        left, right, max_distance
    )


def brute_force(texts: list, max_distance: int, min_chars: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        output_lines, statuses = [], []
        for line in (text or "").split("\n"):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_chars
            )
            if not words_of(line):
                output_lines.append(line)
                continue
            if line in seen:
                statuses.append("exact")
            elif any(close(line, other, max_distance) for other in candidates):
                statuses.append("near")
            else:
                statuses.append("kept")
                output_lines.append(line)
            seen.add(line)
        counts = len(statuses), statuses.count("exact"), statuses.count("near")
        results.append((doc_id, *counts, "\n".join(output_lines)))
    return results


@pytest.mark.parametrize("limit", [1, 3])
def test_line_deduplication_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(tiles, "SIDE_ROWS", 16)
    rng = random.Random(limit)

    def add_typos(line: str) -> str:
        for _ in range(rng.randint(0, 5)):
            pos = rng.randint(0, len(line))
            replacement = rng.choice(["", "x", "語", "🙂"])
            line = line[:pos] + replacement + line[pos + rng.randint(0, 1) :]
        return line

    base_lines = [
        "".join(rng.choices("abcdé ", k=rng.randint(5, 18))) for _ in range(60)
    ]
    base_lines += ["a very hot line"] * 30 + ["", " "] * 3
    texts = ["\n".join(map(add_typos, rng.choices(base_lines, k=5))) for _ in range(90)]
    texts += generate_edge_case_texts(rng)

    result_df = deduplicate_lines(
        documents(spark, list(enumerate(texts))), limit, min_chars=8
    )
    assert collect_sorted_rows(result_df) == brute_force(texts, limit, 8)


def test_keeps_lines_in_one_duplicate_row_and_compares_long_lines_in_full(spark):
    line = "long " * 5000
    rows = [(1, line), (1, line), (None, f"x{line}y\n\nnew"), (2, f"{line}more")]
    assert collect_sorted_rows(deduplicate_lines(documents(spark, rows))) == [
        (None, 2, 0, 1, "\nnew"),
        (1, 1, 0, 0, line),
        (1, 1, 1, 0, ""),
        (2, 1, 0, 0, f"{line}more"),
    ]


def test_empty_input_returns_no_lines(spark):
    assert collect_sorted_rows(deduplicate_lines(documents(spark, []))) == []
