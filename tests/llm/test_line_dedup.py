import random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, table
from tests.support.compare import sorted_rows
from tests.support.plans import FORCE_LARGE_TABLE_CONF, get_executed_plan
from tripmart.llm.line_dedup import remove_repeated_lines


def brute_force(rows, window_size):
    seen, expected = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        non_blank_lines = [
            (index, content)
            for index, line in enumerate(lines)
            if (content := line.encode().strip())
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(*non_blank_lines[start : start + window_size])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        expected.append(
            (
                doc_id,
                None if text is None else deduped_text,
                len(lines),
                len(removed_indices),
            )
        )
    return sorted_rows(expected)


def test_overlapping_windows_remove_entire_passage(spark):
    texts = ["a b c d e", "x a b c d y", "a b z c d", "a b c", "p q r p q r"]
    deduped_df = remove_repeated_lines(
        table(spark, [(n, text.replace(" ", "\n")) for n, text in enumerate(texts)])
    )
    assert [text.replace("\n", " ") for _, text, *_ in sorted_rows(deduped_df)] == [
        "a b c d e",
        "x y",
        "a b z c d",
        "",
        "p q r",
    ]


@pytest.mark.parametrize(
    "length, session", [(3, {}), (3, FORCE_LARGE_TABLE_CONF), (1, {})]
)
def test_line_dedup_matches_sequential_reference(spark, settings, length, session):
    settings(session)
    rng = random.Random(length)
    lines = [*"abcdefg", "ab", " a\r", "A", "", " \t", "é"]
    texts = [
        "\n".join(rng.choices(lines, k=count))
        for count in [*range(25), *range(25), 5000]
    ]
    texts += [*EDGE_CASE_TEXTS, *["same\nthree\nlines"] * 30]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert sorted_rows(
        remove_repeated_lines(table(spark, rows), length)
    ) == brute_force(rows, length)


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = table(
        spark,
        [
            (1, "a\nb\nc"),
            (1, "a\nb\nc"),
            (None, "a\nb\nc\nd"),
            (2, "a\nb\nc"),
            (2, "x\ny\nz"),
        ],
    )
    extra_cols = ("id", "row", "lines", "starts", "kept", "a.b")
    deduped_df = remove_repeated_lines(
        docs.withColumns({name: F.lit(name) for name in (*extra_cols, "n_lines")})
    )
    expected = [
        (1, "a\nb\nc", 3, 0),
        (1, "a\nb\nc", 3, 0),
        (2, "", 3, 3),
        (2, "x\ny\nz", 3, 0),
        (None, "d", 4, 3),
    ]
    assert sorted_rows(deduped_df) == [
        (*row[:2], *extra_cols, *row[2:]) for row in expected
    ]
    assert get_executed_plan(deduped_df).count("split(") == 1
