"""Test line deduplication against hand-computed rows and SQL, with broadcast and join lookups."""

from collections import Counter

import pytest

from pricetrail.llm import queries
from pricetrail.llm.lines import drop_repeated_lines, index_repeated_lines
from tests.llm.corpora import assert_matches_sql, documents, get_query_plan

MANY_LINES_TEXT = "\n".join(f"line number {n}" for n in range(40_000))

# (input row, expected text or None if unchanged, expected n_lines, expected n_dropped)
CASES = [
    ((1, "Shared line here\nshared line here\nnine char"), None, 3, 0),
    (
        (2, "own line\n \tSHARED LINE HERE\r\nnine char\n"),
        "own line\nnine char\n",
        4,
        1,
    ),
    ((3, "shared line here\nshared line here"), "", 2, 2),
    ((3, "shared line here\nshared line here"), "", 2, 2),
    ((4, "only in one document\nonly in one document"), None, 2, 0),
    ((4, "only in one document"), None, 1, 0),
    ((5, "ééééééééé\néééééééééé\nÉCOLE DU SOIR"), None, 3, 0),
    ((6, "ééééééééé\néééééééééé\nécole du soir"), "ééééééééé\nécole du soir", 3, 1),
    ((7, "\xa0shared line here"), None, 1, 0),
    ((8, None), "", 1, 0),
    ((9, ""), "", 1, 0),
    ((None, "shared line here"), None, 1, 0),
    ((-1, MANY_LINES_TEXT), None, 40_000, 0),
    ((10, f"{MANY_LINES_TEXT}\nthe end"), "the end", 40_001, 40_000),
]


@pytest.mark.parametrize("is_small", [True, False])
def test_drops_repeated_lines_with_and_without_broadcast(spark, request, is_small):
    if not is_small:
        request.getfixturevalue("no_broadcasts")
    docs = documents(spark, [row for row, *_ in CASES]).selectExpr(
        "*", "'old' AS n_lines"
    )
    index = index_repeated_lines(docs, lines_per_part=10_000)
    cleaned = drop_repeated_lines(docs, index)
    assert (index.n_lines, index.table.n_parts) == (40_002, 5)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    assert ("Join" in get_query_plan(cleaned)) != is_small
    expected = [
        (row[0], row[1] if text is None else text, *counts)
        for row, text, *counts in CASES
    ]
    actual = cleaned.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_respects_higher_min_docs_threshold(spark):
    docs = documents(spark, ["in all three\nin just two"] * 2 + ["in all three"])
    cleaned = drop_repeated_lines(docs, min_docs=3)
    assert sorted(row.n_dropped for row in cleaned.collect()) == [0, 1, 1]


def test_line_dedup_query_matches_sql(spark, medium_folder):
    actual = queries.line_dedup(spark, medium_folder)
    assert_matches_sql(actual, medium_folder, queries.KEPT_LINES_SQL)
