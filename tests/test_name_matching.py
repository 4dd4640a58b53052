"""Tests for fuzzy name matching, verified against a brute-force pairwise comparison."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest

from fleetwright.operators.common.spelling import find_fuzzy_matches
from fleetwright.queries.forecasts import warehouse_name_matches
from tests.support import run_sql, sorted_rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def assert_finds_all_matches(
    spark, query_texts: set[str], reference_texts: set[str], skew_threshold: int
) -> None:
    dfs = (
        spark.createDataFrame(pa.table({"text": sorted(texts)}))
        for texts in (query_texts, reference_texts)
    )
    distances = (
        (text, match, edit_distance(text, match))
        for text in query_texts
        for match in reference_texts
    )
    expected = sorted(row for row in distances if row[2] <= 2)
    assert {distance for _, _, distance in expected} == {0, 1, 2}
    assert sorted_rows(find_fuzzy_matches(*dfs, skew_threshold)) == expected


@pytest.mark.parametrize("crowded_above", [1, 1000])
def test_finds_all_matches_for_short_strings(spark, crowded_above):
    texts = {
        "".join(chars)
        for length in range(5)
        for chars in product("aé🛵", repeat=length)
    }
    assert_finds_all_matches(spark, texts, texts, crowded_above)


@pytest.mark.parametrize("crowded_above", [3, 1000])
def test_finds_all_matches_for_long_strings_with_common_prefix(spark, crowded_above):
    rng = Random(5)
    reference_texts = {
        f"{'central store beside the old harbour road ' * (number % 3)}no {number} east"
        for number in range(90)
    }

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", "x", "1"]) + text[pos + rng.randrange(2) :]
            )
        return text

    assert_finds_all_matches(
        spark,
        set(map(add_typos, sorted(reference_texts))),
        reference_texts,
        crowded_above,
    )


def test_suggestions_for_unmatched_warehouses(spark, data_dir):
    def load_normalized_names(table: str) -> dict[str, str]:
        rows = sorted_rows(
            run_sql(
                data_dir,
                f"SELECT DISTINCT warehouse FROM {table} WHERE warehouse IS NOT NULL",
            )
        )
        return {
            name: "".join(
                char.lower() if char.isascii() else char
                for char in name
                if char not in " \xa0_"
            )
            for (name,) in rows
        }

    reference_names = load_normalized_names("warehouse_utilization")
    expected = []
    for name, text in load_normalized_names("order_forecast").items():
        if name not in reference_names:
            distances = (
                (edit_distance(text, ref_text), ref_name)
                for ref_name, ref_text in reference_names.items()
            )
            matches = [candidate for candidate in distances if candidate[0] <= 2]
            distance, suggestion = min(matches, default=(None, None))
            expected.append((name, suggestion, distance, len(matches)))
    assert sorted_rows(warehouse_name_matches(spark, data_dir)) == expected
