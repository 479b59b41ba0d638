"""Test that every query expressible in SQL returns the same result as its DuckDB reference statement."""

import pyarrow as pa
import pytest

from chartreach.queries import available_queries
from chartreach.queries.statements import has_statement
from tests.helpers import assert_same_rows

QUERIES_WITH_STATEMENTS = [
    pytest.param(name, marks=pytest.mark.queries(name))
    for name in available_queries()
    if has_statement(name)
]
DESCENDING_SORT_COLUMNS = {
    "chart_longevity": "avg_chart_days",
    "feature_profile": "cnt",
    "stream_correlation": "cnt",
    "stream_concentration": "cv",
}


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_query_matches_reference_sql(dataset, name):
    actual = dataset.arrow_result(name)
    expected = dataset.arrow_stated(name)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type.id == expected_field.type.id, actual_field.name
    comparison_schema = pa.schema(
        [field.with_nullable(True) for field in actual.schema]
    )
    assert_same_rows(actual.to_pylist(), expected.cast(comparison_schema).to_pylist())


@pytest.mark.parametrize("suffix", ["", "_sql"])
@pytest.mark.parametrize("name", DESCENDING_SORT_COLUMNS)
def test_results_are_sorted_descending_with_nulls_last(dataset, name, suffix):
    values = [
        row[DESCENDING_SORT_COLUMNS[name]] for row in dataset.result(name + suffix)
    ]
    assert values == sorted(
        values, key=lambda value: (value is None, -round(value or 0, 12))
    )
