import pytest

from tests.comparison import rows
from textmatrix.operators.ordering import with_group_row_number


@pytest.mark.parametrize("window_rows", [50, 10_000])
def test_group_row_number_matches_window_function_for_large_and_small_groups(
    spark, window_rows
):
    df = spark.range(900).selectExpr(
        "if(id < 600, id % 2, id div 7) AS key", "id % 5 AS v"
    )
    df = df.selectExpr("key", "nullif(v, 3) AS v")
    expected = df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY v)")
    actual = with_group_row_number(df, ["key"], ["v"], window_rows)
    assert rows(actual.fillna(-1)) == rows(expected.fillna(-1))
