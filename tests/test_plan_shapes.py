"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from textmatrix.jobs.multiplication import build_single_pair
from textmatrix.operators.matrix.kernels import STANDARD_ARITHMETIC, Arithmetic
from textmatrix.operators.matrix.products import multiply_dense
from textmatrix.operators.matrix.sparse import top_k_per_row
from textmatrix.operators.text import counts, lines
from textmatrix.plans import inputs, matrices, text
from textmatrix.sources.tables import read_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffles(df):
    return re.findall(r"\bExchange (\w+)", get_executed_plan(df))


@pytest.mark.parametrize(
    "query",
    [
        text.read_lines_with_offsets,
        text.line_token_counts,
        text.file_statistics,
        text.tokenize,
    ],
)
def test_per_file_queries_do_not_shuffle(spark, awkward_dir, query):
    assert get_shuffles(query(spark, awkward_dir)) == []


def test_counts_run_in_jvm_with_partial_aggregation_and_one_shuffle(spark, awkward_dir):
    for df in (
        counts.word_counts(inputs.corpus(spark, awkward_dir)),
        counts.word_and_text_counts(inputs.corpus(spark, awkward_dir)),
        lines.tokens_per_offset(inputs.read_corpus_lines(spark, awkward_dir)),
    ):
        assert get_shuffles(df) == ["hashpartitioning"]
        assert "partial_" in get_executed_plan(df) and not re.search(
            "Python|Arrow|Pandas", get_executed_plan(df)
        )
        assert "ReadSchema: struct<file_name:string,body:string>" in get_executed_plan(
            df
        )


def test_text_is_tokenized_once(spark, awkward_dir):
    for count_fn in (counts.word_counts, counts.word_and_text_counts):
        assert (
            get_executed_plan(count_fn(inputs.corpus(spark, awkward_dir))).count(
                r", [^ \t\n\r\f]+, 0)"
            )
            == 1
        )


def test_matrix_line_is_parsed_once(spark, awkward_dir):
    assert (
        get_executed_plan(inputs.read_cells_and_pairs(spark, awkward_dir)[0]).count(
            "RLIKE"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("n", "arithmetic", "n_shuffles"),
    [
        (2048, STANDARD_ARITHMETIC, 1),
        (2049, STANDARD_ARITHMETIC, 2),
        (2049, Arithmetic(single_precision=True), 1),
    ],
)
def test_tiles_are_reshuffled_only_to_sum_partial_products(
    spark, n, arithmetic, n_shuffles
):
    pair = build_single_pair(spark, 200, n, 1)
    boundary_cells = (
        "(0, 0L, 0L, 2D), (1, 0L, 0L, 3D), (0, 0L, n - 1, 4D), (1, n - 1, 0L, 5D)"
    )
    cells = pair.selectExpr("*", f"inline(array({boundary_cells})) AS (tag, i, j, v)")
    product = multiply_dense(cells, pair, arithmetic)
    assert get_shuffles(product).count("shufflepartitionidpassthrough") == n_shuffles
    assert {row.i: row.v for row in product.collect()} == dict.fromkeys(
        range(200), 0
    ) | {0: 26}


def test_top_k_applies_partial_limit_before_shuffle(spark, awkward_dir):
    top_k = top_k_per_row(read_table(spark, awkward_dir, "tall_cells"))
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(top_k))


def test_elementwise_needs_one_shuffle_and_no_join(spark, awkward_dir):
    result = matrices.matrix_elementwise(spark, awkward_dir)
    assert get_shuffles(result) == [
        "hashpartitioning"
    ] and "Join" not in get_executed_plan(result)


def test_running_totals_avoid_single_partition_window(spark, awkward_dir):
    assert get_shuffles(text.frequency_histogram(spark, awkward_dir)) == [
        "hashpartitioning"
    ]
