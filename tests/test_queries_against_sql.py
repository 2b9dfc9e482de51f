"""Compare every query that can be expressed in SQL with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.conditions import large_scale_paths, settings
from textmatrix.plans import (
    matrices_sql,
    pairs_sql,
    stages_sql,
    streams_sql,
    text_sql,
    word_jobs_sql,
)
from textmatrix.plans.catalog import discover_queries

QUERIES = discover_queries()
SQL = {
    name: getattr(module, name.upper())
    for module in (
        word_jobs_sql,
        text_sql,
        pairs_sql,
        matrices_sql,
        streams_sql,
        stages_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "invert_counts": stages_sql.INVERTED_COUNTS,
    "sum_by_key": stages_sql.WORDS_PER_FILE,
    "sort_by_key": stages_sql.OFFSETS_IN_ORDER,
    "sort_by_count": stages_sql.DOCUMENT_WORDS_BY_FREQUENCY,
    "sort_by_count_bucketed": stages_sql.BUCKETED_COUNTS,
    "write_kv_text": stages_sql.COUNT_LINES,
    "write_counts_seqfile": stages_sql.INVERTED_COUNTS,
    "join_inner_index": stages_sql.JOINED_CELLS,
    "sum_terms": stages_sql.SUMMED_TERMS,
    "pair_bands": stages_sql.PAIRED_BANDS,
    "multiply_tiles": stages_sql.CELLS_BY_TILE,
    "flatten_tiles": stages_sql.FLATTENED_TILES,
}


def run_selected(request, spark, data_dir):
    """Run the queries for the selected tests using this fixture; return completed futures by name.

    Scheduling overhead dominates on such small inputs, so the queries run concurrently.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def on_sample(request, session, tiny_dir):
    return run_selected(request, session, tiny_dir)


@pytest.fixture(scope="module")
def on_awkward(request, session, awkward_dir):
    with large_scale_paths(session), settings(
        session, {"spark.sql.session.timeZone": "+05:45"}
    ):
        return run_selected(request, session, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, session, empty_dir):
    return run_selected(request, session, empty_dir)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_tables(on_sample, tiny_dir, name):
    assert_same_rows(on_sample[name].result(), run_sql(SQL[name], tiny_dir))


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases_with_large_scale_paths(
    on_awkward, awkward_dir, name
):
    assert_same_rows(on_awkward[name].result(), run_sql(SQL[name], awkward_dir))


@pytest.mark.parametrize(
    "name", ["tall_matmul", "matmul_chain", "gram_matrix", "folder_similarity"]
)
def test_matches_sql_when_too_wide_to_broadcast(spark, awkward_dir, as_if_wide, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir).toArrow(), run_sql(SQL[name], awkward_dir)
    )
