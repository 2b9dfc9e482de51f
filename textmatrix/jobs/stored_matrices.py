"""Incremental maintenance of a sparse matrix pair and its product from a log of cell updates."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from textmatrix.cluster.concurrency import concurrently
from textmatrix.cluster.filesystem import new_output
from textmatrix.cluster.scratch import materialize, write_table
from textmatrix.functions.matrix_text import TAG_A, TAG_B
from textmatrix.functions.numeric import is_finite
from textmatrix.operators.grouping import latest_by_key, sum_by_key
from textmatrix.operators.matrix.cells import (
    is_valid_cell,
    sum_duplicate_cells,
    split_operands,
)
from textmatrix.operators.matrix.sparse import (
    join_inner_index,
    masked_product,
    sparse_product,
)
from textmatrix.sources.reports import write_report
from textmatrix.sources.store import Commit, Store, Table
from textmatrix.sources.tables import SCHEMAS

CELL = ["tag", "i", "j"]
UPDATE_ORDER = ["changed_at", "update_id"]

# Deleted cells are kept as null-valued tombstones so late-arriving older updates cannot restore
# them. Cells that were never updated have a null update_id.
CELLS = Table(
    "cells",
    SCHEMAS["cell_updates"],
    CELL,
    partial(latest_by_key, order=UPDATE_ORDER),
    order=CELL,
    ranged=True,
)
# Maintaining a product needs both row and column lookups, so also store a column-major copy.
CELLS_BY_COLUMN = replace(CELLS, name="cells_by_column", order=["tag", "j", "i"])
SKIPPED_UPDATES = Table("skipped_updates", f"{SCHEMAS['cell_updates']}, reason string")
# A cell's revision is the store version in which it was computed.
PRODUCT = Table(
    "product",
    "i long, j long, v double, revision long",
    ["i", "j"],
    partial(latest_by_key, order=["revision"]),
    order=["i", "j"],
    ranged=True,
)


def multiply_sparse_pair(pair: DataFrame, output_path: str) -> DataFrame:
    """Multiply a pair of raw tagged matrices, write the ``product`` table and return it.

    Also writes a report with the number of input rows skipped as invalid.
    """
    spark = pair.sparkSession
    with new_output(spark, output_path):
        n_rows, n_skipped = pair.select(
            count("*"), count_if(~is_valid_cell(pair))
        ).first()
        write_report(spark, output_path, input_rows=n_rows, skipped_rows=n_skipped)
        a, b = split_operands(materialize(sum_duplicate_cells(pair)))
        return write_table(sparse_product(a, b), f"{output_path}/product")


def initialize_cells(store: Store, pair: DataFrame) -> None:
    """Write a pair's initial cells unless the store is already initialized."""
    if not store.has("start"):
        with store.commit("start") as commit:
            write_initial_cells(commit, pair)


def initialize_product(store: Store, pair: DataFrame) -> None:
    """Write a pair's initial cells and product unless the store is already initialized."""
    if not store.has("start"):
        with store.commit("start") as commit:
            a, b = split_operands(write_initial_cells(commit, pair))
            _ensure_cells_by_column(commit)
            _write_product(commit, sparse_product(a, b))


def upsert_cells(store: Store, batch_id: str, updates: DataFrame) -> None:
    """Upsert and delete cells. The latest update wins, regardless of batch arrival order."""
    if not store.has(batch_id):
        with store.commit(batch_id) as commit:
            write_updates(commit, updates)


def refresh_product(store: Store, batch_id: str, updates: DataFrame) -> None:
    """Apply updates as in ``upsert_cells`` and recompute the affected product cells.

    A product cell is affected if any of its terms uses an updated cell. Applying deltas instead
    would accumulate rounding errors and leave a residual when a very large value is corrected.
    Only the rows and columns needed for the affected cells are read from the stored operands.
    """
    if store.has(batch_id):
        return
    with store.commit(batch_id) as commit:
        _ensure_cells_by_column(commit)
        updated_a, updated_b = split_operands(write_updates(commit, updates))
        a, b = _read_operand_slices(
            commit, updated_b.selectExpr("i AS j"), updated_a.selectExpr("j AS i")
        )
        joins = partial(join_inner_index, updated_a, b), partial(
            join_inner_index, a, updated_b
        )
        a_terms, b_terms = concurrently(store.spark, *joins)
        affected = materialize(a_terms.union(b_terms).select("i", "j").distinct())
        operand_slices = _read_operand_slices(
            commit, affected.select("i"), affected.select("j")
        )
        a, b = (cells.dropna(subset="v") for cells in operand_slices)
        _write_product(commit, masked_product(affected, a, b))


def read_current_cells(store: Store) -> DataFrame:
    """Return ``(tag, i, j, v, update_id)`` for the current cells, excluding tombstones."""
    return store.read(CELLS).filter("v IS NOT NULL").select(*CELL, "v", "update_id")


def get_product_changes(store: Store, since: int, tolerance: float = 1e-6) -> DataFrame:
    """Return ``(i, j, old_v, new_v)`` for product cells changed after store version ``since``.

    Changes within ``tolerance`` are ignored. Only the recomputed row ranges are read from the
    old product.
    """
    new_cells = store.read_since(PRODUCT, since)
    old_cells = store.read_keys(PRODUCT, new_cells.select("i", "j"), since)
    combined = old_cells.selectExpr("i", "j", "v AS old_v", "0D AS new_v").union(
        new_cells.selectExpr("i", "j", "0D", "v")
    )
    return sum_by_key(combined, ["i", "j"]).filter(
        expr("abs(new_v - old_v)") > tolerance
    )


def write_initial_cells(commit: Commit, pair: DataFrame) -> DataFrame:
    """Write raw tagged cells to ``commit`` as a baseline any update supersedes, and return them."""
    initial_exprs = [
        "bigint(NULL) AS update_id",
        *CELL,
        "v",
        "timestamp(NULL) AS changed_at",
    ]
    return commit.write(
        CELLS, sum_duplicate_cells(pair).selectExpr(*initial_exprs), merged=True
    )


def write_updates(commit: Commit, updates: DataFrame) -> DataFrame:
    """Quarantine invalid updates, then write and return the latest valid update for each cell."""
    classified = updates.withColumn("reason", _skip_reason())
    commit.write(SKIPPED_UPDATES, classified.filter("reason IS NOT NULL"))
    updated_cells = commit.write(
        CELLS, classified.filter("reason IS NULL").drop("reason")
    )
    if commit.holds(CELLS_BY_COLUMN):
        commit.write(CELLS_BY_COLUMN, updated_cells, merged=True)
    return updated_cells


def _ensure_cells_by_column(commit: Commit) -> None:
    if not commit.holds(CELLS_BY_COLUMN):
        commit.write(CELLS_BY_COLUMN, commit.read(CELLS), merged=True)


def _read_operand_slices(
    commit: Commit, a_keys: DataFrame, b_keys: DataFrame
) -> list[DataFrame]:
    """Read the requested rows (``i``) or columns (``j``) of each operand, including tombstones."""

    def read(tag: int, keys: DataFrame) -> DataFrame:
        table = CELLS if keys.columns == ["i"] else CELLS_BY_COLUMN
        return materialize(
            commit.read_keys(table, keys, f"tag = {tag}").select("i", "j", "v")
        )

    return concurrently(
        a_keys.sparkSession, partial(read, TAG_A, a_keys), partial(read, TAG_B, b_keys)
    )


def _write_product(commit: Commit, cells: DataFrame) -> None:
    versioned_cells = cells.selectExpr("i", "j", "v", f"{commit.version}L AS revision")
    commit.write(PRODUCT, versioned_cells, merged=True)


def _skip_reason() -> Column:
    return (
        when(isnull("tag") | ~col("tag").isin(TAG_A, TAG_B), "unknown_tag")
        .when(isnull("i") | isnull("j"), "missing_index")
        .when(~is_finite("v"), "not_finite")
    )
