"""Matrix results maintained incrementally from a stream of cells or cell updates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from textmatrix.cluster.scratch import materialize
from textmatrix.functions.matrix_text import TAG_A, TAG_B
from textmatrix.jobs.stored_matrices import CELLS, write_initial_cells, write_updates
from textmatrix.operators.grouping import bits_by_key, latest_by_key, sum_by_key
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix import validation
from textmatrix.operators.matrix.cells import as_pair, inner_index, split_operands
from textmatrix.operators.matrix.products import SHAPE, multiply
from textmatrix.operators.matrix.sparse import matrix_vector_product
from textmatrix.operators.ordering import in_bounded_ranges
from textmatrix.sources.store import Commit, Store, Table
from textmatrix.streaming.runner import start_incremental_query

_SHAPE_SCHEMA = "pair_id long, m long, n long, p long"

RECEIVED_CELLS = Table(
    "received_cells",
    f"{_SHAPE_SCHEMA}, tag int, i long, j long, v double, t long",
    order=["pair_id", "t"],
)
QUARANTINE = Table("quarantine", "pair_id long, line string, reason string")
PRODUCTS = Table(
    "products",
    "pair_id long, i long, j long, v double",
    ["pair_id", "i", "j"],
    sum_by_key,
)
# Bitmap with one bit per cell and 64 matrix columns per table row. Setting a bit is idempotent.
SEEN_CELLS = Table(
    "seen_cells",
    f"{_SHAPE_SCHEMA}, tag int, i long, stretch long, bits long",
    [*SHAPE, "tag", "i", "stretch"],
    bits_by_key,
)
READINESS = Table(
    "readiness",
    "pair_id long, a_cells long, b_cells long, ready boolean",
    ["pair_id"],
    partial(latest_by_key, order=["a_cells", "b_cells"]),
)
# A row with no cells left is written as a tombstone (n_cells = 0) that hides earlier revisions.
ROW_PRODUCTS = Table(
    "row_products",
    "i long, n_cells long, v double, revision long",
    ["i"],
    partial(latest_by_key, order=["revision"]),
    live="n_cells > 0",
)
VECTOR = Table("vector", "i long, v double", order=["i"], ranged=True)


def multiply_arriving(
    lines: DataFrame, pairs: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``PRODUCTS`` from a ``(pair_id, line)`` stream; invalid lines go to ``QUARANTINE``.

    New cells ΔA and ΔB add ΔA·(B + ΔB) + A·ΔB to the product, so every term is computed once.
    """

    def update(batch: DataFrame, commit: Commit) -> None:
        classified = validation.materialize_classified_lines(batch, pairs)
        commit.write(QUARANTINE, validation.select_rejected(classified))
        cells = validation.select_accepted(classified).select(
            *SHAPE, "tag", "i", "j", "v"
        )
        cells = cells.withColumn("t", inner_index())
        sort_keys = [*RECEIVED_CELLS.order, "i", "j"]
        new_cells = commit.write(RECEIVED_CELLS, in_bounded_ranges(cells, sort_keys))
        if store.version():
            commit.write(
                PRODUCTS, _compute_product_delta(store.read(RECEIVED_CELLS), new_cells)
            )
        else:
            commit.write(PRODUCTS, multiply(new_cells), merged=True)

    return start_incremental_query(lines, store, update, interval)


def track_readiness(
    lines: DataFrame, pairs: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``READINESS``: each pair's distinct cell counts and whether it is complete."""

    def update(batch: DataFrame, commit: Commit) -> None:
        cell_bitmaps = validation.parse_valid_cells(batch, pairs).selectExpr(
            *SHAPE,
            "tag",
            "i",
            "j div 64 AS stretch",
            "shiftleft(1L, int(j % 64)) AS bits",
        )
        seen = commit.write(SEEN_CELLS, cell_bitmaps)
        if store.version():
            affected_pairs = seen.select("pair_id").distinct()
            stored_bitmaps = attach(
                store.read(SEEN_CELLS), affected_pairs, ["pair_id"], "semi"
            )
            seen = SEEN_CELLS.merge(seen.unionByName(stored_bitmaps))
        counts = seen.groupBy(*SHAPE).agg(
            expr(f"sum(if(tag = {TAG_A}, bit_count(bits), 0)) AS a_cells"),
            expr(f"sum(if(tag = {TAG_B}, bit_count(bits), 0)) AS b_cells"),
        )
        ready_expr = (
            "a_cells <=> try_multiply(m, n) AND b_cells <=> try_multiply(n, p) AS ready"
        )
        commit.write(
            READINESS, counts.selectExpr("pair_id", "a_cells", "b_cells", ready_expr)
        )

    return start_incremental_query(lines, store, update, interval)


def follow_matrix_vector_product(
    updates: DataFrame,
    pair: DataFrame,
    x: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain A·x from a stream of cell updates; read it with ``current_row_products``.

    A is initialized from the left operand of the raw ``pair``. Each batch recomputes the affected
    rows, reading only those rows and the matching entries of x.
    """
    is_a = col("tag") == TAG_A

    def write_row_products(commit: Commit, cells: DataFrame) -> None:
        if not commit.holds(VECTOR):
            commit.write(VECTOR, x.select("i", "v"))
        vector_entries = commit.read_keys(VECTOR, cells.selectExpr("j AS i"))
        row_products = matrix_vector_product(cells, vector_entries).selectExpr(
            "i", "n_cells", "v", f"{commit.version}L AS revision"
        )
        commit.write(ROW_PRODUCTS, row_products, merged=True)

    def update(batch: DataFrame, commit: Commit) -> None:
        affected_rows = write_updates(commit, batch).select("i")
        write_row_products(commit, materialize(commit.read_keys(CELLS, affected_rows)))

    if not store.has("start"):
        with store.commit("start") as commit:
            write_row_products(commit, write_initial_cells(commit, pair.filter(is_a)))
    return start_incremental_query(updates.filter(is_a), store, update, interval)


def current_row_products(store: Store) -> DataFrame:
    """Return the current ``(i, n_cells, v)`` of A·x for each non-empty row of A."""
    return store.read(ROW_PRODUCTS).filter("n_cells > 0").drop("revision")


def _compute_product_delta(stored: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Compute the product terms added by new cells, using only stored cells that join with them."""
    # These range filters are pushed down to the scan to skip sorted files outside the bounds.
    bounds = new_cells.selectExpr(
        "min(pair_id)", "max(pair_id)", "min(t)", "max(t)"
    ).first()
    stored = stored.filter(
        col("pair_id").between(*bounds[:2]) & col("t").between(*bounds[2:])
    )
    join_keys = new_cells.selectExpr(
        "pair_id", f"if(tag = {TAG_A}, {TAG_B}, {TAG_A}) AS tag", "t"
    )
    matched = attach(stored, join_keys.distinct(), join_keys.columns, "semi")
    (a, b), (new_a, new_b) = split_operands(materialize(matched)), split_operands(
        new_cells
    )
    return multiply(as_pair(new_a, b.unionByName(new_b))).union(
        multiply(as_pair(a, new_b))
    )
