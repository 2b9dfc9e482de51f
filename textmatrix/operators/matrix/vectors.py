"""Tall-and-skinny matrices stored as one ``vector`` array per row.

Rows stay on the executors. Only results whose size depends solely on the number of columns, such
as a Gram matrix, are collected to the driver.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from textmatrix.functions.arrow import from_matrix, to_matrix
from textmatrix.operators.joins import attach

# Column limit for narrow matrices: a square matrix this wide (8 MiB) can be collected or broadcast.
MAX_COLUMNS = 1024
# Maximum length at which a few dozen vectors can still be collected or broadcast.
MAX_VECTOR_LENGTH = 1 << 17
# Rows are assembled in strips of this many columns, which keeps the generated code small.
STRIP = 32


def collect_columns_if_narrow(cells: DataFrame) -> pa.Array | None:
    """Collect the sorted distinct ``j``, or return None if there are more than ``MAX_COLUMNS``."""
    columns = _collect_first_columns(cells, MAX_COLUMNS + 1)
    return columns if len(columns) <= MAX_COLUMNS else None


def collect_column_indices(
    cells: DataFrame, limit: int = MAX_VECTOR_LENGTH
) -> pa.Array:
    """Collect the sorted distinct ``j``. Raise ``ValueError`` if there are more than ``limit``."""
    if len(columns := _collect_first_columns(cells, limit + 1)) > limit:
        raise ValueError(f"a tall matrix may have at most {limit} columns here")
    return columns


def _collect_first_columns(cells: DataFrame, n: int) -> pa.Array:
    return (
        cells.select("j")
        .distinct()
        .orderBy("j")
        .limit(n)
        .toArrow()["j"]
        .combine_chunks()
    )


def assemble_row_vectors(
    cells: DataFrame, columns: pa.Array, absent: str = "0D"
) -> DataFrame:
    """Pivot cells into ``(i, vector)`` rows over ``columns``, ignoring other columns.

    Duplicates are summed, and missing cells default to the SQL expression ``absent``. Cells are
    aggregated directly into their vector slots, so rows are shuffled rather than individual cells.
    """
    width = min(len(columns), STRIP)
    positions = np.arange(len(columns))
    layout = pa.table(
        {"j": columns, "strip": positions // STRIP, "slot": positions % STRIP}
    )
    slots_sql = ", ".join(
        f"coalesce(sum(if(slot = {k}, v, NULL)), {absent})" for k in range(width)
    )
    strips = (
        attach(cells, cells.sparkSession.createDataFrame(layout), ["j"], "left")
        .groupBy("i", zeroifnull("strip").alias("strip"))
        .agg(expr(f"cast(array({slots_sql}) AS array<double>) AS vector"))
    )
    if len(columns) <= STRIP:
        return strips.drop("strip")
    ordered_strips_sql = f"""transform(sequence(0L, {(len(columns) - 1) // STRIP}),
        s -> coalesce(try_element_at(strips, s), array_repeat(double({absent}), {STRIP})))"""
    return (
        strips.groupBy("i")
        .agg(expr("map_from_entries(collect_list(struct(strip, vector))) AS strips"))
        .selectExpr(
            "i", f"slice(flatten({ordered_strips_sql}), 1, {len(columns)}) AS vector"
        )
    )


def weighted_sums(terms: DataFrame, key: str, width: int) -> DataFrame:
    """Return ``(key, vector)`` with the sum of ``v * vector`` per key, ignoring null vectors."""
    sums_sql = ", ".join(f"coalesce(sum(v * vector[{k}]), 0)" for k in range(width))
    return terms.groupBy(key).agg(
        expr(f"cast(array({sums_sql}) AS array<double>) AS vector")
    )


def map_vectors(
    rows: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``transform`` to the ``vector`` column, one Arrow batch at a time."""

    def transform_batches(batches):
        for batch in batches:
            vectors = from_matrix(transform(to_matrix(batch["vector"])))
            yield batch.set_column(
                batch.schema.get_field_index("vector"), "vector", vectors
            )

    return rows.mapInArrow(transform_batches, rows.schema.toNullable())


def sum_over_rows(
    rows: DataFrame,
    batch_fn: Callable[[np.ndarray], Sequence],
    *shapes: tuple[int, ...],
) -> list[np.ndarray]:
    """Apply ``batch_fn`` to each batch of vectors and sum the resulting arrays across batches.

    ``shapes`` gives the shape of each array. Partial sums are combined in a shuffle, so the data
    collected to the driver does not grow with the number of partitions.
    """
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    size = int(end_offsets[-1])

    def sum_partition(batches):
        total = np.zeros(size)
        for batch in batches:
            total += np.concatenate(
                [np.ravel(x) for x in batch_fn(to_matrix(batch["vector"]))]
            )
        yield pa.record_batch({"place": np.arange(size), "v": total})

    partials = rows.select("vector").mapInArrow(sum_partition, "place long, v double")
    sums = partials.groupBy("place").agg(F.sum("v").alias("v")).toArrow()
    flat = np.zeros(size)
    flat[sums["place"].to_numpy()] = sums["v"].to_numpy()
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(flat, end_offsets[:-1]), shapes)
    ]


def compute_gram_matrix(rows: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X``, where X is the matrix of row vectors."""
    return sum_over_rows(rows, lambda x: [x.T @ x], (width, width))[0]


def l2_normalize(batch: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(batch, axis=1, keepdims=True)
    return batch / np.where(norms > 0, norms, 1)
