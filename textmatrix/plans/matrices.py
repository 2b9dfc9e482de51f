"""Queries over the large sparse and tall matrices in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textmatrix.cluster.scratch import materialize, scratch_path
from textmatrix.functions.matrix_text import TAG_A
from textmatrix.jobs import exports, stored_matrices
from textmatrix.operators.matrix import cells, graph, krylov, qr, sparse, tall
from textmatrix.operators.matrix.gram import column_products
from textmatrix.operators.ranges import split_by_range
from textmatrix.plans import inputs
from textmatrix.sources.matrix_files import read_matrix_text, write_matrix_text
from textmatrix.sources.store import Store
from textmatrix.sources.tables import SCHEMAS, read_table


def sparse_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the two sparse matrices and return the stored product."""
    pair = read_table(spark, data_dir, "sparse_cells")
    return stored_matrices.multiply_sparse_pair(
        pair, scratch_path(spark, "sparse_product")
    )


def term_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cells of A and B on the inner index and compute each partial product."""
    return sparse.term_products(*inputs.read_sparse_operands(spark, data_dir))


def product_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest cells in each row of the sparse product."""
    return sparse.top_k_per_row(
        sparse.sparse_product(*inputs.read_sparse_operands(spark, data_dir))
    )


def approx_product_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term count and estimated cell count for each row of the sparse product."""
    return sparse.estimate_row_sizes(*inputs.read_sparse_operands(spark, data_dir))


def masked_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``A @ A`` masked by A; ``n_terms`` counts the triangles that each edge closes."""
    a = materialize(inputs.read_sparse_matrix(spark, data_dir))
    return sparse.masked_product(a, a, a)


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the sparse matrix A by the input vector."""
    a = inputs.read_sparse_matrix(spark, data_dir)
    x = inputs.vector(spark, data_dir)
    return sparse.matrix_vector_product(a, x).select("i", "v", "n_terms")


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the input pair ``(B.T, A.T)``, whose product is ``(A @ B).T``."""
    output_path = scratch_path(spark, "transposed_pair")
    pair = cells.sum_duplicate_cells(read_table(spark, data_dir, "sparse_cells"))
    write_matrix_text(cells.transpose_pair(pair), output_path)
    return read_matrix_text(spark, output_path, SCHEMAS["sparse_cells"])


def matrix_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum, difference and product of the two sparse matrices."""
    return cells.elementwise(read_table(spark, data_dir, "sparse_cells"))


def matrix_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nonzero counts and norms per row and column, for scaling and skew detection."""
    return cells.line_norms(
        cells.sum_duplicate_cells(read_table(spark, data_dir, "sparse_cells"))
    )


def vectors_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the embeddings as an operand for the multiplication jobs and return its cells."""
    output_path = scratch_path(spark, "embedding_matrix")
    exports.export_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", output_path
    )
    matrix_path = f"{output_path}/{exports.MATRIX_FOLDER}"
    return read_matrix_text(spark, matrix_path, SCHEMAS["sparse_cells"]).drop("tag")


def tall_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the tall matrix X by the small matrix W."""
    x, w = (
        read_table(spark, data_dir, name) for name in ("tall_cells", "weight_cells")
    )
    return tall.tall_product(x, w)


def matmul_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``A @ X @ W`` for sparse A, tall X and small W."""
    a = cells.operand(read_table(spark, data_dir, "sparse_cells"), TAG_A)
    x, w = (
        read_table(spark, data_dir, name) for name in ("tall_cells", "weight_cells")
    )
    return tall.chain_product(a, x, w)


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``X.T @ X`` for the tall matrix, with column covariances and correlations."""
    products = column_products(read_table(spark, data_dir, "tall_cells"))
    return products.select("j_a", "j_b", "v", "covariance", "correlation")


def tall_qr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the QR decomposition of the tall matrix, which may be rank-deficient."""
    q, r = qr.tall_qr(read_table(spark, data_dir, "tall_cells"))
    return q.selectExpr("'Q' AS factor", "i AS idx", "k", "v").union(
        r.selectExpr("'R'", *"jkv")
    )


def stationary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each index, using A as the adjacency matrix."""
    return krylov.compute_pagerank(inputs.read_sparse_matrix(spark, data_dir))


def leading_singular_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A's leading singular value and vectors, which score its dominant rows and columns."""
    return krylov.leading_singular_vectors(inputs.read_sparse_matrix(spark, data_dir))


def solve_linear_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for x, where ``x[i]`` is ``b[i]`` plus half the average of x over i's out-neighbors in A."""
    a = inputs.read_sparse_matrix(spark, data_dir)
    b = inputs.vector(spark, data_dir)
    return krylov.solve_damped_average(a, b)


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances from A's highest-degree row, using positive cells as edge weights."""
    edges = materialize(inputs.read_sparse_matrix(spark, data_dir).filter("v > 0"))
    return graph.shortest_paths(edges, graph.max_degree_row(edges))


def independent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find A's connected components: diagonal blocks that can be processed independently."""
    return graph.independent_blocks(inputs.read_sparse_matrix(spark, data_dir))


def upsert_matrix_cells(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert the cell updates into the stored sparse pair in batches and return the result."""
    store = Store(spark, scratch_path(spark, "matrix_cells"))
    stored_matrices.initialize_cells(store, read_table(spark, data_dir, "sparse_cells"))
    update_log = read_table(spark, data_dir, "cell_updates")
    for batch_id, updates in enumerate(
        split_by_range(update_log, col("update_id"), batches)
    ):
        stored_matrices.upsert_cells(store, f"updates-{batch_id}", updates)
    return stored_matrices.read_current_cells(store)


def refresh_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored sparse product from the cell updates and return the changed cells."""
    store = Store(spark, scratch_path(spark, "refreshed_product"))
    stored_matrices.initialize_product(
        store, read_table(spark, data_dir, "sparse_cells")
    )
    initial_version = store.version()
    stored_matrices.refresh_product(
        store, "updates", read_table(spark, data_dir, "cell_updates")
    )
    return stored_matrices.get_product_changes(store, since=initial_version)
