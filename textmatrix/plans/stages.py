"""Individual job stages exposed as queries, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from textmatrix.cluster.scratch import scratch_path
from textmatrix.operators import grouping, ordering
from textmatrix.operators.joins import attach
from textmatrix.operators.matrix import cells, products, sparse, tiles
from textmatrix.operators.text import counts, lines
from textmatrix.plans import inputs
from textmatrix.sources import hadoop_formats, matrix_files, text_files
from textmatrix.sources.tables import read_table


def _corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.word_counts(inputs.corpus(spark, data_dir))


def invert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus word counts keyed by count."""
    return counts.invert_counts(_corpus_word_counts(spark, data_dir))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the per-line token counts for each file."""
    line_counts = lines.line_token_counts(inputs.read_corpus_lines(spark, data_dir))
    return grouping.sum_by_key(line_counts, ["file_id"], "n_tokens")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the per-offset token totals numerically by byte offset and add row numbers."""
    totals = lines.tokens_per_offset(inputs.read_corpus_lines(spark, data_dir))
    return ordering.with_presorted_row_number(
        ordering.sort_by_key(totals, "byte_offset")
    )


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the words in the documents by descending frequency."""
    frequencies = counts.word_counts(inputs.read_documents(spark, data_dir))
    return ordering.with_presorted_row_number(ordering.sort_by_count(frequencies))


def sort_by_count_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each corpus word count to one of three sorted buckets."""
    return ordering.sort_by_count_bucketed(_corpus_word_counts(spark, data_dir))


def write_kv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted corpus word counts as key-value text and return the output lines."""
    output_path = scratch_path(spark, "count_lines")
    text_files.write_kv_text(invert_counts(spark, data_dir), output_path)
    return text_files.read_lines(spark, output_path)


def write_counts_seqfile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus word counts to SequenceFiles and read them back."""
    output_path = scratch_path(spark, "count_records")
    hadoop_formats.write_counts_seqfile(
        _corpus_word_counts(spark, data_dir), output_path
    )
    return hadoop_formats.read_counts_seqfile(spark, output_path)


def write_matrix_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sparse product as text and return the output lines."""
    output_path = scratch_path(spark, "product_lines")
    matrix_files.write_matrix_text(sum_terms(spark, data_dir), output_path)
    return text_files.read_lines(spark, output_path)


def split_operands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the raw sparse cells as ``operand`` a or b, dropping cells with any other tag."""
    a, b = cells.split_operands(read_table(spark, data_dir, "sparse_cells"))
    return a.selectExpr("'a' AS operand", "*").union(b.selectExpr("'b'", "*"))


def join_inner_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cells of the sparse matrices A and B on the inner index."""
    return sparse.join_inner_index(*inputs.read_sparse_operands(spark, data_dir))


def sum_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the partial products for each cell of the sparse product."""
    return sparse.sum_terms(
        sparse.term_products(*inputs.read_sparse_operands(spark, data_dir))
    )


def pair_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each valid cell to every tile that needs it."""
    valid_cells, _ = inputs.read_cells_and_pairs(spark, data_dir, with_grid=True)
    bands = tiles.merge_duplicate_cells(
        tiles.assign_bands(tiles.with_grid_tile_sizes(valid_cells))
    )
    return tiles.pair_bands(bands).select(*tiles.TILE_KEY, "tag", "local_idx", "t", "v")


def multiply_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cells by tile, with tile-local row ``r`` and column ``c``."""
    valid_cells, pairs = inputs.read_cells_and_pairs(spark, data_dir, with_grid=True)
    product = products.multiply_dense(valid_cells, pairs, use_grid=True)
    return attach(product, tiles.with_grid_tile_sizes(pairs), ["pair_id"]).selectExpr(
        "pair_id",
        "i div h AS tile_row",
        "j div w AS tile_col",
        "i % h AS r",
        "j % w AS c",
        "v",
    )


def flatten_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each product's tiles into one row per cell."""
    valid_cells, pairs = inputs.read_cells_and_pairs(spark, data_dir, with_grid=True)
    return products.multiply_dense(valid_cells, pairs, use_grid=True)
