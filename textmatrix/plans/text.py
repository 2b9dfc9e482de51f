"""Queries that compute word, line and file statistics for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from textmatrix.cluster.scratch import scratch_path
from textmatrix.jobs import exports, word_index
from textmatrix.operators.matrix.gram import column_products
from textmatrix.operators.text import counts, lines, neighbours, vocabulary, weights
from textmatrix.plans import inputs
from textmatrix.sources.tables import read_table


def read_lines_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every corpus line with its starting byte offset in the file."""
    return inputs.read_corpus_lines(spark, data_dir)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into words with their token positions."""
    return counts.tokenize(inputs.read_documents(spark, data_dir), keep=["doc_id"])


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per line, omitting lines with no tokens."""
    return lines.line_token_counts(inputs.read_corpus_lines(spark, data_dir))


def file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes, lines, words and distinct words in each file."""
    return lines.file_statistics(inputs.corpus(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an inverted index from each word to the files and lines containing it."""
    output_path = scratch_path(spark, "inverted_index")
    return word_index.build_index(
        inputs.read_corpus_lines(spark, data_dir), output_path
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per folder and for the whole corpus."""
    return vocabulary.top_words(inputs.corpus(spark, data_dir))


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency."""
    return vocabulary.frequency_histogram(
        counts.word_counts(inputs.corpus(spark, data_dir))
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of tokens covered at each vocabulary rank."""
    return vocabulary.vocabulary_coverage(
        counts.word_counts(inputs.corpus(spark, data_dir))
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily growth of the corpus and its vocabulary."""
    return vocabulary.vocabulary_growth(inputs.corpus(spark, data_dir))


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to each folder's word frequencies."""
    folder_counts = counts.word_counts(inputs.corpus(spark, data_dir), by=["folder"])
    return vocabulary.fit_zipf(folder_counts, "folder")


def word_count_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words ignoring case and surrounding punctuation, with each word's most common form."""
    return counts.merge_word_variants(
        counts.word_counts(inputs.corpus(spark, data_dir))
    )


def word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word and document frequencies per language; a null language becomes ``''``."""
    documents = inputs.read_documents(spark, data_dir).fillna("", ["lang"])
    frequencies = counts.word_and_text_counts(documents, by=["lang"])
    return counts.with_share(
        frequencies.withColumnRenamed("n_texts", "n_docs"), ["lang"]
    )


def compare_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and saved counts to find added words, removed words and frequency changes."""
    saved_counts = counts.filter_valid_records(
        read_table(spark, data_dir, "saved_counts")
    )
    current_counts = counts.occurrences(inputs.corpus(spark, data_dir)).selectExpr(
        "word", "1L AS cnt"
    )
    return counts.compare_counts(saved_counts, current_counts)


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bigram counts and word-to-word transition probabilities."""
    return neighbours.word_pair_counts(inputs.corpus(spark, data_dir))


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for words at most three positions apart."""
    return neighbours.word_cooccurrence(inputs.corpus(spark, data_dir))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per file by TF-IDF weight."""
    return weights.file_keywords(
        weights.file_word_counts(inputs.corpus(spark, data_dir))
    )


def term_file_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the file-by-word count matrix as an operand for the multiplication jobs."""
    output_path = scratch_path(spark, "term_file_matrix")
    return exports.export_term_file_matrix(inputs.corpus(spark, data_dir), output_path)


def folder_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared words and compute the cosine similarity of word counts for each folder pair."""
    folder_counts = counts.word_counts(inputs.corpus(spark, data_dir), by=["folder"])
    products = column_products(
        folder_counts.selectExpr("word AS i", "folder AS j", "double(cnt) v")
    )
    return products.filter("j_a != j_b").selectExpr(
        "j_a AS folder_a", "j_b AS folder_b", "n_shared AS shared_words", "cosine"
    )
