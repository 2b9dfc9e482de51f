"""Operators that split files into lines and compute statistics by line offset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    decode,
    explode,
    inline,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    rtrim,
    sort_array,
    transform,
    when,
)

from textmatrix.functions.numeric import prefix_sums
from textmatrix.functions.text import (
    BYTE_ORDER_MARK,
    LINE_CHUNK_PATTERN,
    count_words,
    is_hidden,
    split_passages,
    split_lines_keep_ends,
    strip_byte_order_mark,
    words,
)
from textmatrix.operators.grouping import sum_by_key

# Larger files are split into chunks first, because prefix sums over an array cost O(n log n).
MAX_UNCHUNKED_BYTES = 1 << 14


def filter_visible_files(files: DataFrame) -> DataFrame:
    """Drop files with a hidden ``file_name`` and add ``text``, a cleaned copy of ``body``.

    ``text`` has no leading byte-order mark and is empty where the body is null.
    """
    text = coalesce(strip_byte_order_mark(col("body")), lit(""))
    return files.filter(~is_hidden(col("file_name"))).withColumn("text", text)


def lines_with_offsets(
    files: DataFrame, body: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Split a column of file contents into ``(*keep, byte_offset, line)``, without a shuffle.

    LF, CRLF and CR end a line. A leading byte-order mark is not part of the first line, but its
    three bytes count towards later offsets.
    """
    should_chunk = (octet_length(body) > MAX_UNCHUNKED_BYTES) & is_valid_utf8(body)
    chunk_array = when(
        should_chunk, regexp_extract_all(body, lit(LINE_CHUNK_PATTERN), 0)
    ).otherwise(array(body))
    contents = files.select(*keep, body, lit(0).cast("long").alias("byte_offset"))
    chunks = _explode_with_offsets(
        contents, keep, chunk_array, transform("_raw", octet_length)
    )

    # Regex matching turns an invalid UTF-8 byte into a three-byte replacement character, so
    # measure malformed files as Latin-1, which has one character per byte.
    latin1_lines = split_lines_keep_ends(
        decode(col("_page").cast("binary"), "ISO-8859-1")
    )
    sizes = when(is_valid_utf8("_page"), transform("_raw", octet_length)).otherwise(
        transform(latin1_lines, length)
    )
    chunks = chunks.withColumnRenamed("_raw", "_page")
    lines = _explode_with_offsets(chunks, keep, split_lines_keep_ends("_page"), sizes)
    is_first = col("byte_offset") == 0
    line = rtrim("_raw", lit("\r\n"))
    return lines.filter(~is_first | (col("_raw") != BYTE_ORDER_MARK)).select(
        *keep,
        "byte_offset",
        when(is_first, strip_byte_order_mark(line)).otherwise(line).alias("line"),
    )


def _explode_with_offsets(
    texts: DataFrame, keep: Sequence[str], segments: Column, sizes: Column
) -> DataFrame:
    """Explode ``segments`` into the column ``_raw`` and compute each segment's ``byte_offset``."""
    return (
        texts.withColumn("_raw", segments)
        .select(*keep, "byte_offset", "_raw", sizes.alias("_size"))
        .withColumn("_end", prefix_sums("_size"))
        .select(*keep, "byte_offset", inline(arrays_zip("_raw", "_size", "_end")))
        .selectExpr(*keep, "byte_offset + _end - _size AS byte_offset", "_raw")
    )


def line_token_counts(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its token count ``n_tokens``, dropping lines with no tokens."""
    # Use a generator so the regex runs once per line; a plain filter would evaluate it twice.
    token_counts = lines.withColumn("n_tokens", explode(array(count_words("line"))))
    return token_counts.filter("n_tokens > 0").drop("line")


def tokens_per_offset(lines: DataFrame) -> DataFrame:
    """Return ``(byte_offset, n_tokens)``, summing token counts by line offset across all files."""
    chunks = lines.select("byte_offset", explode(split_passages("line")).alias("line"))
    return sum_by_key(line_token_counts(chunks), ["byte_offset"], "n_tokens")


def file_statistics(files: DataFrame) -> DataFrame:
    """Compute per-file statistics without a shuffle.

    The result has byte, line, token and distinct token counts, and the maximum tokens per line.
    """
    line_tokens = transform(split_lines_keep_ends("text"), words)
    return files.select("file_id", "body", line_tokens.alias("lines")).selectExpr(
        "file_id",
        "bigint(coalesce(octet_length(body), 0)) AS n_bytes",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(flatten(lines))) AS n_tokens",
        "bigint(size(array_distinct(flatten(lines)))) AS n_distinct",
        "bigint(coalesce(array_max(transform(lines, line -> size(line))), 0)) AS max_line_tokens",
    )


def build_inverted_index(lines: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Return ``(word, file_col, cnt, offsets)`` with the offsets of lines containing each word.

    Posting lists are per file, so even for a frequent word the row size is bounded by file size.
    """
    return (
        lines.select(explode(words("line")).alias("word"), file_col, "byte_offset")
        .groupBy("word", file_col)
        .agg(
            count("*").alias("cnt"),
            sort_array(collect_set("byte_offset")).alias("offsets"),
        )
    )
