"""Corpus-wide removal of exact and near-duplicate lines."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from textmatrix.cluster.scratch import materialize, shuffle_cleanup
from textmatrix.llm.corpus import select_id_and_text
from textmatrix.llm.line_buckets import BLOCK_BYTES, line_components
from textmatrix.llm.minhash import MinHash
from textmatrix.operators.joins import attach

# Document sort and join key: id (nulls last), then a hash of the text.
_DOCUMENT_KEY = ["doc_order", "text_hash"]
_WHITESPACE = " \t\v\f\r"


def drop_similar_lines(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate lines across a corpus of ``(doc_id, text)`` rows.

    Returns ``(doc_id, text, n_lines, n_removed)`` for every input row.

    Texts are split on LF, and whole lines are compared after trimming whitespace. Lines are exact
    duplicates if their 64-bit hashes match, and near-duplicates if ``minhash`` finds them similar.
    Only the first line of each connected component is kept, ordered by ``doc_id`` and then by
    position. Blank lines are always kept.

    Null text is treated as empty and has no lines. Null ids sort last. Rows with the same id and
    text count as one document and get the same result. Empty input returns no rows.
    """
    docs = select_id_and_text(docs).select(
        "doc_id",
        coalesce("doc_id", lit(2**63 - 1)).alias("doc_order"),
        xxhash64("text").alias("text_hash"),
        "text",
    )
    split_lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    lines = (
        docs.select(*_DOCUMENT_KEY, posexplode(split_lines).alias("line_no", "line"))
        .withColumn("line", _trim_line(col("line")))
        .withColumn("line_hash", when(col("line") != "", xxhash64("line")))
    )
    with shuffle_cleanup(docs.sparkSession):
        occurrences = materialize(lines.drop("line"))
        non_blank_lines = lines.select("line_hash", "line").filter("line != ''")
        components = line_components(
            non_blank_lines, occurrences.count(), minhash, block_bytes
        )
        retained = materialize(_retained_line_numbers(occurrences, components))

    return (
        docs.join(retained.hint("merge"), _DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            split_lines.alias("lines"),
            expr("coalesce(kept, array()) AS kept"),
        )
        .selectExpr(
            "doc_id",
            "array_join(transform(kept, line_no -> lines[line_no]), '\n') AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(kept)) AS n_removed",
        )
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only where present, since trimming scans the whole line."""
    padding_checks = (
        check(char)
        for check in (line.startswith, line.endswith)
        for char in _WHITESPACE
    )
    is_padded = functools.reduce(operator.or_, padding_checks)
    return when(is_padded, btrim(line, lit(_WHITESPACE))).otherwise(line)


def _retained_line_numbers(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Return the sorted line numbers to keep per document, omitting documents that keep none."""
    first_occurrences = (
        attach(
            occurrences.filter("line_hash IS NOT NULL"),
            components,
            ["line_hash"],
            "left",
        )
        .groupBy(coalesce("component", "line_hash"))
        .agg(F.min(struct(*_DOCUMENT_KEY, "line_no")).alias("place"))
        .select("place.*")
    )
    blank_lines = occurrences.filter("line_hash IS NULL").drop("line_hash")
    return (
        first_occurrences.unionByName(blank_lines)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_set("line_no")).alias("kept"))
    )
