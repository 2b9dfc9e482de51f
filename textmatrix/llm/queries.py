"""Queries that run each operator with production parameters on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, sha2, size

from textmatrix.cluster.scratch import scratch_path
from textmatrix.llm import (
    collocations,
    conversation_trie,
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    language_model,
    line_dedup,
    packing,
    pii,
    sharding,
    simhash,
    warc,
)
from textmatrix.llm.corpus import held_out
from textmatrix.llm.pii_patterns import PATTERN_KINDS
from textmatrix.sources.tables import table_path

LANGUAGE_FOLDS, SCORING_FOLDS = 5, 10
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096
N_SHARDS = 8

# DuckDB SQL equivalent of `exact_copies`.
EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW copies AS (PARTITION BY text)
"""

# Brute-force SQL equivalent of `best_collocations` that counts every phrase.
TOP_COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(
        unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
), places AS (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM pieces
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (SELECT lang, unnest([x, x || ' ' || y, x || ' ' || y || ' ' || z]) AS phrase FROM places)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING a >= 10
), cuts AS (
    SELECT whole.lang, whole.phrase, whole.a, head.a AS l, rest.a AS r,
           (1000000::HUGEINT * whole.a * whole.a // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1
), held AS (
    SELECT lang, array_to_string(unnest([words[:2], words[2:]]), ' ') AS phrase, a
    FROM counts WHERE len(words) = 3
)
SELECT cuts.lang,
       row_number() OVER (PARTITION BY cuts.lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts
JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) AS totals ON totals.lang = cuts.lang
ANTI JOIN held ON held.lang = cuts.lang AND held.phrase = cuts.phrase AND 2 * held.a >= cuts.a
QUALIFY rank <= 2000
"""


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.detect(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(pii.format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        pii.format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
        "settled",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_extraction.extract_main_text(read(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_words"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items each document contains, verbatim or with word substitutions."""
    docs, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read their records back through the index."""
    pages = read(spark, data_dir, "pages")
    output_dir = scratch_path(spark, "warc")
    warc.write_collection(pages, output_dir, min_revisit_bytes=0)
    return warc.fetch(pages, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into training sequences; return each chunk's position, token ids and CRC-32.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.pack(docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 4,096-token sequences."""
    return packed_pieces(read(spark, data_dir, "documents")).drop("ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.drop_similar_lines(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` 20%."""
    docs = read(spark, data_dir, "documents")
    model = language_id.train(docs.filter(~held_out(LANGUAGE_FOLDS)))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_FOLDS).alias("held_out"),
        "lang_pred",
        "score",
        size("segments").cast("long").alias("n_segments"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on all but the ``held_out`` 10%."""
    docs = read(spark, data_dir, "documents")
    model = language_model.train(docs.filter(~held_out(SCORING_FOLDS)), order=3)
    return language_model.score(docs, model).select(
        "doc_id",
        held_out(SCORING_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its group within Hamming distance 2."""
    docs = read(spark, data_dir, "documents")
    return simhash.near_duplicates(docs, shingle_words=3, max_distance=2)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalized text."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def shared_prefixes(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each prefix trie node of ``turns``, with a digest of the conversations ending there."""
    trie = conversation_trie.build_prefix_trie(turns, conv_ids)
    return conversation_trie.with_terminal_digests(trie).drop("n_tokens")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the savings from computing it only once."""
    return shared_prefixes(read(spark, data_dir, "conversations"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight equal-sized shards and read back each document's position."""
    docs = read(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "shards")
    return sharding.write_shards(docs, output_dir, N_SHARDS).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def best_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations for each language."""
    docs = read(spark, data_dir, "documents")
    return collocations.find_top_phrases(docs, top=2000, min_count=10, max_words=3)
