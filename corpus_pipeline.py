"""Turn raw documents into packed training sequences using five ``textmatrix.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last filter the documents and leave the schema unchanged.

Every stage accepts arbitrary rows. Null text is treated as empty: the first stage drops it, both
deduplication stages keep the first such document, and packing emits one token for it. A row with a
null id is never dropped as a duplicate of another id. Identical rows are kept or dropped together,
except in ``exact_dedup``, which keeps one. Ties are broken by smallest id. No stage truncates long
text; packing splits it into full sequences plus a remainder. Empty input produces empty output.
"""

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from textmatrix.cluster.scratch import IterationScratch, materialize, shuffle_cleanup
from textmatrix.llm import (
    cli,
    decontamination,
    exact_dedup,
    language_id,
    queries,
    simhash,
)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no trained language covers half of the words."""
    return language_id.drop_unidentified(docs, language_id.train(docs), min_score=0.5)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_first_variants(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 2) and keep the smallest id in each."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return queries.packed_pieces(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_first_copies),
    ("simhash_near_dedup", keep_first_variants),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table.

    Each result is written as Parquet under ``spark.checkpoint.dir`` and read by the next stage, so
    losing an executor requires recomputing at most part of one stage.
    """
    docs = queries.read(spark, sf_dir, "documents")
    scratch = IterationScratch(spark)
    for _, stage in STAGES:
        with scratch.next(), shuffle_cleanup(spark):
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean documents and pack them into sequences."
    )
    sys.exit(cli.write_result(run, **vars(cli.add_path_arguments(parser).parse_args())))
