"""Command-line interface. Run ``python -m textmatrix.llm --help`` for usage."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from textmatrix.cluster.filesystem import require_absent
from textmatrix.cluster.scratch import temporary_scratch
from textmatrix.cluster.session import build_session
from textmatrix.llm import queries
from textmatrix.llm.sharding import write_shards

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "extract-text": queries.page_texts,
    "identify-languages": queries.document_languages,
    "find-personal-data": queries.personal_data,
    "find-copies": queries.exact_copies,
    "find-near-copies": queries.simhash_groups,
    "drop-repeated-lines": queries.deduplicated_lines,
    "find-contamination": queries.benchmark_contamination,
    "score": queries.document_scores,
    "pack": queries.sequence_packing,
    "find-shared-prefixes": queries.conversation_prefixes,
    "find-collocations": queries.best_collocations,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one operator on a directory of tables. Return exit code 1 if the output already exists."""
    parser = argparse.ArgumentParser(prog="textmatrix.llm")
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("``", "")
        )
        add_path_arguments(subparser).set_defaults(run=write_result, job=job)
    subparser = add_path_arguments(
        subparsers.add_parser("shuffle", help=inspect.getdoc(shuffle_documents))
    )
    subparser.add_argument("--shards", type=int, default=queries.N_SHARDS)
    subparser.add_argument(
        "--seed", type=int, default=0, help="another seed gives another order"
    )
    subparser.set_defaults(run=shuffle_documents)
    args = vars(parser.parse_args(argv))
    return args.pop("run")(**args)


def add_path_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    """Add the input and output path arguments required by ``write_result``."""
    parser.add_argument(
        "data_dir", help="the folder of input tables, such as documents.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the result, as Parquet")
    return parser


def write_result(job: Job, data_dir: str, output_path: str) -> int:
    """Write the job's result, clean up its intermediate tables and return an exit code."""

    def write(spark: SparkSession) -> None:
        job(spark, data_dir).write.parquet(output_path)

    return _run(job.__name__, output_path, write)


def shuffle_documents(data_dir: str, output_path: str, shards: int, seed: int) -> int:
    """Randomly shuffle the documents into equal-sized shards, one directory per shard."""

    def write(spark: SparkSession) -> None:
        write_shards(
            queries.read(spark, data_dir, "documents"), output_path, shards, seed
        )

    return _run("shuffle", output_path, write)


def _run(job_name: str, output_path: str, write: Callable[[SparkSession], None]) -> int:
    spark = build_session(f"textmatrix {job_name}")
    try:
        require_absent(spark, output_path)
    except FileExistsError as error:
        print(f"textmatrix: {error}", file=sys.stderr)
        return 1
    with temporary_scratch(spark):
        write(spark)
    return 0
