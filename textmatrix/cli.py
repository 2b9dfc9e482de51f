"""Command-line interface. See ``python -m textmatrix --help``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from textmatrix.cluster.filesystem import require_absent
from textmatrix.cluster.scratch import temporary_scratch
from textmatrix.cluster.session import build_session
from textmatrix.jobs import multiplication, word_counts
from textmatrix.operators.matrix.kernels import Arithmetic
from textmatrix.plans.catalog import discover_queries
from textmatrix.sources.store import Store
from textmatrix.sources.tables import SCHEMAS
from textmatrix.sources.text_files import INPUT_FORMATS
from textmatrix.streaming import words
from textmatrix.streaming.runner import read_file_stream, stream_file_paths

STREAMING_JOBS = {
    "word-count": words.count_words,
    "hourly-word-count": words.count_words_hourly,
    "top-words": words.rank_words,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Exit with 1 for existing output or invalid matrix input, 2 for usage errors."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    spark = build_session(f"textmatrix {args.pop('command')}")
    try:
        with temporary_scratch(spark):
            job(spark, **args)
    except (FileExistsError, multiplication.MatrixInputError) as error:
        print(f"textmatrix: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job's parameters."""
    parser = argparse.ArgumentParser(prog="textmatrix")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, job: Callable[..., None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    def add_corpus_command(
        name: str, job: Callable[..., None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, job, "input_path", "output_path")
        subparser.add_argument("--input-format", choices=INPUT_FORMATS, default="text")
        return subparser

    add_corpus_command("word-count", word_counts.word_count)
    add_corpus_command("word-count-inverted", word_counts.word_count_inverted)
    add_corpus_command("words-by-frequency", word_counts.words_by_frequency)
    bucketed_parser = add_corpus_command(
        "words-by-frequency-bucketed", word_counts.words_by_frequency_bucketed
    )
    bucketed_parser.add_argument("--buckets", type=positive_integer, default=3)
    add_corpus_command("tokens-per-offset", word_counts.tokens_per_offset)
    add_command("rank-counts", word_counts.rank_counts, "input_path", "output_path")

    generate_parser = add_command(
        "generate", multiplication.generate_pair, "output_path"
    )
    multiply_parser = add_command("multiply", _multiply, "input_path", "output_path")
    for subparser in (generate_parser, multiply_parser):
        subparser.add_argument("m", type=positive_integer, help="rows of A")
        subparser.add_argument(
            "n", type=positive_integer, help="columns of A and rows of B"
        )
        subparser.add_argument("p", type=positive_integer, help="columns of B")
    generate_parser.add_argument("--seed", type=int, default=0)
    multiply_parser.add_argument(
        "--grid", type=positive_integer, nargs=2, metavar=("K", "L")
    )
    pairs_parser = add_command(
        "multiply-pairs", _multiply_pairs, "input_path", "pairs_path", "output_path"
    )
    pairs_parser.add_argument(
        "--tiled", action="store_true", help="write every cell, by each pair's grid"
    )
    for subparser in (multiply_parser, pairs_parser):
        subparser.add_argument("--missing-as-one", action="store_true")
        subparser.add_argument("--single-precision", action="store_true")

    path_args = "input_path", "pairs_path", "output_path"
    add_command("divide-pairs", multiplication.divide_pair_files, *path_args)

    follow_parser = add_command("follow", _run_streaming_job)
    follow_parser.add_argument("name", choices=[*STREAMING_JOBS, "tokens-per-offset"])
    follow_parser.add_argument("input_path")
    follow_parser.add_argument("store_path")
    follow_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )

    queries = discover_queries()
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output_path")
    query_parser.epilog = "\n".join(
        f"{name}: {_docstring_summary(function)}" for name, function in queries.items()
    )
    return parser


def positive_integer(text: str) -> int:
    """Parse a command-line argument as a positive integer."""
    if (value := int(text)) < 1:
        raise ValueError(text)
    return value


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _multiply(
    spark: SparkSession, missing_as_one: bool, single_precision: bool, **pair
) -> None:
    """Multiply a pair of ``tag,row,col,value`` matrices and write ``row,col,value`` lines.

    --grid writes every cell of the product, computed over K by L tiles.
    --missing-as-one takes an absent cell as 1 and multiplies repeated cells.
    --single-precision adds 32-bit terms by ascending inner index.
    """
    arithmetic = Arithmetic(missing_as_one, single_precision)
    multiplication.multiply_pair(spark, arithmetic=arithmetic, **pair)


def _multiply_pairs(
    spark: SparkSession, missing_as_one: bool, single_precision: bool, **pairs
) -> None:
    """Multiply matrix pairs using a table of their shapes.

    Each input line starts with a pair ID and a tab.
    """
    arithmetic = Arithmetic(missing_as_one, single_precision)
    multiplication.multiply_pair_files(spark, arithmetic=arithmetic, **pairs)


def _run_streaming_job(
    spark: SparkSession,
    name: str,
    input_path: str,
    store_path: str,
    interval: str | None,
) -> None:
    """Stream files from a directory and incrementally update word statistics in a store.

    tokens-per-offset reads text files; the other jobs read Parquet with the feed_lines schema.
    """
    store = Store(spark, store_path)
    if name in STREAMING_JOBS:
        job = STREAMING_JOBS[name]
        stream = read_file_stream(spark, input_path, SCHEMAS["feed_lines"])
    else:
        job = words.count_tokens_in_files
        stream = stream_file_paths(spark, input_path)
    job(stream, store, interval=interval).awaitTermination()


def _run_query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> None:
    """Run a named query over a directory of tables and write its result as Parquet."""
    require_absent(spark, output_path)
    discover_queries()[name](spark, data_dir).write.parquet(output_path)
