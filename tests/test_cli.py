"""Tests for the command-line interface."""

import numpy as np
import pytest

from tests.brute_force import read_output_lines, write_files
from tests.comparison import rows
from textmatrix.cli import main
from textmatrix.sources.store import Store
from textmatrix.sources.tables import table_path
from textmatrix.streaming.words import OFFSET_TOTALS


def test_generate_then_multiply(spark, tmp_path):
    pair_dir = tmp_path / "pair"
    product_dir = tmp_path / "product"
    assert main(["generate", str(pair_dir), "5", "4", "3", "--seed", "7"]) == 0
    assert (
        main(
            [
                "multiply",
                str(pair_dir),
                str(product_dir),
                "5",
                "4",
                "3",
                "--grid",
                "2",
                "2",
            ]
        )
        == 0
    )
    values = [
        int(line.rpartition(",")[2]) for line in sorted(read_output_lines(pair_dir))
    ]
    expected = np.reshape(values[:20], (5, 4)) @ np.reshape(values[20:], (4, 3))
    assert sorted(read_output_lines(product_dir)) == [
        f"{i},{j},{v}.0" for (i, j), v in np.ndenumerate(expected)
    ]


def test_multiply_pairs_from_text_input(spark, awkward_dir, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a": "7\t0,1,0,3\n7\t1,0,2,4\n0\t0,0,0,x\nstray\n"}
    )
    pairs_path = table_path(awkward_dir, "matrix_pairs")
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "multiply-pairs",
                input_dir,
                pairs_path,
                str(output_dir),
                "--single-precision",
            ]
        )
        == 0
    )
    assert read_output_lines(output_dir / "product") == ["7\t1,2,12.0"]


def test_follow_resumes_from_previous_run(spark, tmp_path):
    store_path = str(tmp_path / "store")
    for file_name in "ab":
        input_dir = write_files(tmp_path / "in", {file_name: "x y\nz"})
        assert main(["follow", "tokens-per-offset", input_dir, store_path]) == 0
    assert rows(Store(spark, store_path).read(OFFSET_TOTALS)) == [(0, 2, 4), (4, 2, 2)]


def test_existing_output_exits_with_code_1(spark, tmp_path, capsys):
    command = [
        "word-count",
        write_files(tmp_path / "in", {"a": "x y x"}),
        str(tmp_path / "out"),
    ]
    assert (main(command), main(command)) == (0, 1)
    assert read_output_lines(tmp_path / "out") == ["x\t2", "y\t1"]
    assert "already exists" in capsys.readouterr().err


def test_query_command_writes_parquet(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "frequency_histogram", awkward_dir, str(tmp_path / "out")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "cnt",
        "n_words",
        "n_at_least",
    ]


@pytest.mark.parametrize(
    "command",
    ["", "generate out 2 2", "multiply in out 2 0 2", "query unknown data out"],
)
def test_invalid_usage_exits_with_code_2(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2
