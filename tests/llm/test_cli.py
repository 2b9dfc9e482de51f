import pytest

from tests.llm.samples import table, collect_sorted
from textmatrix.llm import cli


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path, capsys):
    table(spark, [(1, "a b"), (2, "a\tb"), (3, "c")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = ["find-copies", str(tmp_path), f"{tmp_path}/out"]
    assert [cli.main(argv), cli.main(argv)] == [0, 1]
    assert "already exists" in capsys.readouterr().err
    output_df = spark.read.parquet(f"{tmp_path}/out").select("doc_id", "keep_id")
    assert collect_sorted(output_df) == [(1, 1), (2, 1), (3, 3)]


def test_shuffle_partitions_output_by_shard(spark, tmp_path):
    table(spark, [(k, "a") for k in range(6)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert cli.main(["shuffle", str(tmp_path), f"{tmp_path}/out", "--shards", "2"]) == 0
    shard_counts = spark.read.parquet(f"{tmp_path}/out").groupBy("shard").count()
    assert collect_sorted(shard_counts) == [(0, 3), (1, 3)]


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
