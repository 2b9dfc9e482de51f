"""Tests for reading and writing text files and SequenceFiles."""

import gzip
from urllib.parse import unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests import conditions
from tests.awkward_tables import FILE_CONTENTS, MARK
from tests.brute_force import read_output_lines, split_lines, split_words, write_files
from tests.comparison import rows
from textmatrix.operators.text.counts import tokenize
from textmatrix.operators.text.lines import lines_with_offsets
from textmatrix.sources import positioned_lines, text_files
from textmatrix.sources.hadoop_formats import read_counts_seqfile, write_counts_seqfile

FILES = {
    f"f{k}": content.encode()
    for k, content in enumerate(FILE_CONTENTS)
    if content is not None
} | {
    "odd name, [1] {2}*%": b"a b\nc",
    # Synthetic test data with deliberately invalid UTF-8.
    "broken": b"\xff\xfe a\n\xc3\nb\n",
}
HIDDEN = {"_a": "hidden", ".b": "hidden", "_c=d": "hidden"}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(f"ab é😀\n\r\t\f\v\x85{MARK}", max_size=60), min_size=20, max_size=40
    )
)
def test_line_splitting_and_tokenization_match_reference(session, texts):
    df = session.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert rows(lines_with_offsets(df, "text", ["id"])) == [
        (k, *line)
        for k, text in enumerate(texts)
        for line in split_lines(text.encode())
    ]
    assert rows(tokenize(df, keep=["id"])) == [
        (k, *word)
        for k, text in enumerate(texts)
        for word in enumerate(split_words(text), 1)
    ]


def test_offsets_accumulate_across_chunks_of_long_text(spark):
    endings = ["\n", "\r\n", "\r", "\n\n"] * 2000
    text = MARK + "".join(f"é{k}{ending}" for k, ending in enumerate(endings)) + "end"
    actual = lines_with_offsets(spark.createDataFrame([(text,)], "text string"), "text")
    assert rows(actual) == split_lines(text.encode())


def test_read_lines_skips_hidden_files_and_subdirectories(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": f"{MARK}x\r\ny\rz\n\n", **HIDDEN})
    write_files(tmp_path / "inner", {"b": "nested"})
    assert rows(text_files.read_lines(spark, input_dir)) == [
        ("",),
        ("x",),
        ("y",),
        ("z",),
    ]


@pytest.mark.parametrize("split_bytes", [text_files.SPLIT_BYTES, 25, 7])
def test_offsets_are_independent_of_split_size(spark, tmp_path, split_bytes):
    uncompressed = b"one\r\ntwo three\n"
    input_dir = write_files(
        tmp_path, {**FILES, **HIDDEN, "packed.gz": gzip.compress(uncompressed)}
    )
    write_files(tmp_path / "inner", {"nested": "is not read"})
    lines = text_files.read_lines_with_offsets(
        spark, input_dir, split_bytes=split_bytes
    ).collect()
    assert sorted(
        (unquote(file.rpartition("/")[2]), *line) for file, *line in lines
    ) == sorted(
        (name, *line)
        for name, content in {**FILES, "packed.gz": uncompressed}.items()
        for line in split_lines(content)
    )


def test_partitions_are_balanced_by_bytes_with_skewed_file_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(positioned_lines, "MAX_NAMED_FILES", 150)
    texts = {f"tiny{k}": f"a {k}\r\né".encode() for k in range(5000)}
    texts |= {f"packed {k}+[1].gz": b"one\ntwo %d" % k for k in range(200)}
    texts |= {f"medium{k}": b"%d\r" % k + b"m" * 600_000 for k in range(12)} | {
        "tiny+ %41": b"x"
    }
    texts["large"] = b"".join(b"%999d\n" % k for k in range(16_000))
    files = {
        name: gzip.compress(text) if ".gz" in name else text
        for name, text in texts.items()
    }
    input_dir = write_files(tmp_path, files)
    lines = text_files.read_lines_with_offsets(spark, input_dir, split_bytes=4 << 20)
    actual = lines.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    assert sorted(zip(actual.file, actual.byte_offset, actual.line)) == sorted(
        (f"file:{tmp_path}/{name}", *line)
        for name in texts
        for line in split_lines(texts[name])
    )
    assert actual[actual.file.str.endswith("large")].task.nunique() == 4
    assert actual.task.nunique() <= 20
    assert actual.line.str.len().groupby(actual.task).sum().max() <= 1.1 * (4 << 20)


def test_offsets_of_empty_directory_and_empty_file(spark, tmp_path):
    assert rows(text_files.read_lines_with_offsets(spark, str(tmp_path))) == []
    assert (
        rows(
            text_files.read_lines_with_offsets(spark, write_files(tmp_path, {"a": ""}))
        )
        == []
    )


def test_concatenating_output_chunks_preserves_sort_order(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "CHUNK_LINES", 7)
    sorted_df = (
        spark.range(5000)
        .selectExpr("int(id % 2) AS odd", "id")
        .orderBy("odd", desc("id"))
    )
    text_files.write_kv_files(sorted_df, str(tmp_path / "out"), "odd", 2)
    expected = [*range(4998, -1, -2), *range(4999, 0, -2)]
    assert read_output_lines(tmp_path / "out") == list(map(str, expected))


def test_offsets_of_a_single_file(spark, tmp_path):
    write_files(tmp_path, {"wanted": "é b\r\n\r\nc", "other": "x"})
    lines = text_files.read_lines_with_offsets(spark, str(tmp_path / "wanted"))
    assert rows(lines.drop("file")) == [(0, "é b"), (6, ""), (8, "c")]


def test_unknown_input_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="input_format"):
        text_files.read_texts(spark, str(tmp_path), "csv")


def test_key_value_text_is_unquoted_and_round_trips_with_positions(spark, tmp_path):
    records = [(f'{MARK}"w\\{k:03d},', k) for k in range(300)]
    df = spark.createDataFrame(records, "word string, cnt long").repartitionByRange(
        3, "cnt"
    )
    text_files.write_kv_text(df.sortWithinPartitions("cnt"), str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        f"{word}\t{cnt}" for word, cnt in records
    ]
    with conditions.settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = text_files.read_kv_text(
            spark, str(tmp_path / "out"), word="string", cnt="long"
        )
    assert rows(actual.select("word", "cnt", "pos")) == [
        (word, k, k + 1) for word, k in records
    ]
    assert rows(actual.where("part_pos = 1").select("part")) == [(0,), (1,), (2,)]


def test_sequence_files_round_trip_long_counts_and_arbitrary_words(spark, tmp_path):
    records = [(1, ""), (7, "tab\tand\nbreak 😀"), (2**40, "null")]
    path = str(tmp_path / "out")
    df = spark.createDataFrame(records, "cnt long, word string").coalesce(1)
    write_counts_seqfile(df, path)
    header = (tmp_path / "out" / "part-00000").read_bytes()
    assert header.startswith(b"SEQ") and b"LongWritable" in header
    assert rows(read_counts_seqfile(spark, path)) == records
    assert sorted(spark.sparkContext.sequenceFile(path).collect()) == records
    with pytest.raises(FileExistsError):
        write_counts_seqfile(df, path)
