"""End-to-end tests for the word jobs, from input files to output files."""

from unittest import mock

import pytest

from tests.brute_force import read_output_lines, read_part_files, write_files
from tests.comparison import rows
from tests.conditions import settings
from textmatrix.functions.text import PASSAGE_LENGTH, fold
from textmatrix.jobs import word_counts, word_index
from textmatrix.sources.text_files import read_lines_with_offsets

BY_FREQUENCY = ["5\te", "4\td", "3\tc", "2\tb", "1\tZ", "1\ta"]
JOBS = [
    word_counts.word_count,
    word_counts.word_count_inverted,
    word_counts.words_by_frequency,
    word_counts.words_by_frequency_bucketed,
    word_counts.tokens_per_offset,
]


@pytest.fixture
def corpus(tmp_path):
    contents = {
        "one": "e d c b a\r\ne d c b\n",
        "two": "e d c\re d\ne Z",
        "_skip": "e e",
    }
    return write_files(tmp_path / "in", contents)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_word_count_is_in_byte_order(spark, as_if_large, corpus, out):
    word_counts.word_count(spark, corpus, str(out))
    assert read_output_lines(out) == ["Z\t1", "a\t1", "b\t2", "c\t3", "d\t4", "e\t5"]


def test_very_long_line_is_counted_without_splitting_tokens(spark, tmp_path, out):
    long_word = "😀" * (PASSAGE_LENGTH + 5)
    input_dir = write_files(
        tmp_path / "in", {"a": "abc é " * 150_000 + long_word + " abc"}
    )
    word_counts.word_count(spark, input_dir, str(out))
    assert read_output_lines(out) == ["abc\t150001", "é\t150000", f"{long_word}\t1"]
    word_counts.tokens_per_offset(spark, input_dir, str(tmp_path / "offsets"))
    assert read_output_lines(tmp_path / "offsets") == ["0\t300002"]


def test_inverted_counts_are_sorted_by_word(spark, corpus, out):
    word_counts.word_count_inverted(spark, corpus, str(out))
    assert read_output_lines(out) == ["1\tZ", "1\ta", "2\tb", "3\tc", "4\td", "5\te"]


def test_words_by_frequency_is_globally_sorted_across_files(
    spark, as_if_large, corpus, out
):
    word_counts.words_by_frequency(spark, corpus, str(out))
    assert len(read_part_files(out / "out2")) > 1
    assert read_output_lines(out / "out2") == BY_FREQUENCY
    with pytest.raises(FileExistsError):
        word_counts.words_by_frequency(spark, corpus, str(out))


def test_words_by_frequency_resumes_without_rereading_input(spark, corpus, out):
    original_write = word_counts.write_kv_text

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    with mock.patch.object(word_counts, "write_kv_text", write_then_fail):
        with pytest.raises(InterruptedError):
            word_counts.words_by_frequency(spark, corpus, str(out))
    assert not (out / "out2").exists() and not (out / "_SUCCESS").exists()
    word_counts.words_by_frequency(spark, "no such input", str(out))
    assert read_output_lines(out / "out2") == BY_FREQUENCY
    assert (out / "_SUCCESS").exists()


def test_second_stage_does_not_start_if_first_stage_fails(spark, tmp_path, out):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        word_counts.words_by_frequency(spark, str(tmp_path / "missing"), str(out))
    assert not out.exists()


@pytest.mark.parametrize(
    ("buckets", "expected"),
    [
        (3, [["3\tc"], ["4\td", "1\tZ", "1\ta"], ["5\te", "2\tb"]]),
        (7, [[], ["1\tZ", "1\ta"], ["2\tb"], ["3\tc"], ["4\td"], ["5\te"], []]),
    ],
)
def test_each_bucket_gets_one_file_even_if_empty(spark, corpus, out, buckets, expected):
    word_counts.words_by_frequency_bucketed(spark, corpus, str(out), buckets=buckets)
    assert read_part_files(out / "out2") == expected


def test_distributed_sort_writes_one_sorted_file_per_bucket(
    spark, as_if_large, tmp_path, out
):
    counts = {f"w{k}": 1 + (k % 7 if k < 40 else 0) for k in range(300)}
    input_dir = write_files(
        tmp_path / "in", {"a": "".join(f"{w} " * n for w, n in counts.items())}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        word_counts.words_by_frequency_bucketed(spark, input_dir, str(out))
    ranking = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    expected = [
        [f"{n}\t{word}" for word, n in ranking if n % 3 == bucket]
        for bucket in range(3)
    ]
    assert read_part_files(out / "out2") == expected


def test_case_folding_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        tokens = spark.sql("SELECT explode(array('TITLE!', 'title')) AS token")
        assert rows(tokens.select(fold("token"))) == [("title",), ("title",)]
    finally:
        locale.setDefault(original_locale)


def test_tokens_per_offset_sums_across_files_and_sorts_lexicographically(
    spark, tmp_path, out
):
    input_dir = write_files(
        tmp_path / "in", {"a": "1 2 3\n4 5 6\n7 8 9\n", "b": "10 20\n     \n3 4"}
    )
    word_counts.tokens_per_offset(spark, input_dir, str(out))
    assert read_output_lines(out) == ["0\t5", "12\t5", "6\t3"]


def test_rank_counts_aggregates_multiple_runs(spark, corpus, tmp_path, out):
    other_corpus = write_files(tmp_path / "other", {"a": "a " * 9})
    for run, input_dir in enumerate([corpus, other_corpus]):
        word_counts.words_by_frequency(
            spark, input_dir, str(tmp_path / "runs" / str(run))
        )
    word_counts.rank_counts(spark, f"{tmp_path}/runs/*/out1", str(out))
    assert read_output_lines(out) == ["10\ta", *BY_FREQUENCY[:-1]]


@pytest.mark.parametrize("job", JOBS)
def test_existing_output_path_is_not_overwritten(spark, corpus, out, job):
    write_files(out, {"keep": "this"})
    with pytest.raises(FileExistsError):
        job(spark, corpus, str(out))
    assert [path.name for path in out.iterdir()] == ["keep"]


def test_index_lookup_finds_lines_with_predicate_pushdown(spark, corpus, out):
    word_index.build_index(
        read_lines_with_offsets(spark, corpus), str(out), file="file"
    )
    actual = word_index.look_up(spark, str(out), ["d", "absent"])
    assert rows(actual.drop("file")) == [("d", 2, [0, 6]), ("d", 2, [0, 11])]
    assert (
        "PushedFilters: [In(word"
        in actual._jdf.queryExecution().executedPlan().toString()
    )
