import math
import random
import re
import shutil
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_DOCUMENTS, table, collect_sorted, words
from textmatrix.llm import (
    hash_arrays,
    language_model,
    queries,
    routed_lookups,
    task_files,
)
from textmatrix.llm.arrays import mix64
from textmatrix.llm.words import word_hashes

START, END = object(), object()


def reference_tokenize(text):
    return [
        *re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")),
        END,
    ]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order, raw_counts = order, Counter()
        for text in texts:
            tokens = [START, *reference_tokenize(text)]
            for n in range(1, order + 1):
                raw_counts.update(zip(*(tokens[k:] for k in range(n))))
        del raw_counts[(START,)]
        self.frequency = Counter(
            {ngram[0]: n for ngram, n in raw_counts.items() if len(ngram) == 1}
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.after = defaultdict(Counter)
        counts_of_counts = defaultdict(Counter)
        for ngram, n in raw_counts.items():
            count = (
                n
                if len(ngram) == order or ngram[0] is START
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram) - 1][count] += 1
        self.discounts = {
            context_length: self._discounts(n)
            for context_length, n in counts_of_counts.items()
        }
        self.totals = {}
        for context, word_counts in self.after.items():
            discounts = self.discounts[len(context)]
            self.totals[context] = word_counts.total(), sum(
                discounts[min(n, 3)] for n in word_counts.values()
            )

    @staticmethod
    def _discounts(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.frequency) + 1)
        )
        if context not in self.after:
            return lower_order_prob
        count, (total, discount_mass) = self.after[context][word], self.totals[context]
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def row(self, text):
        tokens = reference_tokenize(text)
        total = self.frequency.total() + 0.1 * (len(self.frequency) + 1)
        history = [START, *tokens]
        contexts = (
            tuple(history[max(0, k + 2 - self.order) : k + 1])
            for k in range(len(tokens))
        )
        return (
            len(tokens),
            sum(token in self.frequency for token in tokens),
            sum(math.log10((self.frequency[token] + 0.1) / total) for token in tokens),
            sum(map(math.log10, map(self.probability, contexts, tokens))),
        )


def make_zipf_texts(n, seed):
    rng = random.Random(seed)
    vocabulary = words(500, 0)
    weights = [1 / rank**1.3 for rank in range(1, 501)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 60)))
        for _ in range(n)
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_kneser_ney(spark, order):
    training = [*EDGE_CASE_DOCUMENTS, *enumerate(make_zipf_texts(150, 1))]
    rows = [*training, *enumerate([*make_zipf_texts(30, 2), "never SEEN words"], 500)]
    model = language_model.train(table(spark, training), order)
    reference = ReferenceKneserNey([text for _, text in training], order)
    actual = language_model.score(table(spark, rows), model).collect()
    assert (len(actual), model.n_tokens) == (len(rows), reference.frequency.total())
    for row in actual:
        assert row[1:5] == pytest.approx(
            reference.row(dict(rows)[row.doc_id]), rel=1e-9
        )


@given(
    st.lists(
        st.lists(st.sampled_from([*"a\0é \t\r\x0e", "b" * 7])).map("".join), min_size=1
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, lengths = word_hashes(pa.array(texts))
    tokenized = [text.encode().split() for text in texts]
    assert lengths.tolist() == list(map(len, tokenized))
    assert (
        len(set(hashes))
        == len(set(sum(tokenized, [])))
        == len(set(zip(hashes, sum(tokenized, []))))
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(make_zipf_texts(150, 1), 3)
    for context in [(START,), (words(1, 0)[0],) * 2, ("never", "seen")]:
        vocabulary = [*reference.frequency, "unknown"]
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("training", [[], [(1, None)]])
def test_training_without_words(spark, training):
    model = language_model.train(table(spark, training), order=2)
    expected = ReferenceKneserNey([text for _, text in training], 2).row("a b")
    actual = language_model.score(table(spark, [(1, "a b")]), model).first()
    assert actual[1:5] == pytest.approx(expected)
    assert language_model.score(table(spark, []), model).count() == 0


def test_saved_model_scores_match_when_loaded_from_copy_or_unmounted_directory(
    spark, tmp_path
):
    docs_df = table(spark, list(enumerate(make_zipf_texts(40, 1))))
    model = language_model.train(docs_df, order=2, folder=str(tmp_path / "a model"))
    expected = collect_sorted(language_model.score(docs_df, model))
    shutil.copytree(tmp_path / "a model", tmp_path / "copy")
    # Only Hadoop can resolve this mount table, so the files must be distributed to the workers.
    mount_key = "fs.viewfs.mounttable.models.link./stored"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    for model_dir in (str(tmp_path / "copy"), "viewfs://models/stored/copy"):
        assert (
            collect_sorted(
                language_model.score(docs_df, language_model.load(spark, model_dir))
            )
            == expected
        )


def test_train_rejects_existing_directory_and_load_rejects_incomplete_model(
    spark, tmp_path
):
    (model_dir := tmp_path / "a model").mkdir()
    with pytest.raises(FileExistsError):
        language_model.train(table(spark, []), folder=str(model_dir))
    with pytest.raises(FileNotFoundError):
        language_model.load(spark, str(model_dir))


@pytest.mark.parametrize("n", [1, 2, 17, 5000])
def test_hash_arrays_round_trip(tmp_path, n):
    model_dir = (tmp_path / "a model").as_uri()
    hashes = np.sort(mix64(np.arange(n)))
    rows = np.arange(2 * n).reshape(n, 2) % 700
    shard_ids = hash_arrays.leading_bits(hashes, 2)
    store = hash_arrays.HashArrays(model_dir, "pairs", shard_bits=2, n_fields=2)
    for k in range(4):
        store.write_shard(k, hashes[shard_ids == k], rows[shard_ids == k])
    missing_hashes = mix64(np.arange(n, n + 999))
    for k in range(4):
        assert np.array_equal(
            store.open_shard(k).look_up(hashes[shard_ids == k]), rows[shard_ids == k]
        )
        shard_missing_hashes = missing_hashes[
            hash_arrays.leading_bits(missing_hashes, 2) == k
        ]
        assert not store.open_shard(k).look_up(shard_missing_hashes).any()


def test_each_shard_is_served_by_one_task_across_request_batches(spark, tmp_path):
    hashes = np.sort(mix64(np.arange(30_000)))
    rows = (hashes % 1000).view(np.int64)[:, None]
    shard_ids = hash_arrays.leading_bits(hashes, 8)
    store = hash_arrays.HashArrays(
        tmp_path.as_uri(), "numbers", shard_bits=8, n_fields=1
    )
    for k in range(256):
        store.write_shard(k, hashes[shard_ids == k], rows[shard_ids == k])
    key_batches = np.random.default_rng(0).choice(hashes, (12, 5000))
    requests = [
        routed_lookups.build_requests(batch, 0, store, keys)
        for batch, keys in enumerate(key_batches)
    ]
    requests = spark.createDataFrame(pa.Table.from_batches(requests))
    responses = routed_lookups.serve_requests(requests, [store]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    responses = responses.toArrow()
    shards_per_task = responses.to_pandas().groupby("task").part.nunique()
    assert shards_per_task.sum() == 256 and len(shards_per_task) > 1
    for batch, keys in enumerate(key_batches):
        batch_responses = responses.filter(responses["batch"].to_numpy() == batch)
        actual = routed_lookups.rows_from_responses(batch_responses, 0, store, keys)
        assert np.array_equal(actual[:, 0], keys % 1000)


def test_slicing_and_sharding_preserve_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MIN_SLICE_BYTES", 8000)
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 500)
    texts = make_zipf_texts(150, 1)
    docs_df = table(spark, list(enumerate(texts)))
    reference = ReferenceKneserNey(texts, 3)
    actual = language_model.score(docs_df, language_model.train(docs_df)).collect()
    assert sorted(row.doc_id for row in actual) == list(range(150))
    for row in actual:
        assert row[1:5] == pytest.approx(reference.row(texts[row.doc_id]), rel=1e-9)


def test_query_trains_on_all_but_held_out_split(spark, tiny_dir):
    texts = dict(
        queries.read(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    is_held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in texts}
    n_tokens = sum(
        len(reference_tokenize(text))
        for doc_id, text in texts.items()
        if not is_held_out[doc_id]
    )
    result_df = queries.document_scores(spark, tiny_dir).select(
        "doc_id", "held_out", "train_tokens"
    )
    assert sorted(collect_sorted(result_df)) == sorted(
        (*row, n_tokens) for row in is_held_out.items()
    )


def test_train_rejects_directory_unreachable_by_tasks_before_counting(spark, tmp_path):
    assert (
        task_files.resolve_filesystem("s3a://bucket/models?region=eu-west-1")[1]
        == "bucket/models"
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.new.link./all", tmp_path.as_uri()
    )
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('read')) AS text"
    )
    with pytest.raises(ValueError, match="cannot reach"):
        language_model.train(unreadable_df, folder="viewfs://new/all/model")
