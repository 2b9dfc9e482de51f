"""Document scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Training writes n-gram counts to sorted hash arrays in a shared folder. During scoring, each batch
of texts sends lookup requests for its distinct n-grams to the workers that memory-map the matching
shards. A worker only needs one shard of the model at a time.

Texts are split on ASCII whitespace, with A-Z lowercased. An end token is appended to each text.
"""

import functools
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from textmatrix.cluster.filesystem import create_file, exists, read_file, require_absent
from textmatrix.cluster.scratch import (
    IterationScratch,
    materialize,
    shuffle_cleanup,
    scratch_path,
    temporary_scratch,
    write_table,
)
from textmatrix.cluster.session import configured
from textmatrix.functions.arrow import iter_rows
from textmatrix.llm.arrays import split_batches_by_text_size, list_array
from textmatrix.llm.blobs import compress_ints, decompress_ints
from textmatrix.llm.corpus import ARROW_BATCH_SETTING, select_id_and_text
from textmatrix.llm.hash_arrays import HashArrays
from textmatrix.llm.ngram_counts import (
    BATCH_BYTES,
    COUNT,
    N_FIELDS,
    ONCE,
    START,
    TOTAL,
    NgramCounts,
    Tokens,
    count_ngrams,
    tokenize,
)
from textmatrix.llm.routed_lookups import (
    MESSAGES_SCHEMA,
    serve_requests,
    rows_from_responses,
    build_requests,
)
from textmatrix.llm.task_files import as_uri, qualify_path

# Maximum bytes of training text per table shard.
SHARD_TEXT_BYTES = 16 << 20
# Hashes are larger than the source text, so counting and scoring run in slices, with only one
# slice's shuffle on disk at a time. Fewer slices are used if they would be below MIN_SLICE_BYTES.
COUNTING_SLICES = 2
SCORING_SLICES = 6
MIN_SLICE_BYTES = 32 << 20
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
# Fallback for an order with too few n-grams to estimate its own discounts.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Table metadata. Written last, so its presence marks the model as complete.
MANIFEST = "model.json"

_BATCHES = (
    "batch long, n_bytes long, doc_ids array<long>, distinct binary, codes binary"
)
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """N-gram counts of the training corpus, one entry per order starting with unigrams."""

    orders: tuple[NgramCounts, ...]

    @property
    def n_tokens(self) -> int:
        """Total number of training tokens, including end tokens."""
        return self.orders[0].occurrences

    @property
    def n_outcomes(self) -> int:
        """Vocabulary size, plus one outcome shared by all out-of-vocabulary words."""
        return sum(self.orders[0].spectrum) + 1


def train(docs: DataFrame, order: int = 3, folder: str | None = None) -> NgramModel:
    """Count all n-grams of ``(doc_id, text)`` up to ``order`` and write the model to ``folder``.

    ``folder`` must not exist and defaults to a path under ``spark.checkpoint.dir``. Every row is
    counted, including duplicates; a null or empty text contributes only its end token. A model
    trained on no rows assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError(f"order must be positive, not {order}")
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "ngrams")
    require_absent(spark, folder)
    uri = as_uri(spark, folder)
    texts = select_id_and_text(docs).select("text")
    n_bytes = _total_text_bytes(docs)
    n_shards = max(
        math.ceil(n_bytes / SHARD_TEXT_BYTES), spark.sparkContext.defaultParallelism
    )
    shard_bits = (n_shards - 1).bit_length()
    field_type = "int32" if n_bytes < 2**31 else "int64"
    n_slices = min(_num_slices(n_bytes, COUNTING_SLICES), n_shards)

    orders = []
    corrections = None
    scratch = IterationScratch(spark)
    for n in range(order, 0, -1):
        n_fields = 1 if n == order else N_FIELDS + (n == 1)
        key_type = "uint64" if n == 1 else "uint32"
        table = HashArrays(uri, f"order{n}", shard_bits, n_fields, key_type, field_type)
        with scratch.next(), shuffle_cleanup(spark):
            counts, corrections = count_ngrams(texts, n, table, corrections, n_slices)
        orders.insert(0, counts._asdict() | {"table": asdict(table)})
    create_file(spark, f"{folder}/{MANIFEST}", json.dumps({"orders": orders}))
    return load(spark, folder)


def load(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model written by ``train``. It may come from another session or a copied folder."""
    if not exists(spark, f"{folder}/{MANIFEST}"):
        raise FileNotFoundError(f"{folder} is not a complete model")
    manifest = json.loads(read_file(spark, f"{folder}/{MANIFEST}"))
    uri = qualify_path(spark, folder)
    return NgramModel(
        tuple(_build_counts(uri, **order) for order in manifest["orders"])
    )


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for each document.

    ``score`` is the log10 probability under the model, and ``base_score`` is the same under a
    smoothed unigram baseline. ``n_known`` counts the tokens seen in training. Rows are scored
    independently, regardless of id. Null text is treated as empty. Empty input returns no rows.
    """
    spark = docs.sparkSession
    folder = scratch_path(docs.sparkSession, "scores")
    results = []
    arrow_batch_limit = configured(spark, ARROW_BATCH_SETTING, BATCH_BYTES)
    with temporary_scratch(spark), shuffle_cleanup(spark), arrow_batch_limit:
        # Materialize so that responses match the requesting batch even if tasks are retried.
        batches = select_id_and_text(docs).mapInArrow(_tokenize_batches, _BATCHES)
        batches = materialize(batches, row_values=BATCH_BYTES // 4)
        n_slices = _num_slices(
            batches.agg(F.sum("n_bytes")).first()[0] or 0, SCORING_SLICES
        )
        for slice_id in range(n_slices):
            slice_batches = batches.filter(
                f"(batch % {1 << 32} + (batch >> 32)) % {n_slices} = {slice_id}"
            )
            results.append(
                write_table(
                    _score_batches(slice_batches, model), f"{folder}/{slice_id}"
                )
            )
    scored = functools.reduce(DataFrame.union, results)
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def discounts(spectrum: tuple[int, ...]) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the counts of counts 1 to 4."""
    if all(spectrum[:4]):
        ratio = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
        estimates = [
            k - (k + 1) * ratio * spectrum[k] / spectrum[k - 1] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *DEFAULT_DISCOUNTS])


def _total_text_bytes(docs: DataFrame) -> int:
    """Return the text bytes plus one per start or end token, an upper bound on the token count."""
    return docs.selectExpr(
        "2 * count(*) + coalesce(sum(octet_length(text)), 0)"
    ).first()[0]


def _num_slices(n_bytes: int, max_slices: int) -> int:
    return max(1, min(max_slices, n_bytes // MIN_SLICE_BYTES))


def _build_counts(
    uri: str, table: dict, spectrum: list[int], **sums: int
) -> NgramCounts:
    return NgramCounts(
        HashArrays(**table | {"folder": uri}), **sums, spectrum=tuple(spectrum)
    )


def _score_batches(batches: DataFrame, model: NgramModel) -> DataFrame:
    tables = [counts.table for counts in model.orders]

    def emit_requests(rows):
        for row in iter_rows(rows):
            for table_id, (table, hashes) in enumerate(
                zip(tables, _TokenBatch(row).needed())
            ):
                yield build_requests(row["batch"], table_id, table, hashes)

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        token_batch = _TokenBatch(next(iter_rows(batch.to_batches())))
        lookups = enumerate(zip(tables, token_batch.needed()))
        rows = (
            rows_from_responses(responses, table_id, *lookup)
            for table_id, lookup in lookups
        )
        return pa.table(
            {
                "doc_id": batch["doc_ids"][0].values,
                **_score_texts(token_batch, rows, model),
            }
        )

    responses = serve_requests(
        batches.drop("doc_ids").mapInArrow(emit_requests, MESSAGES_SCHEMA), tables
    )
    return (
        batches.groupBy("batch")
        .cogroup(responses.groupBy("batch"))
        .applyInArrow(score_batch, _SCORES)
    )


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``_BATCHES`` row per batch of texts, keyed by partition id and batch index."""
    first_id = TaskContext.get().partitionId() << 32
    for batch_id, batch in enumerate(
        split_batches_by_text_size(batches, 2 * BATCH_BYTES), first_id
    ):
        tokens = pa.array(tokenize(batch["text"]).hashes).dictionary_encode()
        yield pa.record_batch(
            {
                "batch": [batch_id],
                "n_bytes": [batch["text"].nbytes],
                "doc_ids": list_array([len(batch)], batch["doc_id"]),
                "distinct": [compress_ints(tokens.dictionary.to_numpy())],
                "codes": [compress_ints(tokens.indices.to_numpy())],
            }
        )


class _TokenBatch:
    """A decoded ``_BATCHES`` row, whose ``tokens`` are ``distinct[codes]``."""

    def __init__(self, row: dict):
        self.distinct = decompress_ints(row["distinct"], np.uint64)
        self.codes = decompress_ints(row["codes"], np.int32)
        hashes = self.distinct.take(self.codes)
        self.starts = np.flatnonzero(hashes == START)
        self.tokens = Tokens(hashes, np.diff(self.starts, append=len(hashes)))

    def needed(self) -> Iterator[np.ndarray]:
        """Yield the hashes to look up per order: distinct words for order 1, else all n-grams."""
        for n, hashes in enumerate(self.tokens.ngram_hashes(), start=1):
            yield self.distinct if n == 1 else hashes[self.tokens.ends_ngram(n)]


def _score_texts(
    batch: _TokenBatch, rows: Iterator[np.ndarray], model: NgramModel
) -> dict:
    """Compute the per-text score columns from the table ``rows`` for ``batch.needed()``."""
    unigram_rows = next(rows)
    base_probs = (unigram_rows[:, -1] + BASE_SMOOTHING) / (
        model.n_tokens + BASE_SMOOTHING * model.n_outcomes
    )
    per_token = {
        "n_known": (unigram_rows[:, -1] > 0).astype(np.int64).take(batch.codes),
        "base_score": np.log10(base_probs).take(batch.codes),
        "score": np.log10(_token_probabilities(batch, unigram_rows, rows, model)),
    }
    for values in per_token.values():
        values[batch.starts] = 0
    sums = {
        name: np.add.reduceat(values, batch.starts)
        for name, values in per_token.items()
    }
    return {"n_tokens": batch.tokens.lengths - 1, **sums}


def _token_probabilities(
    batch: _TokenBatch,
    unigram_rows: np.ndarray,
    higher_order_rows: Iterable[np.ndarray],
    model: NgramModel,
) -> np.ndarray:
    """Compute each token's probability given its context, interpolating from unigrams upwards."""
    unigrams, *higher_orders = model.orders
    if not unigrams.total:
        return np.ones(len(batch.codes))
    discount = discounts(unigrams.spectrum)
    backoff_mass = discount[[1, 2, 3, 3, 3]] @ unigrams.spectrum
    discounted = unigram_rows[:, COUNT] - discount.take(
        unigram_rows[:, COUNT], mode="clip"
    )
    probs = ((discounted + backoff_mass / model.n_outcomes) / unigrams.total).take(
        batch.codes
    )

    # `context_rows[row_index[i]]` is the row of the context ending at position i. An unseen context
    # backs off to the lower-order probability.
    context_rows, row_index = unigram_rows, batch.codes
    for n, (counts, ngram_rows) in enumerate(
        zip(higher_orders, higher_order_rows), start=2
    ):
        ends, discount = batch.tokens.ends_ngram(n), discounts(counts.spectrum)
        context_index = row_index[:-1][ends[1:]]
        is_unseen = context_rows[:, TOTAL] == 0
        backoff_mass = is_unseen + sum(
            context_rows[:, ONCE + k] * discount[1 + k] for k in range(3)
        )
        discounted = ngram_rows[:, COUNT] - discount.take(
            ngram_rows[:, COUNT], mode="clip"
        )
        total = (context_rows[:, TOTAL] + is_unseen).take(context_index)
        probs[ends] = (
            discounted + backoff_mass.take(context_index) * probs[ends]
        ) / total
        context_rows, row_index = ngram_rows, np.cumsum(ends) - 1
    return probs
