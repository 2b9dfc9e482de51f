"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission scores come from its affixes, character n-grams and lexicon membership. Learned
transitions propagate those scores to neighbouring words, so words common to several languages are
disambiguated by context while real code-switching is still detected. A document's language is the
one with the highest total probability over its words.

Labels are only available per document, so the CRF is trained on synthetic code-switched sequences
built by concatenating passages from a bounded sample.
"""

import functools
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    create_map,
    length,
    lit,
    xxhash64,
)

from textmatrix.llm.arrays import (
    GOLDEN_RATIO_64,
    split_batches_by_text_size,
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    struct_array,
)
from textmatrix.llm.chain_crf import (
    Adagrad,
    chunked_marginals,
    forward_backward,
    boundary_messages,
    potentials,
    transfer_matrix,
)
from textmatrix.llm.corpus import select_id_and_text, sanitize_text
from textmatrix.llm.words import Words, code_points, chunk_slices, split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 200
FEATURE_BITS = 17
LONGEST_NGRAM, LONGEST_AFFIX = 3, 4
LEXICON_WORDS = 500
# Batch size limit for a task, in bytes of text times the number of languages.
BATCH_CELLS = 10 << 20
# Longer texts take two passes over batch-sized chunks. This many chunks are cached between passes.
KEPT_PARTS = 8

EPOCHS, LEARNING_RATE = 4, 0.1
# Passages per training sequence, and sequences per gradient step.
SPLICED_PASSAGES, STEP_SEQUENCES = 4, 32
MIN_STEPS, PASSAGE_CHARS = 60, 200

_PREDICTION = (
    "lang string, score double, segments array<struct<first_word: long, end_word: long, "
    "lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters for language identification.

    ``weights[feature, language]`` and ``transitions[previous, next]`` are log-potentials.
    ``listed[word, language]`` indicates whether a ``lexicon`` word is frequent in a language.
    """

    languages: tuple[str, ...]
    lexicon: pa.Array
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def train(docs_df: DataFrame, sample_passages: int = 8000) -> LanguageModel:
    """Train a model on the ``(text, lang)`` rows where both values are present.

    Full texts are split into passages, and at most ``sample_passages`` are sampled, balanced across
    languages as far as the data allows. Sampling is based on a hash of the text, so duplicates
    count once and the model does not depend on ids or partitioning. If there are no labelled words,
    the model has no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs_df.filter("lang IS NOT NULL AND text != ''").select(
        "lang", sanitize_text()
    )
    labelled_df = labelled_df.withColumn("n", ceil(length("text") / PASSAGE_CHARS))
    passage_counts = dict(labelled_df.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1))
    if len(passage_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not passage_counts:
        return fit([], [])

    # Redistribute the unused quota of smaller languages among the larger ones.
    cumulative_counts = itertools.accumulate(
        sorted(passage_counts.values())[:-1], initial=0
    )
    quota = max(
        (sample_passages - n) / (len(passage_counts) - k)
        for k, n in enumerate(cumulative_counts)
    )
    # The "turn" column is a passage's expected rank within its language when ordered by hash.
    language_size = create_map(*map(lit, itertools.chain(*passage_counts.items())))[
        col("lang")
    ]
    rank_expr = "(xxhash64(hash, k) / pow(2, 64) + 0.5) * size"
    sampled_indices_expr = (
        f"filter(sequence(0, int(n) - 1), k -> {rank_expr} <= {quota})"
    )
    passage_expr = f"substring(text, k * {PASSAGE_CHARS} + 1, {PASSAGE_CHARS})"
    sample = (
        labelled_df.withColumns({"size": language_size, "hash": xxhash64("text")})
        .selectExpr(
            "lang",
            f"inline(transform({sampled_indices_expr}, k -> ({rank_expr} turn, {passage_expr} passage)))",
        )
        .distinct()
        .orderBy("turn", "lang")
        .limit(sample_passages)
        .toArrow()
    )
    return fit(sample["passage"].to_pylist(), sample["lang"].to_pylist())


def fit(texts: Sequence[str], labels: Sequence[str]) -> LanguageModel:
    """Maximize the conditional likelihood of word labels in randomly concatenated passages."""
    words = _extract_alphabetic_words(pa.array(texts, pa.string()))
    nonempty_rows = np.flatnonzero(words.lengths)
    languages = tuple(sorted({labels[row] for row in nonempty_rows}))
    label_ids = np.zeros(len(texts), np.int64)
    label_ids[nonempty_rows] = [languages.index(labels[row]) for row in nonempty_rows]
    k = len(languages)
    model = LanguageModel(
        languages,
        *_build_lexicons(words, np.repeat(label_ids, words.lengths), k),
        np.zeros(((1 << FEATURE_BITS) + k, k), np.float32),
        np.zeros((k, k), np.float32),
    )
    if not languages:
        return model

    rng = np.random.default_rng(0)
    passages_per_step = SPLICED_PASSAGES * STEP_SEQUENCES
    weight_optimizer = Adagrad(model.weights, LEARNING_RATE)
    transition_optimizer = Adagrad(model.transitions, 5 * LEARNING_RATE)
    for _ in range(max(MIN_STEPS, EPOCHS * len(nonempty_rows) // passages_per_step)):
        batch_rows = rng.choice(nonempty_rows, passages_per_step)
        lengths = rng.integers(1, words.lengths[batch_rows] + 1)
        starts = words.offsets[batch_rows] + rng.integers(
            words.lengths[batch_rows] - lengths + 1
        )
        batch_vocab, codes = np.unique(
            words.codes[concat_ranges(starts, lengths)], return_inverse=True
        )
        targets = np.repeat(label_ids[batch_rows], lengths)
        lengths = lengths.reshape(-1, SPLICED_PASSAGES).sum(axis=1)

        word_ids, feature_ids = map(
            np.concatenate,
            zip(*_extract_features(model, words.distinct.take(batch_vocab))),
        )
        emissions = potentials(
            _compute_scores(model, [(word_ids, feature_ids)], len(batch_vocab))
        )[:, codes]
        marginals, expected_counts = forward_backward(
            emissions, potentials(model.transitions, None), lengths
        )

        errors = (targets == np.arange(k)[:, None]) - marginals
        active_features, inverse_indices = np.unique(feature_ids, return_inverse=True)
        gradient = [
            np.bincount(inverse_indices, np.bincount(codes, error)[word_ids])
            for error in errors
        ]
        weight_optimizer.step(np.transpose(gradient), active_features)
        next_positions = np.flatnonzero(concat_ranges(0, lengths))
        observed_counts = np.bincount(
            targets[next_positions - 1] * k + targets[next_positions], minlength=k * k
        )
        transition_optimizer.step(observed_counts.reshape(k, k) - expected_counts)
    return model


def predict_language(model: LanguageModel) -> Column:
    """Return a ``(lang, score, segments)`` struct column predicted from the full ``text``.

    ``score`` is the mean probability of ``lang`` over the words. ``segments`` are runs of words
    with the same most likely language; only words containing a letter are counted. Texts with no
    such words, including nulls, get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Very long texts are chunked without
    changing the result, using memory for a few batches plus one byte per word.
    """
    max_bytes = BATCH_CELLS // max(4, len(model.languages))

    @arrow_udf(_PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_text_size(
            [pa.record_batch({"text": texts})], max_bytes
        )
        return pa.concat_arrays(
            [_predict_languages(model, batch["text"], max_bytes) for batch in batches]
        )

    return predict(sanitize_text())


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, segments)`` for each ``(doc_id, text)`` row.

    ``predict_language`` is applied to each row independently, even if its id is null or duplicated.
    Empty input returns no rows.
    """
    predictions_df = select_id_and_text(docs_df).withColumn(
        "found", predict_language(model)
    )
    return predictions_df.select("doc_id", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def drop_unidentified(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose top language scores at least ``min_score``, preserving all columns.

    If the model has no languages, only texts without any letters are dropped.
    """
    if not model.languages:
        return docs_df.filter(sanitize_text().rlike(r"\p{L}"))
    return docs_df.filter(predict_language(model)["score"] >= min_score)


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, stripping non-letters and dropping words left empty."""
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.replace_substring_regex(words.distinct, r"\PL+", ""))
    words = words.only(pc.not_equal(normalized, ""))
    encoded = normalized.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.offsets
    )


def _build_lexicons(
    words: Words, label_ids: np.ndarray, k: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent words of each language and a word-by-language membership matrix."""
    membership = np.zeros((len(words.distinct), k), bool)
    for language in range(k):
        counts = np.bincount(
            words.codes[label_ids == language], minlength=len(membership)
        )
        top_words = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        membership[top_words[counts[top_words] > 1], language] = True
    rows = np.flatnonzero(membership.any(axis=1))
    return words.distinct.take(rows), membership[rows]


def _extract_features(
    model: LanguageModel, words: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel ``(word_ids, feature_ids)`` arrays for n-gram, affix and lexicon features."""
    characters, lengths = code_points(words)
    ends = lengths_to_offsets(lengths)[1:]
    word_ids = segment_ids(lengths)
    remaining_chars = ends[word_ids] - np.arange(len(characters))

    def hash_to_buckets(hashes: np.ndarray, feature_type: int) -> np.ndarray:
        return (
            (hashes + np.uint64(feature_type)) * GOLDEN_RATIO_64
            >> np.uint64(64 - FEATURE_BITS)
        ).view(np.int64)

    ngram_hashes = np.zeros(len(characters), np.uint64)
    for n in range(1, max(LONGEST_NGRAM, LONGEST_AFFIX) + 1):
        next_chars = characters[n - 1 :]
        ngram_hashes = (ngram_hashes[: len(next_chars)] + next_chars) * GOLDEN_RATIO_64
        if n <= LONGEST_NGRAM:
            ngram_starts = np.flatnonzero(remaining_chars >= n)
            yield word_ids[ngram_starts], hash_to_buckets(ngram_hashes[ngram_starts], 0)
        if n <= LONGEST_AFFIX:
            eligible_words = np.flatnonzero(lengths >= n)
            yield eligible_words, hash_to_buckets(
                ngram_hashes[(ends - lengths)[eligible_words]], 1
            )
            yield eligible_words, hash_to_buckets(
                ngram_hashes[ends[eligible_words] - n], 2
            )

    lexicon_indices = pc.index_in(words, model.lexicon).fill_null(-1).to_numpy()
    known_words = np.flatnonzero(lexicon_indices >= 0)
    rows, language_ids = np.nonzero(model.listed[lexicon_indices[known_words]])
    yield known_words[rows], (1 << FEATURE_BITS) + language_ids


def _compute_scores(model: LanguageModel, features, n_words: int) -> np.ndarray:
    scores = np.zeros((len(model.languages), n_words))
    for word_ids, feature_ids in features:
        for language, weights in enumerate(model.weights.take(feature_ids, axis=0).T):
            scores[language] += np.bincount(word_ids, weights, n_words)
    return scores


def _emission_potentials(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``[language, word]`` emission potentials and the word count of each text."""
    words = _extract_alphabetic_words(texts)
    scores = _compute_scores(
        model, _extract_features(model, words.distinct), len(words.distinct)
    )
    return potentials(scores).take(words.codes, axis=1), words.lengths


def _label_texts(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's summed marginals and word count, and each word's most likely language."""
    emissions, lengths = _emission_potentials(model, texts)
    marginals = chunked_marginals(
        emissions, potentials(model.transitions, None), lengths
    )
    marginal_sums = np.zeros((len(emissions), len(texts)))
    starts = lengths_to_offsets(lengths[lengths > 0])[:-1]
    marginal_sums[:, lengths > 0] = np.add.reduceat(
        marginals, starts, axis=1, dtype=np.float64
    )
    return marginal_sums, lengths, marginals.argmax(axis=0)


def _label_in_chunks(
    model: LanguageModel, text: str, chunk_chars: int
) -> tuple[np.ndarray, ...]:
    """Label one long text like ``_label_texts``, linking its chunks through transfer matrices."""
    transitions = potentials(model.transitions, None)

    @functools.lru_cache(KEPT_PARTS)
    def get_emissions(start: int, end: int) -> np.ndarray:
        return _emission_potentials(model, pa.array([text[start:end]]))[0]

    bounds = [(chunk.start, chunk.stop) for chunk in chunk_slices(text, chunk_chars)]
    nonempty_chunks = (
        chunk for chunk in reversed(bounds) if get_emissions(*chunk).size
    )
    transfers = {
        chunk: transfer_matrix(get_emissions(*chunk), transitions)
        for chunk in nonempty_chunks
    }
    chunks = sorted(transfers)
    marginal_sums = np.zeros((len(transitions), 1))
    word_labels = [np.empty(0, np.uint8)]
    for chunk, forward_msg, backward_msg in zip(
        chunks, *boundary_messages([*map(transfers.get, chunks)], transitions)
    ):
        emissions = get_emissions(*chunk)
        emissions[:, 0] *= forward_msg
        emissions[:, -1] *= backward_msg
        marginals = chunked_marginals(
            emissions, transitions, np.array([emissions.shape[1]])
        )
        marginal_sums += marginals.sum(axis=1, dtype=np.float64, keepdims=True)
        word_labels.append(marginals.argmax(axis=0).astype(np.uint8))
    return (
        marginal_sums,
        np.array([sum(map(len, word_labels))]),
        np.concatenate(word_labels),
    )


def _predict_languages(
    model: LanguageModel, texts: pa.Array, max_bytes: int
) -> pa.StructArray:
    if not model.languages:
        marginal_sums = np.zeros((1, len(texts)))
        n_words = np.zeros(len(texts), int)
        word_labels = np.arange(0)
    elif pc.binary_length(texts)[0].as_py() > max_bytes:
        marginal_sums, n_words, word_labels = _label_in_chunks(
            model, texts[0].as_py(), max_bytes
        )
    else:
        marginal_sums, n_words, word_labels = _label_texts(model, texts)
    label_names = pa.array([*model.languages, UNDETERMINED])
    offsets = lengths_to_offsets(n_words)
    doc_labels = np.where(
        n_words > 0, marginal_sums.argmax(axis=0), len(model.languages)
    )
    score = marginal_sums.max(axis=0) / np.where(
        n_words > 0, marginal_sums.sum(axis=0), 1
    )

    bounds = np.union1d(find_runs(word_labels)[0], offsets)
    doc_indices = np.searchsorted(offsets, starts := bounds[:-1], "right") - 1
    segments = struct_array(
        first_word=starts - offsets[doc_indices],
        end_word=bounds[1:] - offsets[doc_indices],
        lang=label_names.take(word_labels[starts]),
    )
    segments = list_array(np.bincount(doc_indices, minlength=len(texts)), segments)
    return struct_array(
        lang=label_names.take(doc_labels), score=score, segments=segments
    )
