"""Detect and redact personally identifiable information (PII) in documents.

Patterns match fixed-format PII. A skip-chain conditional random field (CRF) adds names, secrets and
account identifiers: a cue such as "Dr." or "password:" identifies one mention, and skip edges
propagate its label to other mentions and spelling variants anywhere in the document. Rows are
processed independently, so no shuffle is needed.
"""

import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    concat_ws,
    expr,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from textmatrix.llm import pii_features
from textmatrix.llm.arrays import find_runs, slice_by_text_bytes
from textmatrix.llm.corpus import select_id_and_text, sanitize_text
from textmatrix.llm.pii_examples import Span, generate_examples
from textmatrix.llm.pii_features import N_EDGE_KINDS, N_FEATURES, SPACE_GAP, Tokens
from textmatrix.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from textmatrix.llm.skip_chain import SkipChain
from textmatrix.llm.words import chunk_slices, string_hashes

LABELS = ("other", "name", "secret", "account")
KINDS = (*PATTERN_KINDS, *LABELS[1:])
BATCH_BYTES = 1 << 20
# Texts longer than BATCH_BYTES are labelled in chunks, with about this much context on each side.
CONTEXT_CHARS = 60
STARTER_EXAMPLES = 2000
STEP_EXAMPLES = 20
MIN_STEPS = 200

_BLOCK_CHARS = 1024
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_DETECTION_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "settled": pa.bool_()})


def fit(examples: Sequence[tuple[str, Iterable[Span]]]) -> SkipChain:
    """Fit a CRF on texts and their ``(kind, start, end)`` spans. Only ``LABELS`` are learned."""
    k = len(LABELS)
    model = SkipChain(
        np.zeros((N_FEATURES, k), np.float32), np.zeros((N_EDGE_KINDS, k, k), "f4")
    )
    batches = []
    for start in range(0, len(examples), STEP_EXAMPLES):
        texts, spans = zip(*examples[start : start + STEP_EXAMPLES])
        tokens = pii_features.tokenize(pa.array(texts))
        labels = np.zeros(len(tokens.doc), np.int64)
        for kind, token_range in _span_token_ranges(tokens, spans):
            labels[token_range] = LABELS.index(kind) if kind in LABELS else 0
        batches.append(
            (
                list(pii_features.extract_features(tokens)),
                pii_features.build_edges(tokens),
                labels,
            )
        )
    model.fit(batches * max(2, MIN_STEPS // max(1, len(batches))))
    return model


@functools.cache
def starter_model() -> SkipChain:
    """Return the default CRF, trained deterministically on synthetic examples only."""
    return fit(list(generate_examples(STARTER_EXAMPLES)))


def train(
    labelled: DataFrame, sample_rows: int = 5000, max_chars: int = 2000
) -> SkipChain:
    """Train a CRF on ``(text, spans)`` rows in the format returned by ``detect``.

    Uses a hash-based sample of up to ``sample_rows`` texts of at most ``max_chars`` characters.
    """
    rows = (
        labelled.select(sanitize_text(), "spans")
        .filter(F.length("text") <= max_chars)
        .dropna()
    )
    return fit(rows.orderBy(xxhash64("text")).take(sample_rows))


def detect(docs: DataFrame, model: SkipChain | None = None) -> DataFrame:
    """Detect PII in ``(doc_id, text)`` rows, using ``starter_model`` by default.

    Returns ``(doc_id, text, spans, settled)``. Spans are ``(kind, start, end)`` in code points,
    sorted by start and then by ``KINDS`` order. Pattern spans may overlap each other; CRF spans
    never overlap them. ``settled`` is false if belief propagation did not converge, in which case
    the labels from the last iteration are used.

    Null text is treated as empty and has no spans. Texts are scanned in full, very long ones in
    chunks of bounded size. Rows are processed independently, regardless of id. Empty input returns
    no rows.
    """
    model = model or starter_model()

    @arrow_udf(
        "spans array<struct<kind: string, start: long, end: long>>, settled boolean"
    )
    def detect_udf(texts: pa.Array) -> pa.Array:
        batches = (
            _detect_spans(model, texts[rows])
            for rows in slice_by_text_bytes(texts, BATCH_BYTES)
        )
        return pa.array(
            [detection for batch in batches for detection in batch], _DETECTION_TYPE
        )

    return (
        select_id_and_text(docs)
        .withColumn("found", detect_udf("text"))
        .select("doc_id", "text", "found.*")
    )


def redact(detections: DataFrame) -> DataFrame:
    """Replace each group of overlapping spans from ``detect`` with ``[KIND]``.

    Returns ``(doc_id, text)``.
    """
    # Span k starts a group if all k earlier spans have ended; those then have the k smallest ends.
    starts = "filter(sequence(0, size(spans)), k -> k = size(spans) OR spans[k].start >= ends[k])"
    # Character lookup is linear in the offset, so the text between spans is sliced from blocks.
    first = f"int(ends[k] div {_BLOCK_CHARS})"
    gap_end = "coalesce(get(spans, k).start, n_chars)"
    blocks = (
        f"slice(blocks, {first} + 1, int({gap_end} div {_BLOCK_CHARS}) - {first} + 1)"
    )
    block_offset = f"int(ends[k] % {_BLOCK_CHARS})"
    gap = f"substr(array_join({blocks}, ''), {block_offset} + 1, int({gap_end} - ends[k]))"
    mask = "coalesce(concat('[', upper(get(spans, k).kind), ']'), '')"
    precomputed = struct(
        "spans",
        expr("array_prepend(sort_array(spans.end), 0L) AS ends"),
        regexp_extract_all("text", lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0).alias(
            "blocks"
        ),
        F.length("text").alias("n_chars"),
    )
    # A generator evaluates these once per row; plain columns might be re-evaluated for every span.
    return detections.select("doc_id", inline(array(precomputed))).selectExpr(
        "doc_id",
        f"array_join(transform({starts}, k -> concat({gap}, {mask})), '') AS text",
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


def _span_token_ranges(
    tokens: Tokens, spans: Sequence[Iterable[Span]]
) -> Iterator[tuple[str, slice]]:
    """Yield the kind and the slice of overlapping tokens for each span of each document."""
    starts = tokens.doc << 32 | tokens.start
    ends = tokens.doc << 32 | tokens.end
    for doc, doc_spans in enumerate(spans):
        for kind, start, end in doc_spans:
            first_token = np.searchsorted(ends, doc << 32 | start, "right")
            yield kind, slice(first_token, np.searchsorted(starts, doc << 32 | end))


def _detect_spans(model: SkipChain, texts: pa.Array) -> list[dict]:
    """Detect spans in a batch of short texts or in a single long text."""
    strings = texts.to_pylist()
    pattern_spans = [list(find_pattern_spans(text)) for text in strings]
    if len(strings[0]) > BATCH_BYTES:
        predictions = [_label_in_chunks(model, strings[0], pattern_spans[0])]
    else:
        predictions = _label_texts(model, texts, pattern_spans)
    return [
        {
            "spans": sorted(base + crf, key=lambda s: (s[1], KINDS.index(s[0]))),
            "settled": converged,
        }
        for base, (crf, converged) in zip(pattern_spans, predictions)
    ]


def _score_tokens(
    model: SkipChain, texts: pa.Array, pattern_spans: Sequence[Iterable[Span]]
) -> tuple[Tokens, np.ndarray]:
    tokens = pii_features.tokenize(texts)
    scores = model.scores(pii_features.extract_features(tokens))
    for _, token_range in _span_token_ranges(tokens, pattern_spans):
        scores[1:, token_range] = -np.inf
    return tokens, scores


def _label_texts(
    model: SkipChain, texts: pa.Array, pattern_spans: Sequence[Iterable[Span]]
) -> list[tuple[list[Span], bool]]:
    """Return each text's CRF spans outside ``pattern_spans``, and whether inference converged."""
    tokens, scores = _score_tokens(model, texts, pattern_spans)
    beliefs = model.beliefs(
        scores, pii_features.build_edges(tokens, scores), with_pairs=False
    )
    labels = beliefs.marginals.argmax(axis=0)
    spans = [[] for _ in pattern_spans]
    # Punctuation ends a mention, and an immediately repeated word starts a new one.
    is_boundary = (tokens.gap != SPACE_GAP) | tokens.echoes
    starts, lengths = find_runs(labels, np.cumsum(is_boundary))
    for first, length in zip(starts[labels[starts] > 0], lengths[labels[starts] > 0]):
        start = int(tokens.start[first])
        end = int(tokens.end[first + length - 1])
        spans[tokens.doc[first]].append((LABELS[labels[first]], start, end))
    unconverged = set(tokens.doc[beliefs.moving].tolist())
    return [(doc_spans, doc not in unconverged) for doc, doc_spans in enumerate(spans)]


def _label_in_chunks(
    model: SkipChain, text: str, pattern_spans: list[Span]
) -> tuple[list[Span], bool]:
    """Apply ``_label_texts`` in chunks to a text whose graph is too large to fit in memory.

    The first pass records the highest-scoring anchor for each spelling. The second labels each
    chunk together with the anchors of its words and their surrounding context, so that skip edges
    still span the whole text.
    """
    bounds = np.array([span[1:] for span in pattern_spans]).reshape(-1, 2)

    def with_context(start: int, end: int) -> tuple[int, str]:
        offset = max(0, start - CONTEXT_CHARS)
        return offset, text[offset : end + CONTEXT_CHARS]

    def clip_spans(offset: int, length: int) -> list[Span]:
        overlapping = bounds[(bounds[:, 1] > offset) & (bounds[:, 0] < offset + length)]
        return [("", *span) for span in (overlapping - offset).clip(0, length).tolist()]

    chunks = list(chunk_slices(text, BATCH_BYTES))
    best_anchors = {}
    chunk_keys = []
    for chunk in chunks:
        offset, window = with_context(chunk.start, chunk.stop)
        tokens, scores = _score_tokens(
            model, pa.array([window]), [clip_spans(offset, len(window))]
        )
        indices = pii_features.select_anchors(tokens, scores)
        margins = pii_features.entity_margins(scores, indices)
        for key, k in zip(*_hashed_keys(tokens, indices)):
            anchor = (
                margins[k],
                offset + tokens.start[indices[k]],
                offset + tokens.end[indices[k]],
            )
            if chunk.start <= anchor[1] < chunk.stop and margins[k] > -np.inf:
                best_anchors[key] = max(anchor, best_anchors.get(key, anchor))
        _, distinct = np.unique(tokens.word << 3 | tokens.form, return_index=True)
        chunk_keys.append(_hashed_keys(tokens, distinct)[0])

    spans = []
    converged = True
    anchor_keys = np.fromiter(best_anchors, np.uint64)
    for chunk, keys in zip(chunks, chunk_keys):
        offset, window = with_context(chunk.start, chunk.stop)
        anchors = sorted(
            {best_anchors[key][1:] for key in keys[np.isin(keys, anchor_keys)]}
        )
        contexts = (
            with_context(*a)[1] for a in anchors if not chunk.start <= a[0] < chunk.stop
        )
        joined = pa.array(["\n".join([window, *contexts])])
        predicted, chunk_converged = _label_texts(
            model, joined, [clip_spans(offset, len(window))]
        )[0]
        shifted = (
            (kind, offset + start, offset + end) for kind, start, end in predicted
        )
        spans += [span for span in shifted if chunk.start <= span[1] < chunk.stop]
        converged &= chunk_converged
    return spans, converged


def _hashed_keys(tokens: Tokens, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = pii_features.spelling_keys(tokens, indices)
    return string_hashes(keys["key"]), keys["number"].to_numpy()
