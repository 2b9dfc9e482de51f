import itertools
import zlib
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_text, table, collect_sorted
from textmatrix.llm import chain_crf, language_id, queries
from textmatrix.llm.chain_crf import forward_backward, potentials

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiklmn", "bb": "aeurstv", "cc": "аеклмно"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model():
    labels = [*ALPHABETS] * 60
    return language_id.fit(
        [make_text(30, k, ALPHABETS[lang]) for k, lang in enumerate(labels)], labels
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    emissions = potentials(rng.normal(size=(3, 16)))
    transitions = potentials(rng.normal(size=(3, 3)), None)
    marginals = np.zeros((3, 16))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(16), np.cumsum(lengths)):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))), int)
        weights = np.hstack(
            [emissions[paths, positions], transitions[paths[:, :-1], paths[:, 1:]]]
        ).prod(1)
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[path, positions] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    for actual, expected in zip(
        forward_backward(emissions, transitions, lengths),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-4)


@pytest.mark.parametrize("chunk_places", [1, 3, 50])
def test_chunked_marginals_match_full_sequence_marginals(monkeypatch, chunk_places):
    monkeypatch.setattr(chain_crf, "CHUNK_PLACES", chunk_places)
    rng = np.random.default_rng(0)
    lengths = np.array([7, 0, 200, 1, 3, 51])
    emissions = potentials(0.3 * rng.normal(size=(3, lengths.sum())))
    transitions = potentials(rng.normal(size=(3, 3)) + 6 * np.eye(3), None)
    actual = chain_crf.chunked_marginals(emissions, transitions, lengths)
    np.testing.assert_allclose(
        actual, forward_backward(emissions, transitions, lengths)[0], rtol=1e-3
    )


def reference_prediction(model, text):
    """Compute ``(lang, score, segments)`` using the forward-backward algorithm in log space."""
    scores = [
        np.log(language_id._emission_potentials(model, pa.array([word]))[0].T)
        for word in text.split()
    ]
    scores = np.concatenate(scores).astype(float)
    transitions = model.transitions.astype(float)
    forward = [scores[0]]
    backward = [np.zeros(len(transitions))]
    for forward_scores, backward_scores in zip(scores[1:], scores[:0:-1]):
        forward.append(
            np.logaddexp.reduce(forward[-1][:, None] + transitions) + forward_scores
        )
        backward.append(
            np.logaddexp.reduce(transitions + backward_scores + backward[-1], axis=1)
        )
    marginals = np.exp(
        np.array(forward) + backward[::-1] - np.logaddexp.reduce(forward[-1])
    )
    runs = itertools.groupby(
        range(len(marginals)), lambda k: model.languages[marginals[k].argmax()]
    )
    segments = [(positions[0], positions[-1] + 1, lang) for lang, (*positions,) in runs]
    mean = marginals.mean(axis=0)
    return model.languages[mean.argmax()], pytest.approx(mean.max(), abs=1e-4), segments


@pytest.mark.parametrize("batch_cells", [1 << 20, 400])
def test_predictions_match_reference_for_any_batch_size(
    spark, model, monkeypatch, batch_cells
):
    monkeypatch.setattr(language_id, "BATCH_CELLS", batch_cells)
    monkeypatch.setattr(chain_crf, "CHUNK_PLACES", 7)
    alphabets = [*ALPHABETS.values(), "ae", "ae", "123"]
    texts = [
        " ".join(make_text(9 * k % 50, k, alphabets[k % 6]) for k in range(n))
        for n in (2, 9, 30)
    ]
    predictions_df = language_id.identify_languages(
        table(spark, list(enumerate(texts))), model
    )
    for k, lang, score, segments in predictions_df.collect():
        assert (lang, score, list(map(tuple, segments))) == reference_prediction(
            model, texts[k]
        )


def test_breaks_ties_by_language_sort_order(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    row = language_id.identify_languages(
        table(spark, [(1, "trus vurs")]), uniform_model
    ).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_training_uses_full_texts_up_to_sample_limit(spark):
    texts = {"aa": make_text(2000, 1), "bb": make_text(100, 2)}
    docs_df = table(
        spark, [(1, text, lang) for lang, text in texts.items()], LABELLED_SCHEMA
    )
    with mock.patch.object(language_id, "fit", lambda *sample: sample):
        (all_chunks, _), (_, labels) = language_id.train(docs_df), language_id.train(
            docs_df, 30
        )
    assert sorted("".join(all_chunks)) == sorted("".join(texts.values()))
    assert 20 < len(labels) <= 30 and labels.count("bb") == -(-len(texts["bb"]) // 200)


def test_held_out_labels_and_sources_do_not_affect_predictions(
    spark, tiny_dir, tmp_path
):
    docs_df = queries.read(spark, tiny_dir, "documents")
    held_out_ids = [
        row.doc_id
        for row in docs_df.collect()
        if zlib.crc32(b"%d" % row.doc_id) % 5 == 0
    ]
    lang_expr = f"if(doc_id IN {tuple(held_out_ids)}, 'xx', lang) AS lang"
    modified_df = docs_df.selectExpr(
        "doc_id", "text", lang_expr, "'elsewhere' AS source"
    )
    modified_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = queries.document_languages(spark, tiny_dir)
    assert collect_sorted(
        queries.document_languages(spark, str(tmp_path))
    ) == collect_sorted(predictions_df)
    assert sorted(
        row.doc_id for row in predictions_df.filter("held_out").collect()
    ) == sorted(held_out_ids)


def test_detects_language_switches_and_labels_ambiguous_words_from_context(
    spark, model
):
    a, b = (
        f"{make_text(10, -1, ALPHABETS[x])} ae {make_text(10, -2, ALPHABETS[x])}"
        for x in ("aa", "bb")
    )
    docs_df = table(spark, [(1, f"{a} kilm 42 trus {b} vurs milk {a}")])
    row = language_id.identify_languages(docs_df, model).first()
    assert list(map(tuple, row.segments)) == [
        (0, 22, "aa"),
        (22, 45, "bb"),
        (45, 67, "aa"),
    ]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(44 / 67, abs=0.02))


def test_handles_edge_case_rows_and_scores_full_texts(spark, model):
    late_switch_text = (
        f"{make_text(3000, 1, ALPHABETS['aa'])} {make_text(7000, 2, ALPHABETS['cc'])}"
    )
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 + 34 🙂"), (2, late_switch_text)]
    predictions = (
        language_id.identify_languages(table(spark, rows), model)
        .drop("segments")
        .collect()
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        9001,
        9002,
        9003,
    }
    assert (2, "cc", pytest.approx(0.7, abs=0.01)) in map(tuple, predictions)


def test_drops_documents_with_unidentified_language(spark, model):
    mixed_text = " ".join(make_text(20, 3, alphabet) for alphabet in ALPHABETS.values())
    docs_df = table(
        spark,
        [
            (1, make_text(20, 4, ALPHABETS["bb"])),
            (2, mixed_text),
            (3, "404"),
            (4, None),
        ],
    )
    identified_df = language_id.drop_unidentified(docs_df, model)
    assert (identified_df.columns, collect_sorted(identified_df.select("doc_id"))) == (
        docs_df.columns,
        [(1,)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "abc", None), (2, None, "aa"), (3, "12", "bb")]]
)
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    docs_df = table(spark, rows, LABELLED_SCHEMA)
    predictions_df = language_id.identify_languages(docs_df, language_id.train(docs_df))
    assert collect_sorted(predictions_df) == [(row[0], "und", 0.0, []) for row in rows]


def test_held_out_accuracy(spark, small_dir):
    labels_df = queries.read(spark, small_dir, "documents").select("doc_id", "lang")
    predictions_df = (
        queries.document_languages(spark, small_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
