import zlib

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_text,
    table,
    collect_sorted,
    words,
)
from textmatrix.cluster.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = words(5000, seed=-1)
ITEM = make_text(20, seed=-200)
TEXTS = [
    *((k, make_text(60, 10 + k)) for k in range(20)),
    (19, make_text(60, 29)),
    (20, " ".join(LONG)),
    *[(30, None), (31, ""), (32, "12 34")],
    (40, make_text(60, 10).replace(" ", "\n")),
    (50, " ".join(LONG).upper()),
    (60, f"{make_text(30, 100)} {ITEM} {make_text(30, 101)}"),
]


def write_folder(spark, data_dir, texts):
    rows = [(k, text, "xx" if k % 7 else None, None, None) for k, text in texts]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(spark, [(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    data_dir = write_folder(spark, tmp_path, TEXTS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids, (*filters, (_, pack)) = [k for k, _ in TEXTS], corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [[30, 31, 32], [19, 40], [50], [60]], strict=True
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == remaining_ids
    assert {row.doc_id for row in pack(spark, docs_df, data_dir).collect()} == set(
        remaining_ids
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [9001, 9002, 9003]),
        ("exact_dedup", [9002, 9004]),
        ("simhash_near_dedup", [9002, 9003]),
        ("decontamination", []),
    ],
)
def test_each_filter_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, dropped
):
    docs_df = table(
        spark,
        [(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS],
        DOCUMENTS_SCHEMA,
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_folder(spark, tmp_path, [])
    )
    assert (
        sorted(row.doc_id for row in docs_df.exceptAll(filtered_df).collect())
        == dropped
    )


def test_packing_handles_edge_case_rows_in_isolation(spark, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected += [
            (doc_id, k, zlib.crc32(ids[k : k + 4096])) for k in range(0, len(ids), 4096)
        ]
    chunks_df = corpus_pipeline.pack(spark, table(spark, EDGE_CASE_DOCUMENTS), "")
    assert collect_sorted(
        chunks_df.select("doc_id", "start", "ids_crc32")
    ) == sort_rows(expected)


@pytest.mark.parametrize("texts, kept", [(TEXTS, set(range(21))), ([], set())])
def test_pipeline_end_to_end(spark, tmp_path, texts, kept):
    chunks_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, texts))
    assert {row.doc_id for row in chunks_df.collect()} == kept
