"""Reference implementations in plain Python and NumPy, for small inputs."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import to_arrow
from textmatrix.functions.text import BYTE_ORDER_MARK
from textmatrix.sources.tables import table_path


def split_words(text: str) -> list[str]:
    return [word for word in re.split("[ \t\n\r\f]", text) if word]


def split_lines(content: bytes) -> list[tuple[int, str]]:
    """Split file content into ``(byte_offset, line)`` pairs."""
    text = content.removeprefix(BYTE_ORDER_MARK.encode())
    lines, offset = [], len(content) - len(text)
    for raw_line in text.splitlines(keepends=True):
        lines.append(
            (offset if lines else 0, raw_line.rstrip(b"\r\n").decode(errors="replace"))
        )
        offset += len(raw_line)
    return lines


def corpus(data_dir: str) -> pd.DataFrame:
    """Load non-hidden files indexed by id, with their ``text`` and a ``words`` Counter."""
    files = (
        pd.read_parquet(table_path(data_dir, "corpus_files"))
        .set_index("file_id")
        .sort_index()
    )
    files = files[~files.file_name.str.startswith(("_", "."))].copy()
    files["text"] = files.body.fillna("").str.removeprefix(BYTE_ORDER_MARK)
    files["words"] = [Counter(split_words(text)) for text in files.text]
    return files


def count_matrix(data_dir: str) -> pd.DataFrame:
    """Build the dense document-term count matrix, excluding files with no words."""
    word_counts = corpus(data_dir).words
    word_counts = word_counts[word_counts.map(bool)]
    return pd.DataFrame(list(word_counts), index=word_counts.index).fillna(0)


def normalized_weights(counts: pd.DataFrame) -> np.ndarray:
    tfidf = (
        counts * (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum())))
    ).to_numpy()
    return tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)


def cells(data_dir: str, table_name: str, tag: int | None = None) -> pd.Series:
    """Load a cell table, drop rows with nulls or non-finite values, and sum values by index."""
    table = pd.read_parquet(
        table_path(data_dir, table_name), dtype_backend="numpy_nullable"
    ).dropna()
    table = table[np.isfinite(table.v)]
    if tag is not None:
        table = table[table.tag == tag].drop(columns="tag")
    index_cols = list(table.columns[:-1])
    table = table.astype({**dict.fromkeys(index_cols, "int64"), "v": "float64"})
    return table.groupby(index_cols).v.sum()


def to_square_matrix(values: pd.Series, indices: list[int]) -> np.ndarray:
    """Convert sparse cells to a dense square matrix over the given indices."""
    return values.unstack().reindex(index=indices, columns=indices).fillna(0).to_numpy()


def distinct_indices(values: pd.Series) -> list[int]:
    return sorted({index for cell in values.index for index in cell})


def to_cells(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert a dense matrix to ``(i, j, v)`` rows, skipping NaN entries."""
    entries = [
        (i, j, float(v)) for (i, j), v in np.ndenumerate(matrix) if not np.isnan(v)
    ]
    return spark.createDataFrame(to_arrow("tall_cells", entries))


def read_part_files(out_dir: Path) -> list[list[str]]:
    """Read the lines of each part file in an output directory, ordered by file name."""
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(out_dir.glob("part-*"))
    ]


def read_output_lines(out_dir: Path) -> list[str]:
    assert (out_dir / "_SUCCESS").exists()
    return [line for part in read_part_files(out_dir) for line in part]


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)
