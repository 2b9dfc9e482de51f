"""Synthetic edge-case rows for every input table."""

from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from textmatrix.functions.text import BYTE_ORDER_MARK as MARK
from textmatrix.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
LARGEST, SMALLEST = 2**63 - 1, -(2**63)


def at(hours: float, microseconds: int = 0) -> datetime:
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    return start + timedelta(hours=hours, microseconds=microseconds)


FILE_CONTENTS = [
    "e d c b a\ne d c b\ne d c\ne d\ne Z\n",
    ' a\tb\fc\vd e\N{NO-BREAK SPACE}f  A a, "q" back\\slash null',
    "é b\r\n\r\nc\rd e f\n  \ng",
    f"{MARK}a b\r\n{MARK}a\n",
    f"{MARK}{MARK}first\n\r",
    MARK,
    f"{MARK}\n",
    "",
    None,
    " \t\n\n",
    "x\N{LINE SEPARATOR}y x\x85y 😀 \N{FULLWIDTH TILDE} e\N{COMBINING ACUTE ACCENT} \0",
    "«Word» word! WORD ... don't ΟΔΟΣ İz x.\N{LINE SEPARATOR} \N{AEGEAN WORD SEPARATOR LINE}𐐀𐄁",
    "a a a a a",
    "a a a a a",
    "\n".join(f"w{k % 7} w{k % 3}" for k in range(70)),
]


def _make_dense_lines(tag: int, n_rows: int, n_cols: int) -> list[str]:
    return [
        f"{tag},{i},{j},{(3 * i + 5 * j) % 7 - 2}"
        for i in range(n_rows)
        for j in range(n_cols)
    ]


VALID_LINES = [*_make_dense_lines(0, 3, 3), *_make_dense_lines(1, 3, 4)]
PAIRS = {
    0: ((3, 3, 4, 2, 3), VALID_LINES),
    1: (
        (3, 3, 4, 5, 9),
        [*VALID_LINES[1:], VALID_LINES[4], "0,2,2,0.5", None, "", "# note", "00,0,0,5"],
    ),
    2: (
        (3, 300, 4, 1, 1),
        [*VALID_LINES, "0,0,299, +1.5e1 ,extra", "1,299,003,.25,", "0,1,256,7."],
    ),
    3: ((3, 3, 4, 1, 1), [*VALID_LINES, "0,0,0"]),
    4: ((3, 3, 4, 1, 1), [*VALID_LINES, "0,0,3,1", "1,0,99999999999999999999,1"]),
    5: (
        (2, 2, 2, 1, 1),
        ["1", "0,-1,0,1", "0, 1,0,1", "0,0.5,0,1", "0,١,0,1", "0,0,0,1\n"],
    ),
    6: (
        (2, 2, 2, 1, 1),
        ["0,0,0,NaN", "0,0,0,1e999", "0,0,0,1f", "0,0,0,0x1", "0,0,0,\t1"],
    ),
    7: ((2, 2, 3, 2, 2), []),
    8: ((3, 3, 4, 0, 2), VALID_LINES),
    9: ((3, 3, 4, 2, None), _make_dense_lines(0, 3, 3)),
    10: ((3, 0, 4, 1, 1), VALID_LINES),
    11: ((None, 3, -4, 1, 1), ["0,0,0,x"]),
    12: (
        (1, 3, 1, 1, 1),
        ["0,0,0,16777216", "0,0,1,1", "0,0,2,1", *_make_dense_lines(1, 3, 1)],
    ),
    13: (
        (150, 5000, 140, 2, 2),
        ["0,149,4999,0.1", "1,4999,139,0.3", "0,149,0,0", "1,0,2,4"],
    ),
    14: (None, [*VALID_LINES, "tag,row,col,value", "0,x,0,1"]),
}

FEED_ROWS = [
    (1, "north", "a b a", at(0), at(1)),
    (2, "north", "a late", at(0), at(1, microseconds=1)),
    (3, "North", f"{MARK}a a\N{NO-BREAK SPACE}b", at(6, microseconds=-1), at(6)),
    (5, "south", "a b a tie", at(6), at(6)),
    (4, "north", "undated tie", None, at(6)),
    (6, "south", None, at(7), at(7)),
    (7, "south", " \t", at(7), at(7)),
    (8, "south", "early " + " ".join(f"w{k}" for k in range(14)), at(30), at(29)),
]

ROWS = {
    "corpus_files": [
        *[
            (
                k - 2,
                ["x", "X", ""][k % 3],
                f"f{k}",
                body,
                at(9 * k),
                ["p", "q", None][k % 3],
            )
            for k, body in enumerate(FILE_CONTENTS)
        ],
        (50, "x", "_log", "hidden words", at(500), "p"),
        (51, "only hidden", ".swap", "hidden a", at(0), None),
        (52, "apart", "apart", "alone here", at(24, microseconds=-1), "q"),
        (53, "blank", "blank", "\n", at(-500_000), "r"),
    ],
    "file_changes": [
        (1, -2, "f0", "e new", at(400)),
        (1, -2, "f0", "e new", at(400)),
        (2, -2, "f0", "stale", at(399)),
        (4, 0, "f2", None, at(400)),
        (3, 0, "f2", "tied", at(400)),
        (5, 50, "log", f"{MARK}hidden no more", at(400)),
        (6, 52, ".apart", "alone here", at(400)),
        (7, 90, "added", "a added", at(400)),
        (8, 91, "unknown", None, at(400)),
    ],
    "feed_lines": [*FEED_ROWS, *FEED_ROWS[:2], FEED_ROWS[0]],
    "saved_counts": [
        *[(1, 2, "a")] * 2,
        (2, 2**40, "a"),
        (1, 3, "null"),
        (1, 3, "line\nbreak\tand tab"),
        (1, 3, ""),
        (2, 0, "tie"),
        (2, -4, "late"),
        (2, None, "b"),
        (2, 9, None),
    ],
    "documents": [
        (k, body, [None, "", "en", "EN"][k % 4]) for k, body in enumerate(FILE_CONTENTS)
    ],
    "matrix_pairs": [
        (pair_id, *shape) for pair_id, (shape, _) in PAIRS.items() if shape
    ],
    "matrix_lines": [
        (pair_id, line) for pair_id, (_, lines) in PAIRS.items() for line in lines
    ],
    "sparse_cells": [
        *[(tag, 0, k, k - 2.0) for tag in (0, 1) for k in range(9)],
        *[(tag, k, 0, 1.5) for tag in (0, 1) for k in range(1, 9)],
        *[(0, 1, 2, 0.25)] * 2,
        (0, 3, 4, 1.0),
        (0, 3, 4, -1.0),
        (0, 20, 21, 0.0),
        (0, SMALLEST, LARGEST, 2.0),
        (1, LARGEST, SMALLEST, -3.0),
        *[(0, 1, 1, v) for v in (nan, inf, -inf, None)],
        (None, 1, 1, 1.0),
        (2, 1, 1, 1.0),
        (0, None, 1, 1.0),
        (1, 1, None, 1.0),
    ],
    "cell_updates": [
        *[(1, 0, 0, 1, 7.0, at(400))] * 2,
        (2, 0, 5, 0, None, at(402)),
        (3, 1, 0, 3, 1.0, at(400)),
        (4, 1, 1, 30, 0.0, at(400)),
        (5, 0, 40, 41, None, at(400)),
        (6, 0, 0, 2, nan, at(500)),
        (7, 2, 0, 2, 1.0, at(500)),
        (8, None, 0, 2, 1.0, at(500)),
        (9, 0, None, 2, 1.0, at(500)),
        (10, 0, 5, 0, 9.0, at(401)),
        (11, 1, 0, 3, 2.0, at(400)),
        (12, 0, 50, 51, 2.0, at(400)),
        (13, 1, 51, 52, 4.0, at(400)),
        (14, 1, 0, 8, None, at(400)),
    ],
    "tall_cells": [
        *[
            (i, j, (i * j) % 5 + 0.5)
            for i in range(9)
            for j in (-3, 1, 2, 7)
            if (i + j) % 4
        ],
        *[(i, LARGEST, 0.1) for i in (*range(9), LARGEST)],
        (1, 1, 2.0),
        (2, 50, 0.0),
        (30, 1, nan),
        (None, 1, 1.0),
        (1, None, 1.0),
    ],
    "weight_cells": [
        *[
            (i, j, i - 0.5 * k)
            for i in (-3, 1, 2)
            for k, j in enumerate((SMALLEST, 0, 4))
        ],
        (1, 0, 1.0),
        (99, 5, 1.0),
        (1, 6, nan),
        (None, 7, 1.0),
    ],
    "vector_cells": [
        *[(i, i - 2.5) for i in range(7)],
        (1, 1.0),
        (70, -4.0),
        (LARGEST, 1.0),
        (8, inf),
        (None, 1.0),
        (7, None),
    ],
    "embeddings": [
        (0, [0.1, 0.0, None, nan, -inf, 3e38]),
        (3, []),
        (4, None),
        (5, [1e-45]),
    ],
}


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, rows: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet; tables missing from ``rows`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow(name, rows.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)
