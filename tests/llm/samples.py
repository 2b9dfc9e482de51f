"""Synthetic words, texts and DataFrames for tests."""

import random
import string

from textmatrix.cluster.scratch import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "part node bits component key content host shard line spans found kept ids turn".split()


def words(n: int, seed: int, alphabet: str = string.ascii_lowercase) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n)]


def make_text(n: int, seed: int, alphabet: str = string.ascii_lowercase) -> str:
    return " ".join(words(n, seed, alphabet))


def table(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame of at most three partitions, with extra columns to test name collisions."""
    names = [field.split()[0] for field in schema.split(",")]
    columns = {name: [row[k] for row in rows] for k, name in enumerate(names)}
    extra_cols = (
        f"'clash' AS {name}" for name in CONFLICTING_COLUMNS if name not in names
    )
    return (
        create_local_df(spark, schema, columns).selectExpr("*", *extra_cols).coalesce(3)
    )


def collect_sorted(df) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


# Covers null and duplicate ids; null, empty and blank text; mixed scripts; and very long text.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a text that has no id at all"),
    (9004, "the same row twice over"),
    (9004, "the same row twice over"),
    (-9005, "Ünï çode İ 漢字 🙂\x00 ONE two"),
    (9006, "word"),
    (9007, make_text(40_000, seed=9007)),
]
