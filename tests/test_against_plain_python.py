"""Compare query results on the edge-case tables with plain Python reference implementations."""

import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.awkward_tables import ROWS
from tests.brute_force import split_words
from textmatrix.plans.catalog import discover_queries


def total(counters) -> Counter:
    return sum(counters, Counter())


def rank_top_k(scores: dict, k: int | None = None):
    return enumerate(
        sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k], 1
    )


def lines_of(text: str) -> list[list[str]]:
    return [split_words(line.decode()) for line in text.encode().splitlines()]


def count_words_by_folder(data_dir) -> dict[str, Counter]:
    by_folder = brute_force.corpus(data_dir).groupby("folder")
    return {folder: total(files.words) for folder, files in by_folder}


def load_matrix_cells(data_dir, table_name="sparse_cells", tag=None) -> dict:
    return brute_force.cells(data_dir, table_name, tag).to_dict()


def product_terms(a: dict, b: dict) -> dict:
    terms_by_cell = defaultdict(list)
    for ((i, s), x), ((t, j), y) in itertools.product(a.items(), b.items()):
        if s == t:
            terms_by_cell[i, j].append(x * y)
    return terms_by_cell


def validate_pair_lines(pair_id, m, n, p):
    """Yield (tag, i, j) for each line of a matrix pair, or the rejection reason if it is invalid."""
    for line in (
        line for line_pair_id, line in ROWS["matrix_lines"] if line_pair_id == pair_id
    ):
        tag, i, j, v = [*(line or "").split(","), "", "", ""][:4]
        is_number = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", v
        )
        if tag not in ("0", "1"):
            yield "dropped"
        elif not (
            re.fullmatch("[0-9]+,[0-9]+", f"{i},{j}") and is_number
        ) or math.isinf(float(v)):
            yield "malformed"
        else:
            height, width = (m, n) if tag == "0" else (n, p)
            yield (
                (tag, int(i), int(j))
                if int(i) < height and int(j) < width
                else "outside"
            )


def file_statistics(data_dir):
    for file in brute_force.corpus(data_dir).itertuples():
        lines = lines_of(file.text)
        n_bytes = len((file.body or "").encode())
        max_line_words = max(map(len, lines), default=0)
        yield file.Index, n_bytes, len(lines), file.words.total(), len(
            file.words
        ), max_line_words


def top_words(data_dir):
    groups = {
        ("folder", folder): counts
        for folder, counts in count_words_by_folder(data_dir).items()
    }
    for group, counts in {**groups, ("corpus", ""): total(groups.values())}.items():
        yield from (
            (*group, rank, w, n, n / counts.total())
            for rank, (w, n) in rank_top_k(counts, 100)
        )


def vocabulary_coverage(data_dir):
    counts = total(count_words_by_folder(data_dir).values())
    running_total = 0
    for rank, (word, n) in rank_top_k(counts):
        running_total += n
        yield word, n, rank, running_total, running_total / counts.total()


def vocabulary_growth(data_dir):
    files, seen = brute_force.corpus(data_dir), set()
    for day, added_files in files.groupby(files.added_at.dt.date):
        counts = total(added_files.words)
        new_words = counts.keys() - seen
        seen = seen | counts.keys()
        yield day, len(added_files), counts.total(), len(counts), len(new_words), len(
            seen
        )


def zipf_fit(data_dir):
    for folder, counts in count_words_by_folder(data_dir).items():
        if len(set(counts.values())) > 1:
            x, y = np.log([(rank, n) for rank, (_, n) in rank_top_k(counts)]).T
            slope, intercept = np.polyfit(x, y, 1)
            yield folder, len(counts), -slope, intercept, np.corrcoef(x, y)[0, 1] ** 2


def word_count_folded(data_dir):
    variants = defaultdict(Counter)
    for token, n in total(count_words_by_folder(data_dir).values()).items():
        punctuation = "".join(
            c for c in token if unicodedata.category(c).startswith("P")
        )
        variants[token.strip(punctuation).lower()][token] = n
    for word, counts in variants.items():
        yield from (
            (word, counts.total(), len(counts), top)
            for _, (top, _) in rank_top_k(counts, 1)
            if word
        )


def word_count_by_language(data_dir):
    docs_by_lang = defaultdict(list)
    for _, text, lang in ROWS["documents"]:
        docs_by_lang[lang or ""].append(Counter(split_words(text or "")))
    for lang, docs in docs_by_lang.items():
        for word, n in (counts := total(docs)).items():
            yield lang, word, n, sum(word in doc for doc in docs), n / counts.total()


def compare_word_counts(data_dir):
    saved = (
        (word, n)
        for _, n, word in ROWS["saved_counts"]
        if word is not None and (n or 0) > 0
    )
    old = total(Counter({word: n}) for word, n in saved)
    new = total(count_words_by_folder(data_dir).values())
    for word in (vocab := old.keys() | new.keys()):
        old_freq, new_freq = (
            (counts[word] + 1) / (counts.total() + len(vocab)) for counts in (old, new)
        )
        status = "new" if word not in old else "both" if word in new else "gone"
        yield word, old[word], new[word], status, new_freq / old_freq


def word_pair_counts(data_dir):
    lines = itertools.chain(*map(lines_of, brute_force.corpus(data_dir).text))
    bigram_counts = Counter(pair for line in lines for pair in itertools.pairwise(line))
    first_word_counts = Counter(first for first, _ in bigram_counts.elements())
    return [(a, b, n, n / first_word_counts[a]) for (a, b), n in bigram_counts.items()]


def word_cooccurrence(data_dir):
    files = brute_force.corpus(data_dir)
    pair_counts = Counter()
    for line, offset in itertools.product(
        itertools.chain(*map(lines_of, files.text)), (1, 2, 3)
    ):
        pair_counts.update(tuple(sorted(pair)) for pair in zip(line, line[offset:]))
    counts = total(files.words)
    return [
        (a, b, n, n * counts.total() / counts[a] / counts[b])
        for (a, b), n in pair_counts.items()
    ]


def file_keywords(data_dir):
    files = {
        file_id: counts
        for file_id, counts in brute_force.corpus(data_dir).words.items()
        if counts
    }
    doc_freq = Counter(itertools.chain(*files.values()))
    idf = {
        word: 1 + math.log((1 + len(files)) / (1 + n)) for word, n in doc_freq.items()
    }
    for file_id, counts in files.items():
        tf_idf = {word: n * idf[word] for word, n in counts.items()}
        yield from (
            (file_id, rank, w, counts[w], weight)
            for rank, (w, weight) in rank_top_k(tf_idf, 5)
        )


def folder_similarity(data_dir):
    for (a, x), (b, y) in itertools.combinations(
        sorted(count_words_by_folder(data_dir).items()), 2
    ):
        if norm_product := math.hypot(*x.values()) * math.hypot(*y.values()):
            yield a, b, len(x & y), sum(x[word] * y[word] for word in x) / norm_product


def audit_matrix_input(data_dir):
    shapes = {pair_id: shape[:3] for pair_id, *shape in ROWS["matrix_pairs"]}
    for pair_id in shapes.keys() | dict(ROWS["matrix_lines"]).keys():
        has_valid_shape = pair_id in shapes and all(
            (dim or 0) > 0 for dim in shapes[pair_id]
        )
        m, n, p = shapes[pair_id] if has_valid_shape else (0, 0, 0)
        counts = Counter(validate_pair_lines(pair_id, m, n, p))
        line_stats = (
            pair_id,
            counts.total(),
            counts.pop("dropped", 0),
            counts.pop("malformed", 0),
        )
        if not has_valid_shape:
            yield *line_stats, None, None, None, (
                "bad_shape" if pair_id in shapes else "unlisted"
            )
            continue
        n_out_of_bounds = counts.pop("outside", 0)
        n_duplicates = counts.total() - len(counts)
        n_missing = m * n + n * p - len(counts)
        status = "irregular" if n_duplicates or n_missing else "dense"
        yield *line_stats, n_out_of_bounds, n_duplicates, n_missing, (
            "bad_lines" if line_stats[-1] or n_out_of_bounds else status
        )


def tile_loads(data_dir):
    for pair_id, *dims in ROWS["matrix_pairs"]:
        if all((dim or 0) > 0 for dim in dims):
            m, n, p, grid_rows, grid_cols = dims
            cells = {
                cell
                for cell in validate_pair_lines(pair_id, m, n, p)
                if isinstance(cell, tuple)
            }
            tile_height, tile_width = math.ceil(m / grid_rows), math.ceil(p / grid_cols)
            for row, column in np.ndindex(grid_rows, grid_cols):
                a = [j for tag, i, j in cells if tag == "0" and i // tile_height == row]
                b = [
                    i for tag, i, j in cells if tag == "1" and j // tile_width == column
                ]
                yield pair_id, row, column, len(a), len(b), sum(map(b.count, a))


def product_top_cells(data_dir):
    rows = defaultdict(dict)
    for (i, j), terms in product_terms(
        load_matrix_cells(data_dir, tag=0), load_matrix_cells(data_dir, tag=1)
    ).items():
        rows[i][j] = sum(terms)
    return [
        (i, rank, j, v)
        for i, row in rows.items()
        for rank, (j, v) in rank_top_k(row, 5)
    ]


def masked_matmul(data_dir):
    terms_by_cell = product_terms(a := load_matrix_cells(data_dir, tag=0), a)
    return [(*cell, len(terms_by_cell[cell]), sum(terms_by_cell[cell])) for cell in a]


def matrix_norms(data_dir):
    for tag, (axis, index_col) in itertools.product(
        (0, 1), [("row", "i"), ("column", "j")]
    ):
        for idx, v in brute_force.cells(data_dir, "sparse_cells", tag).groupby(
            index_col
        ):
            norms = (np.linalg.norm(v, order) for order in (1, 2, np.inf))
            yield tag, axis, idx, np.count_nonzero(v), v.sum(), *norms


def matrix_transpose(data_dir):
    return [
        (1 - t, j, i, v)
        for t in (0, 1)
        for (i, j), v in load_matrix_cells(data_dir, tag=t).items()
    ]


def matrix_elementwise(data_dir):
    a = load_matrix_cells(data_dir, tag=0)
    b = load_matrix_cells(data_dir, tag=1)
    for cell in a.keys() | b.keys():
        x, y = a.get(cell, 0), b.get(cell, 0)
        yield *cell, x + y, x - y, x * y, cell in a and cell in b


def matmul_chain(data_dir):
    a = product = load_matrix_cells(data_dir, tag=0)
    for factor in (
        load_matrix_cells(data_dir, "tall_cells"),
        w := load_matrix_cells(data_dir, "weight_cells"),
    ):
        product = {
            cell: sum(terms) for cell, terms in product_terms(product, factor).items()
        }
    return [
        (*cell, product.get(cell, 0)) for cell in {(i, j) for i, _ in a for _, j in w}
    ]


def gram_matrix(data_dir):
    x = brute_force.cells(data_dir, "tall_cells").unstack().fillna(0)
    for a, b in itertools.combinations_with_replacement(x.columns, 2):
        has_variance = x[a].nunique() > 1 and x[b].nunique() > 1
        yield a, b, x[a] @ x[b], x[a].cov(x[b]), (
            x[a].corr(x[b]) if has_variance else None
        )


@pytest.mark.parametrize(
    "definition",
    [
        *(file_statistics, top_words, vocabulary_coverage, vocabulary_growth, zipf_fit),
        *(
            word_count_folded,
            word_count_by_language,
            compare_word_counts,
            word_pair_counts,
        ),
        *(
            word_cooccurrence,
            file_keywords,
            folder_similarity,
            audit_matrix_input,
            tile_loads,
        ),
        *(
            product_top_cells,
            masked_matmul,
            matrix_norms,
            matrix_transpose,
            matrix_elementwise,
        ),
        *(matmul_chain, gram_matrix),
    ],
)
def test_query_matches_reference_implementation(spark, awkward_dir, definition):
    actual = sorted(
        map(
            tuple, discover_queries()[definition.__name__](spark, awkward_dir).collect()
        )
    )
    expected = [
        tuple(
            pytest.approx(x, rel=1e-9, abs=1e-9) if isinstance(x, float) else x
            for x in row
        )
        for row in sorted(definition(awkward_dir))
    ]
    assert expected and actual == expected
