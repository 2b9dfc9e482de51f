"""DuckDB reference SQL for the queries in ``stages``."""

from textmatrix.plans.inputs_sql import (
    CORPUS_CTES,
    DOCUMENTS_CTES,
    MATRICES_CTES,
    PAIRS_CTES,
)

INVERTED_COUNTS = f"WITH {CORPUS_CTES} SELECT cnt, word FROM counts"

WORDS_PER_FILE = f"WITH {CORPUS_CTES} SELECT file_id, count(*) AS n_tokens FROM tokens GROUP BY file_id"

OFFSETS_IN_ORDER = f"""WITH {CORPUS_CTES}
SELECT byte_offset, n_tokens, row_number() OVER (ORDER BY byte_offset) AS pos FROM offset_totals"""

DOCUMENT_WORDS_BY_FREQUENCY = f"""WITH {DOCUMENTS_CTES}
SELECT count(*) AS cnt, word, row_number() OVER (ORDER BY count(*) DESC, word) AS pos
FROM document_words GROUP BY word"""

BUCKETED_COUNTS = (
    f"WITH {CORPUS_CTES} SELECT (cnt % 3)::INT AS bucket, cnt, word FROM counts"
)

COUNT_LINES = f"WITH {CORPUS_CTES} SELECT cnt || chr(9) || word AS line FROM counts"

SPLIT_OPERANDS = """
SELECT if(tag = 0, 'a', 'b') AS operand, i, j, v FROM sparse_cells WHERE tag IN (0, 1)"""

JOINED_CELLS = f"WITH {MATRICES_CTES} SELECT * FROM terms"

SUMMED_TERMS = f"WITH {MATRICES_CTES} SELECT * FROM product"

PAIRED_BANDS = f"""WITH {PAIRS_CTES}
SELECT pair_id, band AS tile_row, unnest(range((p - 1) // w + 1)) AS tile_col, tag, local_idx, t, v
FROM bands JOIN grids USING (pair_id) WHERE tag = 0
UNION ALL
SELECT pair_id, unnest(range((m - 1) // h + 1)), band, tag, local_idx, t, v
FROM bands JOIN grids USING (pair_id) WHERE tag = 1"""

CELLS_BY_TILE = f"""WITH {PAIRS_CTES}
SELECT pair_id, i // h AS tile_row, j // w AS tile_col, i % h AS r, j % w AS c, v
FROM dense JOIN grids USING (pair_id)"""

FLATTENED_TILES = (
    f"WITH {PAIRS_CTES} SELECT * FROM dense SEMI JOIN grids USING (pair_id)"
)
