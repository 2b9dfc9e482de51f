"""DuckDB reference SQL for the exact queries in ``pairs``."""

from textmatrix.plans.inputs_sql import PAIRS_CTES

MATMUL = f"WITH {PAIRS_CTES} SELECT * FROM products ANTI JOIN spoilt USING (pair_id)"

MATMUL_TILED = f"""WITH {PAIRS_CTES}
SELECT * FROM dense SEMI JOIN grids USING (pair_id) ANTI JOIN spoilt USING (pair_id)"""

MATMUL_MISSING_AS_ONE = f"""WITH {PAIRS_CTES},
factors AS (
    SELECT pair_id, n, i, unnest(range(p)) AS j, j AS t, v
    FROM accepted JOIN shapes USING (pair_id) WHERE tag = 0
    UNION ALL
    SELECT pair_id, n, unnest(range(m)), j, i, v
    FROM accepted JOIN shapes USING (pair_id) WHERE tag = 1)
SELECT pair_id, i, j, sum(term) + (n - count(*)) AS v
FROM (SELECT pair_id, n, i, j, t, product(v) AS term FROM factors GROUP BY ALL)
ANTI JOIN spoilt USING (pair_id)
GROUP BY pair_id, n, i, j"""

MATMUL_FLOAT32 = f"""WITH {PAIRS_CTES}
SELECT pair_id, i, j,
       list_reduce(list(av::FLOAT * bv::FLOAT ORDER BY t), lambda total, term: total + term) AS v
FROM terms ANTI JOIN spoilt USING (pair_id) GROUP BY pair_id, i, j"""

MATMUL_MISSING_AS_ONE_FLOAT32 = f"""WITH {PAIRS_CTES},
factors AS (
    SELECT pair_id, tag, if(tag = 0, i, j) AS idx, if(tag = 0, j, i) AS t, product(v)::FLOAT AS v
    FROM accepted GROUP BY ALL),
slots AS (
    SELECT pair_id, i, j, unnest(range(n)) AS t
    FROM positions JOIN shapes USING (pair_id) ANTI JOIN spoilt USING (pair_id)
    WHERE (pair_id, i) IN (SELECT (pair_id, idx) FROM factors WHERE tag = 0)
       OR (pair_id, j) IN (SELECT (pair_id, idx) FROM factors WHERE tag = 1))
SELECT s.pair_id, i, j,
       list_reduce(list(coalesce(a.v, 1) * coalesce(b.v, 1) ORDER BY s.t),
                   lambda total, term: total + term) AS v
FROM slots s
LEFT JOIN factors a ON a.tag = 0 AND a.pair_id = s.pair_id AND a.idx = i AND a.t = s.t
LEFT JOIN factors b ON b.tag = 1 AND b.pair_id = s.pair_id AND b.idx = j AND b.t = s.t
GROUP BY s.pair_id, i, j"""

MATMUL_FAILURES = f"""WITH {PAIRS_CTES}
SELECT pair_id,
       CASE WHEN pair_id NOT IN (SELECT pair_id FROM shapes) THEN 'bad_shape'
            WHEN pair_id NOT IN (SELECT pair_id FROM grids) THEN 'bad_grid'
            ELSE arg_min(if(sound, 'outside', 'malformed'), line) END AS reason,
       count(line) AS n_bad_lines, min(line) AS example
FROM matrix_pairs
LEFT JOIN (
    SELECT * FROM parsed
    WHERE tagged AND (NOT sound OR NOT inside AND pair_id IN (SELECT pair_id FROM shapes)))
USING (pair_id)
GROUP BY pair_id HAVING reason IS NOT NULL"""

READ_MATRIX_CELLS = f"WITH {PAIRS_CTES} SELECT * FROM accepted"

AUDIT_MATRIX_INPUT = f"""WITH {PAIRS_CTES},
tallies AS (
    SELECT pair_id, count(tagged) AS n_lines,
           count(*) FILTER (NOT tagged) AS n_dropped,
           count(*) FILTER (tagged AND NOT sound) AS n_malformed,
           count(*) FILTER (sound AND NOT inside) AS outside,
           count(*) FILTER (sound AND inside) AS placed,
           count(DISTINCT (tag, i, j)) FILTER (sound AND inside) AS distinct_cells
    FROM parsed FULL JOIN matrix_pairs USING (pair_id) GROUP BY pair_id)
SELECT pair_id, n_lines, n_dropped, n_malformed,
       if(m IS NULL, NULL, outside) AS n_outside,
       if(m IS NULL, NULL, placed - distinct_cells) AS n_repeated,
       m * n + n * p - distinct_cells AS n_missing,
       CASE WHEN pair_id NOT IN (SELECT pair_id FROM matrix_pairs) THEN 'unlisted'
            WHEN m IS NULL THEN 'bad_shape'
            WHEN n_malformed + n_outside > 0 THEN 'bad_lines'
            WHEN n_repeated + n_missing > 0 THEN 'irregular'
            ELSE 'dense' END AS status
FROM tallies LEFT JOIN shapes USING (pair_id)"""

ASSIGN_BANDS = f"WITH {PAIRS_CTES} SELECT * FROM bands"

TILE_LOADS = f"""WITH {PAIRS_CTES},
all_tiles AS (
    SELECT pair_id, tile_row, unnest(range(grid_l)) AS tile_col
    FROM (SELECT *, unnest(range(grid_k)) AS tile_row FROM grids)),
of_a AS (SELECT pair_id, band AS tile_row, count(*) AS cnt FROM bands WHERE tag = 0 GROUP BY ALL),
of_b AS (SELECT pair_id, band AS tile_col, count(*) AS cnt FROM bands WHERE tag = 1 GROUP BY ALL),
of_both AS (
    SELECT pair_id, i // h AS tile_row, j // w AS tile_col, count(*) AS cnt
    FROM terms JOIN grids USING (pair_id) GROUP BY ALL)
SELECT pair_id, tile_row, tile_col, coalesce(of_a.cnt, 0) AS a_cells,
       coalesce(of_b.cnt, 0) AS b_cells, coalesce(of_both.cnt, 0) AS n_terms
FROM all_tiles LEFT JOIN of_a USING (pair_id, tile_row) LEFT JOIN of_b USING (pair_id, tile_col)
LEFT JOIN of_both USING (pair_id, tile_row, tile_col)"""

PRODUCT_TILES = f"""WITH {PAIRS_CTES}
SELECT pair_id, i // h AS tile_row, j // w AS tile_col, count(DISTINCT i) AS height,
       count(DISTINCT j) AS width, list(v ORDER BY i, j) AS cells
FROM dense JOIN grids USING (pair_id) GROUP BY ALL"""

PRODUCT_CHECKSUMS = f"""WITH {PAIRS_CTES}
SELECT pair_id, 'row' AS axis, i AS idx, sum(v) AS total FROM dense GROUP BY ALL
UNION ALL SELECT pair_id, 'column', j, sum(v) FROM dense GROUP BY ALL"""


def _matrix_square_sql(matrix: str) -> str:
    return f"""
    SELECT a.pair_id, a.i, b.j, sum(a.v * b.v) AS v
    FROM {matrix} a JOIN {matrix} b ON a.pair_id = b.pair_id AND a.j = b.i GROUP BY ALL"""


MATRIX_POWER = f"""WITH {PAIRS_CTES},
squares AS (SELECT pair_id, m FROM shapes WHERE m = n),
power1 AS (SELECT * FROM cells SEMI JOIN squares USING (pair_id) WHERE tag = 0),
power2 AS ({_matrix_square_sql("power1")}),
power4 AS ({_matrix_square_sql("power2")}),
power8 AS ({_matrix_square_sql("power4")})
SELECT pair_id, i, j, coalesce(v, 0) AS v
FROM (SELECT pair_id, i, unnest(range(m)) AS j FROM (SELECT *, unnest(range(m)) AS i FROM squares))
LEFT JOIN power8 USING (pair_id, i, j)"""
