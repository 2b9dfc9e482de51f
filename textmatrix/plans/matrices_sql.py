"""DuckDB reference SQL for the exact, non-iterative queries in ``matrices``."""

from textmatrix.plans.inputs_sql import MATRICES_CTES

SPARSE_MATMUL = f"WITH {MATRICES_CTES} SELECT * FROM product"

TERM_PRODUCTS = f"WITH {MATRICES_CTES} SELECT *, av * bv AS term FROM terms"

PRODUCT_TOP_CELLS = f"""WITH {MATRICES_CTES}
SELECT i, (row_number() OVER (PARTITION BY i ORDER BY v DESC, j))::INT AS pos, j, v
FROM product QUALIFY pos <= 5"""

MASKED_MATMUL = f"""WITH {MATRICES_CTES},
square AS (
    SELECT l.i, r.j, count(*) AS n_terms, sum(l.v * r.v) AS total
    FROM a l JOIN a r ON l.j = r.i GROUP BY ALL)
SELECT i, j, coalesce(n_terms, 0) AS n_terms, coalesce(total, 0) AS v
FROM a LEFT JOIN square USING (i, j)"""

MATRIX_VECTOR_PRODUCT = f"""WITH {MATRICES_CTES}
SELECT a.i, coalesce(sum(a.v * vector.v), 0) AS v, count(vector.v) AS n_terms
FROM a LEFT JOIN vector ON a.j = vector.i GROUP BY a.i"""

MATRIX_TRANSPOSE = (
    f"WITH {MATRICES_CTES} SELECT 1 - tag AS tag, j AS i, i AS j, v FROM pair"
)

MATRIX_ELEMENTWISE = f"""WITH {MATRICES_CTES}
SELECT i, j, coalesce(a.v, 0) + coalesce(b.v, 0) AS v_sum,
       coalesce(a.v, 0) - coalesce(b.v, 0) AS v_diff, coalesce(a.v * b.v, 0) AS v_product,
       a.v IS NOT NULL AND b.v IS NOT NULL AS in_both
FROM a FULL JOIN b USING (i, j)"""

MATRIX_NORMS = f"""WITH {MATRICES_CTES}
SELECT tag, axis, idx, count(*) FILTER (v != 0) AS n_nonzero, sum(v) AS total,
       sum(abs(v)) AS l1, sqrt(sum(v * v)) AS l2, max(abs(v)) AS max_abs
FROM (SELECT tag, 'row' AS axis, i AS idx, v FROM pair
      UNION ALL SELECT tag, 'column', j, v FROM pair)
GROUP BY ALL"""

VECTORS_TO_CELLS = """
SELECT * FROM (
    SELECT vec_id AS i, generate_subscripts(embedding, 1) - 1 AS j, unnest(embedding)::DOUBLE AS v
    FROM embeddings)
WHERE isfinite(v)"""

TALL_MATMUL = f"""WITH {MATRICES_CTES},
sums AS (SELECT x.i, w.j, sum(x.v * w.v) AS v FROM x JOIN w ON x.j = w.i GROUP BY ALL)
SELECT i, j, coalesce(v, 0) AS v
FROM (SELECT DISTINCT i, unnest((SELECT list(DISTINCT j) FROM w)) AS j FROM x)
LEFT JOIN sums USING (i, j)"""

MATMUL_CHAIN = f"""WITH {MATRICES_CTES},
ax AS (SELECT a.i, x.j, sum(a.v * x.v) AS v FROM a JOIN x ON a.j = x.i GROUP BY ALL),
sums AS (SELECT ax.i, w.j, sum(ax.v * w.v) AS v FROM ax JOIN w ON ax.j = w.i GROUP BY ALL)
SELECT i, j, coalesce(v, 0) AS v
FROM (SELECT DISTINCT i, unnest((SELECT list(DISTINCT j) FROM w)) AS j FROM a)
LEFT JOIN sums USING (i, j)"""

GRAM_MATRIX = f"""WITH {MATRICES_CTES},
filled AS (
    SELECT i, j, coalesce(v, 0) AS v
    FROM (SELECT DISTINCT i, unnest((SELECT list(DISTINCT j) FROM x)) AS j FROM x)
    LEFT JOIN x USING (i, j))
SELECT l.j AS j_a, r.j AS j_b, sum(l.v * r.v) AS v, covar_samp(l.v, r.v) AS covariance,
       if(min(l.v) = max(l.v) OR min(r.v) = max(r.v), NULL, corr(l.v, r.v)) AS correlation
FROM filled l JOIN filled r ON l.i = r.i AND l.j <= r.j GROUP BY l.j, r.j"""

UPSERT_MATRIX_CELLS = f"WITH {MATRICES_CTES} SELECT * FROM updated"

REFRESH_PRODUCT = f"""WITH {MATRICES_CTES},
refreshed AS (
    SELECT l.i, r.j, sum(l.v * r.v) AS v FROM updated l JOIN updated r ON l.j = r.i
    WHERE l.tag = 0 AND r.tag = 1 GROUP BY ALL)
SELECT i, j, coalesce(product.v, 0) AS old_v, coalesce(refreshed.v, 0) AS new_v
FROM product FULL JOIN refreshed USING (i, j) WHERE abs(new_v - old_v) > 0.000001"""
