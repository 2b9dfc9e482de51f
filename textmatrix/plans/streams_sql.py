"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from textmatrix.plans.inputs_sql import (
    CORPUS_CTES,
    FEED_CTES,
    MATRICES_CTES,
    PAIRS_CTES,
    SAVED_COUNTS_CTES,
)

STREAM_WORD_COUNT = f"""WITH {FEED_CTES}
SELECT word, count(*) AS cnt, count(DISTINCT line_id) AS n_lines FROM feed_words GROUP BY word"""

STREAM_HOURLY_WORD_COUNTS = f"""WITH {FEED_CTES}
SELECT date_trunc('hour', timezone('UTC', written_at)) AS hour_start, word, count(*) AS cnt
FROM feed_words WHERE received_at <= written_at + INTERVAL 1 HOUR GROUP BY ALL"""

STREAM_TOP_WORDS = f"""WITH {FEED_CTES},
windowed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, timezone('UTC', written_at))
           - to_hours(unnest([0, 6, 12, 18])) AS window_start, channel, word
    FROM feed_words WHERE written_at IS NOT NULL)
SELECT window_start, channel,
       (row_number() OVER (PARTITION BY window_start, channel ORDER BY cnt DESC, word))::INT AS pos,
       word, cnt
FROM (SELECT window_start, channel, word, count(*) AS cnt FROM windowed GROUP BY ALL)
QUALIFY pos <= 10"""

STREAM_NEW_WORDS = f"""WITH {FEED_CTES}, {SAVED_COUNTS_CTES}
SELECT word, line_id, channel, timezone('UTC', received_at) AS received_at
FROM feed_words ANTI JOIN saved USING (word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY received_at, line_id) = 1"""

STREAM_TOKENS_PER_OFFSET = f"WITH {CORPUS_CTES} SELECT * FROM offset_totals"

STREAM_MATMUL = f"WITH {PAIRS_CTES} SELECT * FROM products"

STREAM_PAIR_READINESS = f"""WITH {PAIRS_CTES}
SELECT pair_id, count(*) FILTER (tag = 0) AS a_cells, count(*) FILTER (tag = 1) AS b_cells,
       a_cells = m * n AND b_cells = n * p AS ready
FROM cells JOIN shapes USING (pair_id) GROUP BY pair_id, m, n, p"""

STREAM_MATRIX_VECTOR = f"""WITH {MATRICES_CTES}
SELECT updated.i, count(*) AS n_cells, coalesce(sum(updated.v * vector.v), 0) AS v
FROM updated LEFT JOIN vector ON updated.j = vector.i WHERE tag = 0 GROUP BY updated.i"""
