"""DuckDB reference SQL for the queries in ``word_jobs``."""

from textmatrix.plans.inputs_sql import (
    CORPUS_CTES,
    SAVED_COUNTS_CTES,
    WORD_PATTERN,
    visible_files_sql,
)

WORD_COUNT = f"""WITH {CORPUS_CTES}
SELECT word, cnt, row_number() OVER (ORDER BY word) AS pos FROM counts"""

WORD_COUNT_INVERTED = f"""WITH {CORPUS_CTES}
SELECT cnt, word, row_number() OVER (ORDER BY word) AS pos FROM counts"""

WORDS_BY_FREQUENCY = f"""WITH {CORPUS_CTES}
SELECT cnt, word, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM counts"""

WORDS_BY_FREQUENCY_BUCKETED = f"""WITH {CORPUS_CTES}
SELECT (cnt % 3)::INT AS bucket, cnt, word,
       row_number() OVER (PARTITION BY cnt % 3 ORDER BY cnt DESC, word) AS pos
FROM counts"""

TOKENS_PER_OFFSET = f"""WITH {CORPUS_CTES}
SELECT byte_offset, n_tokens, row_number() OVER (ORDER BY byte_offset::VARCHAR) AS pos
FROM offset_totals"""

RANK_SAVED_COUNTS = f"""WITH {SAVED_COUNTS_CTES}
SELECT cnt, word, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM saved"""

MERGE_WORD_COUNTS = f"""WITH {CORPUS_CTES}, {SAVED_COUNTS_CTES}
SELECT word, coalesce(saved.cnt, 0) + coalesce(counts.cnt, 0) AS cnt,
       coalesce(counts.cnt, 0) AS added_cnt
FROM saved FULL JOIN counts USING (word)"""

REFRESH_WORD_COUNTS = f"""WITH {CORPUS_CTES},
latest AS (
    SELECT file_id, file_name, body FROM file_changes
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY changed_at DESC, change_id DESC) = 1),
final_files AS (
    SELECT * FROM latest UNION ALL
    SELECT file_id, file_name, body FROM corpus_files ANTI JOIN latest USING (file_id)),
recount AS (
    SELECT word, count(*) AS cnt
    FROM (SELECT unnest(regexp_extract_all(text, {WORD_PATTERN})) AS word FROM ({visible_files_sql("final_files")}))
    GROUP BY word)
SELECT word, coalesce(counts.cnt, 0) AS old_cnt, coalesce(recount.cnt, 0) AS cnt
FROM counts FULL JOIN recount USING (word)"""
