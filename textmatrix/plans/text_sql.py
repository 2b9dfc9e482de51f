"""DuckDB reference SQL for the queries in ``text``."""

from textmatrix.plans.inputs_sql import CORPUS_CTES, DOCUMENTS_CTES, SAVED_COUNTS_CTES

READ_LINES_WITH_OFFSETS = (
    f"WITH {CORPUS_CTES} SELECT file_id, byte_offset, line FROM lines"
)

TOKENIZE = f"WITH {DOCUMENTS_CTES} SELECT doc_id, pos, word FROM document_words"

LINE_TOKEN_COUNTS = f"""WITH {CORPUS_CTES}
SELECT file_id, byte_offset, count(*) AS n_tokens FROM line_words GROUP BY ALL"""

FILE_STATISTICS = f"""WITH {CORPUS_CTES}
SELECT file_id, coalesce(strlen(body), 0) AS n_bytes,
       (SELECT count(*) FROM lines WHERE file_id = f.file_id) AS n_lines,
       (SELECT count(*) FROM tokens WHERE file_id = f.file_id) AS n_tokens,
       (SELECT count(*) FROM file_counts WHERE file_id = f.file_id) AS n_distinct,
       (SELECT coalesce(max(len(words)), 0) FROM lines WHERE file_id = f.file_id) AS max_line_tokens
FROM files f"""

INVERTED_INDEX = f"""WITH {CORPUS_CTES}
SELECT word, file_id, count(*) AS cnt, list_sort(list(DISTINCT byte_offset)) AS offsets
FROM line_words GROUP BY ALL"""

TOP_WORDS = f"""WITH {CORPUS_CTES}
SELECT scope, folder,
       (row_number() OVER (PARTITION BY scope, folder ORDER BY cnt DESC, word))::INT AS pos,
       word, cnt, cnt / sum(cnt) OVER (PARTITION BY scope, folder) AS share
FROM (SELECT 'folder' AS scope, * FROM folder_counts UNION ALL SELECT 'corpus', '', * FROM counts)
QUALIFY pos <= 100"""

FREQUENCY_HISTOGRAM = f"""WITH {CORPUS_CTES}
SELECT cnt, count(*) AS n_words, (sum(count(*)) OVER (ORDER BY cnt DESC))::BIGINT AS n_at_least
FROM counts GROUP BY cnt"""

VOCABULARY_COVERAGE = f"""WITH {CORPUS_CTES}
SELECT word, cnt, row_number() OVER ranked AS pos, (sum(cnt) OVER ranked)::BIGINT AS running_cnt,
       running_cnt / sum(cnt) OVER () AS coverage
FROM counts WINDOW ranked AS (ORDER BY cnt DESC, word)"""

VOCABULARY_GROWTH = f"""WITH {CORPUS_CTES},
days AS (SELECT timezone('UTC', added_at)::DATE AS added_on, count(*) AS n_files
         FROM files GROUP BY ALL),
dated AS (SELECT word, timezone('UTC', added_at)::DATE AS day FROM tokens),
firsts AS (SELECT min(day) AS day FROM dated GROUP BY word)
SELECT added_on, n_files,
       (SELECT count(*) FROM dated WHERE day = added_on) AS n_tokens,
       (SELECT count(DISTINCT word) FROM dated WHERE day = added_on) AS n_distinct,
       (SELECT count(*) FROM firsts WHERE day = added_on) AS new_words,
       (SELECT count(*) FROM firsts WHERE day <= added_on) AS vocabulary
FROM days"""

ZIPF_FIT = f"""WITH {CORPUS_CTES}
SELECT folder, count(*) AS n_words, -regr_slope(y, x) AS exponent,
       regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
FROM (SELECT folder, ln(cnt) AS y, ln(row_number() OVER (PARTITION BY folder ORDER BY cnt DESC)) x
      FROM folder_counts)
GROUP BY folder HAVING min(y) < max(y)"""

# DuckDB lowercases per character, so apply the Unicode rules for İ and word-final Σ explicitly.
WORD_COUNT_FOLDED = rf"""WITH {CORPUS_CTES},
forms AS (
    SELECT word AS form, cnt, regexp_replace(word, '^\pP+|\pP+$', '', 'g') AS bare,
           lower(regexp_replace(
               replace(bare, 'İ', 'i' || chr(775)), '(\pL)Σ($|\PL)', '\1ς\2', 'g')) AS folded
    FROM counts)
SELECT folded AS word, sum(cnt)::BIGINT AS cnt, count(*) AS n_forms,
       first(form ORDER BY cnt DESC, form) AS top_form
FROM forms WHERE folded != '' GROUP BY folded"""

WORD_COUNT_BY_LANGUAGE = f"""WITH {DOCUMENTS_CTES}
SELECT lang, word, count(*) AS cnt, count(DISTINCT doc_id) AS n_docs,
       count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM document_words GROUP BY lang, word"""

COMPARE_WORD_COUNTS = f"""WITH {CORPUS_CTES}, {SAVED_COUNTS_CTES}
SELECT *, CASE WHEN old_cnt = 0 THEN 'new' WHEN new_cnt = 0 THEN 'gone' ELSE 'both' END AS status,
       ((new_cnt + 1) / (sum(new_cnt) OVER () + count(*) OVER ()))
       / ((old_cnt + 1) / (sum(old_cnt) OVER () + count(*) OVER ())) AS ratio
FROM (SELECT word, coalesce(saved.cnt, 0) AS old_cnt, coalesce(counts.cnt, 0) AS new_cnt
      FROM saved FULL JOIN counts USING (word))"""

WORD_PAIR_COUNTS = f"""WITH {CORPUS_CTES}
SELECT word, next_word, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY word) AS prob
FROM (SELECT word, lead(word) OVER (PARTITION BY file_id, byte_offset ORDER BY k) AS next_word
      FROM line_words)
WHERE next_word IS NOT NULL GROUP BY word, next_word"""

WORD_COOCCURRENCE = f"""WITH {CORPUS_CTES},
meetings AS (
    SELECT least(word, other) AS word_a, greatest(word, other) AS word_b, count(*) AS cnt
    FROM line_words
    JOIN (SELECT file_id, byte_offset, k + unnest([1, 2, 3]) AS k, word AS other FROM line_words)
    USING (file_id, byte_offset, k)
    GROUP BY ALL)
SELECT m.*, m.cnt * (SELECT count(*) FROM tokens) / (a.cnt * b.cnt) AS lift
FROM meetings m JOIN counts a ON a.word = word_a JOIN counts b ON b.word = word_b"""

FILE_KEYWORDS = f"""WITH {CORPUS_CTES},
weighted AS (
    SELECT *, cnt * (1 + ln((1 + (SELECT count(DISTINCT file_id) FROM tokens))
                            / (1 + count(*) OVER (PARTITION BY word)))) AS weight
    FROM file_counts)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY weight DESC, word))::INT AS pos,
       word, cnt, weight
FROM weighted QUALIFY pos <= 5"""

TERM_FILE_MATRIX = f"""WITH {CORPUS_CTES}
SELECT dense_rank() OVER (ORDER BY file_id) - 1 AS i,
       dense_rank() OVER (ORDER BY counts.cnt DESC, word) - 1 AS j,
       file_counts.cnt::DOUBLE AS v, file_id, word
FROM file_counts JOIN counts USING (word)"""

FOLDER_SIMILARITY = f"""WITH {CORPUS_CTES},
lengths AS (SELECT folder, sqrt(sum(cnt * cnt)) AS length FROM folder_counts GROUP BY folder),
dots AS (
    SELECT a.folder AS one, b.folder AS other, count(*) AS shared, sum(a.cnt * b.cnt) AS dot
    FROM folder_counts a JOIN folder_counts b USING (word) GROUP BY ALL)
SELECT a.folder AS folder_a, b.folder AS folder_b, coalesce(shared, 0) AS shared_words,
       coalesce(dot, 0) / (a.length * b.length) AS cosine
FROM lengths a JOIN lengths b ON a.folder < b.folder
LEFT JOIN dots ON one = a.folder AND other = b.folder"""
