"""DuckDB common table expressions for reading the input tables.

The ``*_sql`` modules define reference SQL for each exact query, written for clarity rather than
scale. The tests compare the Spark results against them.
"""

WORD_PATTERN = r"'[^ \t\n\r\f]+'"


def visible_files_sql(relation: str) -> str:
    """Build SQL that selects the non-hidden files in ``relation``, with BOM-stripped ``text``."""
    return rf"""
    SELECT *, regexp_replace(coalesce(body, ''), '^\x{{FEFF}}', '') AS text
    FROM {relation} WHERE left(file_name, 1) NOT IN ('_', '.')"""


CORPUS_CTES = rf"""
files AS ({visible_files_sql("corpus_files")}),
tokens AS (
    SELECT file_id, folder, added_at, unnest(regexp_extract_all(text, {WORD_PATTERN})) AS word FROM files),
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
file_counts AS (SELECT file_id, word, count(*) AS cnt FROM tokens GROUP BY ALL),
folder_counts AS (SELECT folder, word, count(*) AS cnt FROM tokens GROUP BY ALL),
raw_lines AS (
    SELECT file_id, strlen(body) - strlen(text) AS mark,
           unnest(raws) AS raw, generate_subscripts(raws, 1) AS k
    FROM (SELECT *, regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS raws
          FROM files)),
lines AS (
    SELECT file_id,
           coalesce(mark + sum(strlen(raw)) OVER earlier, 0)::BIGINT AS byte_offset,
           rtrim(raw, chr(13) || chr(10)) AS line,
           regexp_extract_all(raw, {WORD_PATTERN}) AS words
    FROM raw_lines
    WINDOW earlier AS (
        PARTITION BY file_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
line_words AS (
    SELECT file_id, byte_offset, unnest(words) AS word, generate_subscripts(words, 1) AS k
    FROM lines),
offset_totals AS (
    SELECT byte_offset, count(DISTINCT file_id) AS n_files, count(*) AS n_tokens
    FROM line_words GROUP BY ALL)"""

DOCUMENTS_CTES = f"""
document_words AS (
    SELECT doc_id, coalesce(lang, '') AS lang,
           generate_subscripts(words, 1) AS pos, unnest(words) AS word
    FROM (SELECT *, regexp_extract_all(text, {WORD_PATTERN}) AS words FROM documents))"""

SAVED_COUNTS_CTES = """
saved AS (
    SELECT word, sum(cnt)::BIGINT AS cnt FROM saved_counts
    WHERE word IS NOT NULL AND cnt > 0 GROUP BY word)"""

FEED_CTES = f"""
feed_words AS (
    SELECT * EXCLUDE (line), unnest(regexp_extract_all(line, {WORD_PATTERN})) AS word
    FROM (SELECT DISTINCT * FROM feed_lines))"""

PAIRS_CTES = r"""
shapes AS (SELECT * FROM matrix_pairs WHERE m > 0 AND n > 0 AND p > 0),
grids AS (
    SELECT *, (m - 1) // grid_k + 1 AS h, (p - 1) // grid_l + 1 AS w
    FROM shapes WHERE grid_k > 0 AND grid_l > 0),
parsed AS (
    SELECT pair_id, line,
           coalesce(f[1] IN ('0', '1'), false) AS tagged,
           try_cast(f[1] AS INT) AS tag,
           try_cast(f[2] AS BIGINT) AS i,
           try_cast(f[3] AS BIGINT) AS j,
           try_cast(f[4] AS DOUBLE) AS v,
           tagged AND coalesce(
               regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
               AND regexp_full_match(f[4], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(v), false) AS sound,
           coalesce(i < if(tag = 0, m, n) AND j < if(tag = 0, n, p), false) AS inside
    FROM (SELECT *, string_split(line, ',') AS f FROM matrix_lines)
    LEFT JOIN shapes USING (pair_id)),
accepted AS (SELECT pair_id, tag, i, j, v FROM parsed WHERE sound AND inside),
spoilt AS (SELECT DISTINCT pair_id FROM parsed WHERE tagged AND NOT (sound AND inside)),
cells AS (SELECT pair_id, tag, i, j, sum(v) AS v FROM accepted GROUP BY ALL),
terms AS (
    SELECT a.pair_id, a.i, b.j, a.j AS t, a.v AS av, b.v AS bv
    FROM cells a JOIN cells b ON a.pair_id = b.pair_id AND a.j = b.i
    WHERE a.tag = 0 AND b.tag = 1),
products AS (SELECT pair_id, i, j, sum(av * bv) AS v FROM terms GROUP BY ALL),
positions AS (
    SELECT pair_id, i, unnest(range(p)) AS j FROM (SELECT *, unnest(range(m)) AS i FROM shapes)),
dense AS (
    SELECT pair_id, i, j, coalesce(v, 0) AS v
    FROM positions LEFT JOIN products USING (pair_id, i, j)),
bands AS (
    SELECT pair_id, tag, if(tag = 0, i // h, j // w) AS band,
           if(tag = 0, i % h, j % w) AS local_idx, if(tag = 0, j, i) AS t, v
    FROM cells JOIN grids USING (pair_id))"""

MATRICES_CTES = """
pair AS (
    SELECT tag, i, j, sum(v) AS v FROM sparse_cells
    WHERE tag IN (0, 1) AND i IS NOT NULL AND j IS NOT NULL AND isfinite(v) GROUP BY ALL),
a AS (SELECT i, j, v FROM pair WHERE tag = 0),
b AS (SELECT i, j, v FROM pair WHERE tag = 1),
terms AS (SELECT a.i, b.j, a.j AS t, a.v AS av, b.v AS bv FROM a JOIN b ON a.j = b.i),
product AS (SELECT i, j, sum(av * bv) AS v FROM terms GROUP BY ALL),
x AS (
    SELECT i, j, sum(v) AS v FROM tall_cells
    WHERE i IS NOT NULL AND j IS NOT NULL AND isfinite(v) GROUP BY ALL),
w AS (
    SELECT i, j, sum(v) AS v FROM weight_cells
    WHERE i IS NOT NULL AND j IS NOT NULL AND isfinite(v) GROUP BY ALL),
vector AS (SELECT i, sum(v) AS v FROM vector_cells WHERE i IS NOT NULL AND isfinite(v) GROUP BY i),
winners AS (
    SELECT tag, i, j, v, update_id FROM cell_updates
    WHERE tag IN (0, 1) AND i IS NOT NULL AND j IS NOT NULL AND (v IS NULL OR isfinite(v))
    QUALIFY row_number() OVER (
        PARTITION BY tag, i, j ORDER BY changed_at DESC, update_id DESC) = 1),
updated AS (
    SELECT * FROM winners WHERE v IS NOT NULL
    UNION ALL SELECT *, NULL FROM pair ANTI JOIN winners USING (tag, i, j))"""
