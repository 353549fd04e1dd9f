"""DuckDB SQL stating what the batch jobs return, over views named after the
input tables. Tests run both and compare results as multisets.

Tokens in DuckDB: U+0130 is first expanded to i + U+0307 as Spark's full
lower-case mapping does (DuckDB maps it to a plain i), then runs of
[a-z0-9_] are extracted from the lower-cased text.
"""

TOKENS_CTE = """
WITH toks AS (
  SELECT line_id, file_name,
         regexp_extract_all(lower(replace(value, chr(304), 'i' || chr(775))), '[a-z0-9_]+') AS ws
  FROM text_lines
),
tok AS (
  SELECT line_id, file_name, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word
  FROM toks
)
"""

WORD_COUNT_SQL = TOKENS_CTE + "SELECT word, count(*)::BIGINT AS cnt FROM tok GROUP BY word"

WORD_COUNT_BY_FILE_SQL = (
    TOKENS_CTE + "SELECT file_name, word, count(*)::BIGINT AS cnt FROM tok GROUP BY file_name, word"
)

TOKENIZE_SQL = TOKENS_CTE + "SELECT line_id, pos, word FROM tok"

WORD_PAIRS_SQL = TOKENS_CTE + "SELECT line_id, pos, word, 1 AS n FROM tok"

TOKEN_LENGTH_SQL = TOKENS_CTE + "SELECT DISTINCT word, CAST(length(word) AS INTEGER) AS n FROM tok"

LINE_TOKEN_COUNTS_SQL = (
    TOKENS_CTE + "SELECT line_id, CAST(coalesce(len(ws), 0) AS BIGINT) AS n_tokens FROM toks"
)

WORD_COUNT_PER_RECORD_SQL = (
    TOKENS_CTE
    + "SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos)::BIGINT AS cnt FROM tok"
)

WORD_COUNT_RECONCILE_SQL = (
    TOKENS_CTE
    + """, wc AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word)
SELECT (SELECT count(value) FROM text_lines)::BIGINT AS n_lines,
       (SELECT count(*) FROM tok)::BIGINT AS n_tokens,
       (SELECT count(*) FROM wc)::BIGINT AS n_words,
       (SELECT coalesce(sum(cnt), 0) FROM wc)::BIGINT AS sum_cnt,
       (SELECT coalesce(max(cnt), 0) FROM wc)::BIGINT AS max_cnt"""
)

DATA_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(lower(replace(data, chr(304), 'i' || chr(775))), '[a-z0-9_]+')) AS word
      FROM record_feed)
GROUP BY word
"""

# Pieces of a Java-style split on runs of non-word characters: trailing empty
# pieces dropped, an empty string giving one empty piece.
SPLIT_CTE = """
WITH sp AS (
  SELECT line_id, value, string_split_regex(value, '[^A-Za-z0-9_]+') AS p FROM text_lines
),
tr AS (
  SELECT line_id,
         CASE WHEN value = '' THEN p
              WHEN p[len(p)] <> '' THEN p
              WHEN len(p) = 2 AND p[1] = '' THEN []::VARCHAR[]
              ELSE p[1:len(p) - 1] END AS p
  FROM sp
),
pieces AS (
  SELECT line_id, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS piece FROM tr
)
"""

TEXT_SPLIT_SQL = SPLIT_CTE + "SELECT line_id, pos, piece FROM pieces"

FILTER_NON_EMPTY_SQL = SPLIT_CTE + "SELECT line_id, pos, piece FROM pieces WHERE length(piece) > 0"

RECORDS_SQL = "SELECT id, data FROM record_feed"

SOURCE_RECORDS_SQL = "SELECT seq, shard, id, data, sent_at, received_at FROM record_feed"

KEY_BY_SQL = "SELECT id % 10 AS k, count(*)::BIGINT AS cnt FROM record_feed GROUP BY 1"

KEYED_SUM_SQL = "SELECT id, sum(length(data))::BIGINT AS total FROM record_feed GROUP BY id"

RECORDS_PER_ID_SQL = "SELECT id, count(*)::BIGINT AS cnt FROM record_feed GROUP BY id"

RECORDS_PER_DATA_SQL = "SELECT data, count(*)::BIGINT AS cnt FROM record_feed GROUP BY data"

RUNNING_SUM_SQL = """
SELECT seq, id, coalesce(sum(length(data)) OVER (PARTITION BY id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS total
FROM record_feed
"""

STREAM_RUNNING_SUM_SQL = """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq)::BIGINT AS cnt FROM record_feed
"""

SINK_APPEND_TWICE_SQL = "SELECT id, data FROM record_feed UNION ALL SELECT id, data FROM record_feed"

SINK_TEXT_SQL = (
    TOKENS_CTE + "SELECT '(' || word || ',' || count(*) || ')' AS value FROM tok GROUP BY word"
)

WORD_COUNT_PRINT_UPDATES_SQL = (
    TOKENS_CTE
    + "SELECT '(' || word || ',' || row_number() OVER (PARTITION BY word ORDER BY line_id, pos) || ')' AS value FROM tok"
)

CATALOG_OPTIONS_EFFECTIVE_SQL = """
SELECT catalog_name, option_key, arg_max(option_value, set_order) AS option_value
FROM catalog_options GROUP BY catalog_name, option_key
"""

DESCRIBE_TABLE_SQL = """
WITH first AS (SELECT table_ref, min(version) AS version FROM table_decls GROUP BY table_ref)
SELECT DISTINCT d.table_ref, d.col_pos, d.col_name, lower(trim(d.col_type)) AS data_type, d.col_comment AS comment
FROM table_decls d JOIN first f ON d.table_ref = f.table_ref AND d.version = f.version
"""

SCHEMA_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM table_decls),
g AS (
  SELECT table_ref, version, count(*)::INTEGER AS n_cols,
         max(CASE WHEN col_pos = 1 THEN upper(trim(col_type)) END) AS t1,
         max(CASE WHEN col_pos = 2 THEN upper(trim(col_type)) END) AS t2,
         max(CASE WHEN col_pos = 1 THEN lower(col_name) END) AS n1,
         max(CASE WHEN col_pos = 2 THEN lower(col_name) END) AS n2
  FROM d GROUP BY table_ref, version
)
SELECT table_ref, version, n_cols,
       coalesce(n_cols = 2 AND t1 = 'BIGINT' AND t2 = 'STRING', false) AS types_match,
       coalesce(n_cols = 2 AND n1 = 'id' AND n2 = 'data', false) AS names_match
FROM g
"""

# Loading jobs leave the records unchanged, each feed row once.
SINK_CREATE_IF_ABSENT_SQL = RECORDS_SQL
SINK_PATH_WAREHOUSE_SQL = RECORDS_SQL
SINK_NAMED_CATALOG_SQL = RECORDS_SQL
SINK_STREAM_APPEND_SQL = RECORDS_SQL
INGEST_MAPPED_SQL = RECORDS_SQL
INGEST_MAPPED_BATCH_SQL = RECORDS_SQL
INGEST_POSITIONAL_SQL = RECORDS_SQL
REOPEN_WAREHOUSE_TABLE_SQL = RECORDS_SQL
STREAM_RESTART_SAME_CHECKPOINT_SQL = RECORDS_SQL
STREAM_NEW_CHECKPOINT_RELOAD_SQL = SINK_APPEND_TWICE_SQL
SOURCE_RECORDS_STREAM_SQL = SOURCE_RECORDS_SQL
INGEST_FULL_FEED_SQL = SOURCE_RECORDS_SQL

INGEST_LINES_SQL = "SELECT value FROM text_lines"

STREAM_RECORDS_PER_ID_SQL = RECORDS_PER_ID_SQL

STREAM_WORD_COUNT_COMPLETE_SQL = WORD_COUNT_SQL
WORD_COUNT_TABLE_SQL = WORD_COUNT_SQL

UDTF_FLAT_MAP_SQL = TOKENIZE_SQL

# Every catalog of the options table, plus the session's built-in catalog.
LIST_CATALOGS_SQL = "SELECT DISTINCT catalog_name AS catalog FROM catalog_options UNION SELECT 'spark_catalog'"

FEED_LATENESS_BY_SHARD_SQL = """
SELECT shard, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE date_diff('microsecond', sent_at, received_at) > 60000000)::BIGINT AS n_late,
       count(*) FILTER (WHERE date_diff('microsecond', sent_at, received_at) < 0)::BIGINT AS n_ahead,
       max(date_diff('microsecond', sent_at, received_at))::BIGINT AS max_delay_us
FROM record_feed GROUP BY shard
"""

STREAM_RUNNING_TOTAL_SQL = """
SELECT seq, id, coalesce(length(data), 0)::BIGINT AS added,
       sum(coalesce(length(data), 0)) OVER (PARTITION BY id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM record_feed
"""

STREAM_WORD_COUNT_PER_RECORD_SQL = (
    TOKENS_CTE + "SELECT word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos)::BIGINT AS cnt FROM tok"
)

INGEST_EACH_MESSAGE_ONCE_SQL = "SELECT DISTINCT seq, id, data, received_at FROM record_feed"

UPSERT_LATEST_RECORD_SQL = """
SELECT id, seq, data FROM record_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1
"""

ERASE_RECORDS_SQL = "SELECT id, data FROM record_feed WHERE id IS NULL OR id NOT BETWEEN 1 AND 9"

PUBLISH_CHECKED_LOADS_SQL = """
SELECT date_trunc('hour', received_at)::TIMESTAMP AS load_hour, id, data FROM record_feed
WINDOW h AS (PARTITION BY date_trunc('hour', received_at))
QUALIFY 100 * (count(*) OVER h - count(data) OVER h) <= count(*) OVER h
"""

# The newest record at the end of each day on which an id occurs, compared with the day before.
TABLE_CHANGES_BY_LOAD_SQL = """
WITH days AS (
  SELECT received_at::DATE AS load_day, id, max(seq) AS seq FROM record_feed GROUP BY ALL
),
held AS (
  SELECT load_day, id, max(seq) OVER (PARTITION BY id ORDER BY load_day) AS seq FROM days
),
texts AS (
  SELECT load_day, id, data, row_number() OVER d AS nth, lag(data) OVER d AS old_data
  FROM held JOIN (SELECT DISTINCT seq, data FROM record_feed) USING (seq)
  WINDOW d AS (PARTITION BY id ORDER BY load_day)
)
SELECT load_day, id, CASE WHEN nth = 1 THEN 'insert' ELSE 'update' END AS change, old_data, data AS new_data
FROM texts WHERE nth = 1 OR data IS DISTINCT FROM old_data
"""

STREAM_WORD_COUNT_NEWEST_SQL = f"""
WITH newest AS ({UPSERT_LATEST_RECORD_SQL}),
tok AS (
  SELECT unnest(regexp_extract_all(lower(replace(data, chr(304), 'i' || chr(775))), '[a-z0-9_]+')) AS word FROM newest
)
SELECT word, count(*)::BIGINT AS cnt FROM tok GROUP BY word
"""
