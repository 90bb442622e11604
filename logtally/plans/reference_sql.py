"""Building blocks of the DuckDB reference SQL kept beside the jobs.

The jobs' tests run these statements in DuckDB over the same Parquet tables
(registered as views under their table names) and compare results. They
restate each job's meaning independently of Spark: JSON member lookup with
the last repeated member winning, strict time shapes, epoch-aligned windows.
"""

# Lenient decode of the records topic: last repeated member wins, numbers and
# objects as JSON text, invalid or non-object text gives nulls. Event time:
# 1-3 fraction digits, valid calendar time, else null.
DECODED_MESSAGES_CTE = r"""
valid AS (
  SELECT "offset", published_at, CASE WHEN json_valid(value) THEN value END AS jv
  FROM log_messages
),
obj AS (
  SELECT "offset", published_at,
         CASE WHEN json_type(jv) = 'OBJECT' THEN json_keys(jv) END AS k,
         CASE WHEN json_type(jv) = 'OBJECT' THEN json_extract(jv, '$.*') END AS vs
  FROM valid
),
decoded AS (
  SELECT "offset", published_at,
         json_extract_string(vs[len(k) - list_position(list_reverse(k), 'time') + 1], '$') AS "time",
         json_extract_string(vs[len(k) - list_position(list_reverse(k), 'logLevel') + 1], '$') AS "logLevel",
         json_extract_string(vs[len(k) - list_position(list_reverse(k), 'center') + 1], '$') AS center,
         json_extract_string(vs[len(k) - list_position(list_reverse(k), 'content') + 1], '$') AS content
  FROM obj
),
events AS (
  SELECT *,
         CASE WHEN regexp_full_match("time", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}')
              THEN try_strptime(substr("time", 1, 19), '%Y-%m-%d %H:%M:%S')
                   + to_milliseconds(CAST(rpad(substr("time", 21), 3, '0') AS INTEGER))
         END AS entry_time
  FROM decoded
)"""

# Published lines and their whitespace tokens (space, tab, LF, VT, FF, CR).
PUBLISHED_LINES_CTE = r"""
pub AS (
  SELECT * FROM log_files WHERE regexp_full_match(path, 'logs/[^/_.][^/]*')
),
lines AS (
  SELECT l.file_id, l.line_no, l.value,
         regexp_extract_all(l.value, '[^ \t\n\x0B\f\r]+') AS tok
  FROM log_lines l SEMI JOIN pub ON l.file_id = pub.file_id
),
parsed AS (
  SELECT file_id, line_no, tok[1] || ' ' || tok[2] AS "time", tok[3] AS "logLevel",
         tok[4] AS center, tok[5] AS content
  FROM lines WHERE len(tok) >= 5
),
records AS (
  SELECT *,
         CASE WHEN regexp_full_match("time", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}')
              THEN try_strptime(substr("time", 1, 19), '%Y-%m-%d %H:%M:%S')
                   + to_milliseconds(CAST(rpad(substr("time", 21), 3, '0') AS INTEGER))
         END AS entry_time
  FROM parsed
)"""

# Decoded changelog messages.
CHANGELOG_CTE = r"""
log AS (
  SELECT "offset" AS seq, batch_id, value,
         CAST(json_extract_string(value, '$.start') AS TIMESTAMPTZ) AS "start",
         CAST(json_extract_string(value, '$.end') AS TIMESTAMPTZ) AS "end",
         json_extract_string(value, '$.center') AS center,
         CAST(json_extract(value, '$.log_count') AS BIGINT) AS log_count
  FROM total_updates
),
latest AS (
  SELECT "start", "end", center, arg_max(log_count, seq) AS log_count, max(seq) AS seq
  FROM log GROUP BY ALL
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """A statement ``WITH <ctes> <body>``."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body
