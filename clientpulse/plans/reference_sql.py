"""Shared pieces of the DuckDB reference SQL that tests run beside the Spark plans.

Each fragment is a common table expression over the stored tables, registered under
their own names. The full statements live next to the plans they check.
"""

# device_counts parsed: count text to BIGINT (null when unreadable), stamp text to TIMESTAMP.
TYPED_DEVICE_COUNTS_CTE = r"""typed_dc AS (
  SELECT key AS device,
         TRY_CAST(NULLIF(regexp_extract(value, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS n,
         try_strptime(calculate_time, '%Y/%m/%d %H:%M:%S') AS calc_time,
         day, hour
  FROM device_counts)"""

# device_lang_counts parsed, the key split at its last ' | ', the text 'null' read as null.
TYPED_DEVICE_LANG_COUNTS_CTE = r"""typed_dlc AS (
  SELECT CASE WHEN contains(key, ' | ') THEN left(key, length(key) - length(tail) - 3) ELSE key END AS device,
         CASE WHEN contains(key, ' | ') AND tail <> 'null' THEN tail END AS lang,
         key,
         TRY_CAST(NULLIF(regexp_extract(value, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS n,
         try_strptime(calculate_time, '%Y/%m/%d %H:%M:%S') AS calc_time,
         day, hour
  FROM (SELECT *, string_split(key, ' | ')[-1] AS tail FROM device_lang_counts))"""

# Default stop of the device log: its newest readable stamp.
DC_STOP_CTE = "dc_stop AS (SELECT max(calc_time) AS stop FROM typed_dc)"
DLC_STOP_CTE = "dlc_stop AS (SELECT max(calc_time) AS stop FROM typed_dlc)"

# Default frame grid of a log: every 30 s from its oldest to its newest stamp.
DC_GRID_CTE = """dc_grid AS (
  SELECT unnest(generate_series(min(calc_time), max(calc_time), INTERVAL 30 SECOND)) AS stop_time FROM typed_dc)"""
DLC_GRID_CTE = """dlc_grid AS (
  SELECT unnest(generate_series(min(calc_time), max(calc_time), INTERVAL 30 SECOND)) AS stop_time FROM typed_dlc)"""

# Visible text of an HTML client label, for DuckDB: tags removed, then numeric and the
# common named entities decoded (`&amp;` last, so each is decoded once), then white space
# collapsed and trimmed. `{x}` is the label expression.
CLEAN_LABEL_SQL = r"""trim(regexp_replace(
  replace(replace(replace(replace(replace(replace(
    array_to_string(list_transform(string_split(
      regexp_replace({x}, '</?[A-Za-z](?:[^>"'']|"[^"]*"|''[^'']*'')*>', '', 'g'), '&#'),
      lambda p, i: CASE WHEN i = 1 THEN p
                     WHEN regexp_matches(p, '^[0-9]+;') THEN chr(CAST(regexp_extract(p, '^([0-9]+);', 1) AS INTEGER)) || regexp_replace(p, '^[0-9]+;', '')
                     WHEN regexp_matches(p, '^[xX][0-9A-Fa-f]+;') THEN chr(CAST(('0x' || regexp_extract(p, '^[xX]([0-9A-Fa-f]+);', 1)) AS INTEGER)) || regexp_replace(p, '^[xX][0-9A-Fa-f]+;', '')
                     ELSE '&#' || p END), ''),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'),
  '[\s\xA0]+', ' ', 'g'))"""

# Topic records with the reason they are not posts (null for posts) and the decoded fields.
PARSED_TOPIC_CTE = r"""parsed AS (
  SELECT m.*,
    CASE WHEN value IS NULL THEN 'null value'
         WHEN trim(value) = '' THEN 'empty value'
         WHEN NOT json_valid(value) THEN CASE WHEN ltrim(value) LIKE '{%' THEN 'malformed JSON' ELSE 'not a JSON object' END
         WHEN json_type(value) <> 'OBJECT' THEN 'not a JSON object'
         WHEN coalesce(json_type(value, '$.id'), 'NULL') = 'NULL' THEN 'missing id'
         WHEN json_type(value, '$.id') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) IS NULL
              THEN 'id is not a 64-bit integer'
         WHEN coalesce(json_type(value, '$.createdAt'), 'NULL') = 'NULL' THEN 'missing createdAt'
         WHEN json_type(value, '$.createdAt') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(value, '$.createdAt') AS BIGINT) IS NULL
              THEN 'createdAt is not a 64-bit integer'
         WHEN coalesce(json_type(value, '$.source'), 'NULL') = 'NULL' THEN 'missing source'
         WHEN json_type(value, '$.source') <> 'VARCHAR' THEN 'source is not a string'
         WHEN coalesce(json_type(value, '$.text'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'text is not a string'
         WHEN coalesce(json_type(value, '$.lang'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'lang is not a string'
    END AS reason
  FROM post_messages m)"""

POSTS_CTE = r"""posts AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
         CAST(json_extract_string(value, '$.id') AS BIGINT) AS id,
         CAST(json_extract_string(value, '$.createdAt') AS BIGINT) AS created_ms,
         make_timestamp(CAST(json_extract_string(value, '$.createdAt') AS BIGINT) * 1000) AS created_at,
         json_extract_string(value, '$.text') AS text,
         """ + CLEAN_LABEL_SQL.format(x="json_extract_string(value, '$.source')") + r""" AS device,
         json_extract_string(value, '$.lang') AS lang
  FROM parsed WHERE reason IS NULL)"""
