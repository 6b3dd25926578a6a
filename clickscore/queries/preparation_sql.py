"""DuckDB reference queries for the exact expected results of ``preparation``."""

from clickscore.queries.shared_sql import (
    CALENDAR,
    CODES,
    FEATURES,
    PROFILE,
    WITH_CLICKS,
    WITH_SHARDS,
    WITH_UPLOADS,
    field,
    parse_integer_sql,
    parse_timestamp_sql,
)

_REQUIRED_COLUMNS = [*CODES.split(", "), "click_time"]
_NULL_CHECK_CASES = " ".join(
    f"WHEN {name} IS NULL THEN 'null_{name}'" for name in _REQUIRED_COLUMNS
)

VERDICT_COUNTS = f"""
SELECT table_name, verdict, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM (
    SELECT 'train_clicks' AS table_name,
           CASE {_NULL_CHECK_CASES}
                WHEN is_attributed IS NULL THEN 'null_label'
                WHEN is_attributed NOT IN (0, 1) THEN 'bad_label'
                ELSE 'valid' END AS verdict
    FROM train_clicks
    UNION ALL
    SELECT 'score_clicks', CASE {_NULL_CHECK_CASES} ELSE 'valid' END FROM score_clicks)
GROUP BY table_name, verdict"""

CALENDAR_FEATURES = f"SELECT {CODES}, {CALENDAR}, is_attributed FROM train_clicks"

SCORING_PROFILES = f"{WITH_CLICKS} FROM profiles"

TRAINING_EXAMPLES = f"""{WITH_CLICKS}
SELECT {FEATURES}, is_attributed FROM examples JOIN batch_slots USING (weekday, hour)"""

LABELLED_VECTORS = f"""{WITH_CLICKS}
SELECT is_attributed::DOUBLE AS label, [{FEATURES}]::DOUBLE[] AS features
FROM examples JOIN batch_slots USING (weekday, hour)"""

_FIRST_ERROR_CASES = " ".join(
    f"""
    WHEN NOT list_contains(header, '{name}') THEN ['{name}', 'not_in_header']
    WHEN coalesce({field(name)}, '') = '' THEN ['{name}', 'missing']
    WHEN {name} IS NULL THEN ['{name}', 'unreadable']"""
    for name in [*_REQUIRED_COLUMNS, "is_attributed"]
)

QUARANTINED_LINES = f"""{WITH_SHARDS}
SELECT file_name, line_no, line AS line_text, fault[1] AS column_name, fault[2] AS reason
FROM (SELECT *, CASE {_FIRST_ERROR_CASES}
                     WHEN is_attributed NOT IN (0, 1) THEN ['is_attributed', 'bad_label']
                END AS fault
      FROM shard_rows)
WHERE fault IS NOT NULL"""

INFERRED_TYPES = f"""{WITH_UPLOADS},
named AS (
    SELECT upload_id, generate_subscripts(header, 1)::INT AS column_no,
           unnest(header) AS column_name
    FROM headers),
cells AS (
    FROM (SELECT upload_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
          FROM lines)
    WHERE cell <> '')
SELECT upload_id, column_no, column_name, count(cell) AS filled_values,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count({parse_integer_sql("cell", "INT")}) = count(cell) THEN 'int'
            WHEN count({parse_integer_sql("cell", "BIGINT")}) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\\.[0-9]+)?')) THEN 'double'
            WHEN count({parse_timestamp_sql("cell")}) = count(cell) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM named LEFT JOIN cells USING (upload_id, column_no)
GROUP BY upload_id, column_no, column_name"""

MERGED_EXAMPLES = f"""{WITH_SHARDS}
SELECT {PROFILE}, is_attributed, count(*) AS click_count,
       CASE WHEN bool_and(was_stored) THEN 'unchanged'
            WHEN bool_or(was_stored) THEN 'updated'
            ELSE 'inserted' END AS change_type
FROM (SELECT {PROFILE}, is_attributed, true AS was_stored FROM past
      UNION ALL
      SELECT {PROFILE}, is_attributed, false FROM delivered)
GROUP BY {PROFILE}, is_attributed"""
