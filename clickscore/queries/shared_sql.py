"""Common table expressions shared by the DuckDB queries."""

CODES = "ip, app, device, os, channel"
PROFILE = f"{CODES}, weekday, hour"
FEATURES = f"{PROFILE}, kmeans_feature"
CALENDAR = "(isodow(click_time) - 1)::INT AS weekday, hour(click_time)::INT AS hour"
REQUIRED_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in [*CODES.split(", "), "click_time"]
)
CLASSIFIERS = ("RF", "GBDT", "LRsgd", "LRlbfgs", "SVM")

# Unreferenced CTEs are not evaluated, so every query starts with all of these.
WITH_CLICKS = f"""
WITH RECURSIVE
past AS (SELECT *, {CALENDAR} FROM train_clicks WHERE {REQUIRED_NOT_NULL} AND is_attributed IN (0, 1)),
fresh AS (SELECT *, {CALENDAR} FROM score_clicks WHERE {REQUIRED_NOT_NULL}),
examples AS (SELECT DISTINCT {PROFILE}, is_attributed FROM past),
profiles AS (SELECT DISTINCT {PROFILE} FROM fresh),
slot_distances AS (
    SELECT store_name, cluster_no, w::INT AS weekday, h::INT AS hour,
           (w - centre_weekday) * (w - centre_weekday)
               + (h - centre_hour) * (h - centre_hour) AS distance
    FROM model_centres, range(7) a(w), range(24) b(h)),
slot_clusters AS (
    SELECT store_name, weekday, hour, min(distance) AS distance,
           first(cluster_no ORDER BY distance, cluster_no) AS kmeans_feature
    FROM slot_distances GROUP BY store_name, weekday, hour),
batch_slots AS (SELECT * EXCLUDE (store_name) FROM slot_clusters WHERE store_name = 'batch')"""


def scoring_ctes(
    source_table: str, model_types: tuple[str, ...], store: str = "batch"
) -> str:
    """Build ``<store>_leaves`` and ``<store>_scores`` for the distinct profiles in ``source_table``."""
    model_filter = f"store_name = '{store}' AND model_type IN {list(model_types)}"
    return f"""
{store}_points AS (
    SELECT {FEATURES}, [{FEATURES}]::DOUBLE[] AS x
    FROM (SELECT DISTINCT {PROFILE} FROM {source_table})
    LEFT JOIN (FROM slot_clusters WHERE store_name = '{store}') USING (weekday, hour)),
{store}_nodes AS (FROM model_nodes WHERE {model_filter}),
{store}_walk AS (
    SELECT {FEATURES}, model_type, tree_no, node_no
    FROM {store}_points, (FROM {store}_nodes WHERE node_no = 0)
    UNION ALL
    SELECT {FEATURES}, model_type, tree_no,
           if([{FEATURES}][feature_no + 1] <= threshold, left_no, right_no)
    FROM {store}_walk JOIN {store}_nodes USING (model_type, tree_no, node_no)
    WHERE feature_no >= 0),
{store}_leaves AS (
    FROM {store}_walk JOIN {store}_nodes USING (model_type, tree_no, node_no)
    WHERE feature_no < 0),
{store}_scores AS (
    SELECT *, (margin > 0)::INT AS result FROM (
        SELECT {FEATURES}, model_type,
               sum(if(model_type = 'RF', 2 * leaf_value - 1, tree_weight * leaf_value)) AS margin
        FROM {store}_leaves GROUP BY ALL
        UNION ALL
        SELECT {FEATURES}, model_type, list_sum([x[i] * w FOR w, i IN weights])
        FROM {store}_points, (FROM model_weights WHERE {model_filter})))"""


def csv_line_ctes(files_table: str, key: str) -> str:
    """Build ``headers`` and ``lines`` CTEs from a table with a unique ``key`` and ``file_text``."""
    return f"""
filled_lines AS (
    SELECT {key}, line_no, line, min(line_no) OVER (PARTITION BY {key}) AS header_no,
           [if(f LIKE '"%', replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"'), f)
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS fields
    FROM (SELECT {key}, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT {key}, regexp_split_to_array(file_text, '\\r?\\n') AS parts FROM {files_table}))
    WHERE line <> ''),
headers AS (SELECT {key}, fields AS header FROM filled_lines WHERE line_no = header_no),
lines AS (FROM filled_lines JOIN headers USING ({key}) WHERE line_no > header_no)"""


def field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def parse_integer_sql(expr: str, sql_type: str) -> str:
    return f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"if(regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%', {parsed}, NULL)"


TYPED_FIELDS = ", ".join(
    [
        f"{parse_integer_sql(field('ip'), 'BIGINT')} AS ip",
        *(
            f"{parse_integer_sql(field(name), 'INT')} AS {name}"
            for name in CODES.split(", ")[1:]
        ),
        *(
            f"{parse_timestamp_sql(field(name))} AS {name}"
            for name in ("click_time", "attributed_time")
        ),
        f"{parse_integer_sql(field('is_attributed'), 'INT')} AS is_attributed",
    ]
)

WITH_SHARDS = f"""{WITH_CLICKS}, {csv_line_ctes("train_shards", "file_name")},
shard_rows AS (SELECT *, {TYPED_FIELDS} FROM lines),
delivered AS (SELECT *, {CALENDAR} FROM shard_rows WHERE {REQUIRED_NOT_NULL} AND is_attributed IN (0, 1))"""

WITH_UPLOADS = f"""{WITH_CLICKS}, {csv_line_ctes("uploads", "upload_id")},
upload_profiles AS (
    SELECT DISTINCT upload_id, {CODES}, {CALENDAR}
    FROM (SELECT upload_id, {TYPED_FIELDS} FROM lines) WHERE {REQUIRED_NOT_NULL}),
decided AS (
    SELECT upload_id, uploaded_at, file_name, model_type,
           CASE WHEN file_name IS NULL OR file_text IS NULL THEN 'no_file'
                WHEN file_name = '' THEN 'no_name'
                WHEN NOT regexp_matches(file_name, '\\.[cC][sS][vV]$') THEN 'bad_extension'
                WHEN model_type IS NULL OR model_type NOT IN {CLASSIFIERS} THEN 'unknown_model'
                WHEN header IS NULL
                     OR NOT list_has_all(header, {[*CODES.split(", "), "click_time"]})
                     THEN 'missing_columns'
                ELSE 'accepted' END AS status,
           if(status = 'accepted', file_name || '_' || model_type || '_predicted.csv', NULL)
               AS output_name
    FROM uploads LEFT JOIN headers USING (upload_id)),
winners AS (
    FROM decided WHERE status = 'accepted'
    QUALIFY row_number() OVER (
        PARTITION BY output_name ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""
