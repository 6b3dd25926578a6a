"""DuckDB reference queries for the expected results of ``scoring`` and ``streams``."""

from clickscore.queries.shared_sql import (
    CALENDAR,
    CLASSIFIERS,
    CODES,
    FEATURES,
    PROFILE,
    WITH_CLICKS,
    WITH_UPLOADS,
    scoring_ctes,
)

FOREST_PREDICTIONS = f"""{WITH_CLICKS}, {scoring_ctes("profiles", ("RF",))}
SELECT {FEATURES}, result FROM batch_scores"""

BOOSTING_PREDICTIONS = f"""{WITH_CLICKS}, {scoring_ctes("profiles", ("GBDT",))}
SELECT {FEATURES}, result FROM batch_scores"""

UNCLUSTERED_PREDICTIONS = f"""{WITH_CLICKS}, {scoring_ctes("profiles", ("SVM",), "plain")}
SELECT {PROFILE}, result FROM plain_scores"""

ALL_PREDICTIONS = f"""{WITH_CLICKS}, {scoring_ctes("profiles", CLASSIFIERS)}
SELECT {FEATURES},
       max(result) FILTER (model_type = 'RF') AS result_rf,
       max(result) FILTER (model_type = 'GBDT') AS result_gbdt,
       max(result) FILTER (model_type = 'LRsgd') AS result_lr_sgd,
       max(result) FILTER (model_type = 'LRlbfgs') AS result_lr_lbfgs,
       max(result) FILTER (model_type = 'SVM') AS result_svm
FROM batch_scores GROUP BY ALL"""

CLICK_PREDICTIONS = f"""{WITH_CLICKS}, {scoring_ctes("profiles", ("RF",))}
SELECT click_id, {CODES}, click_time, result
FROM (SELECT *, {CALENDAR} FROM score_clicks) LEFT JOIN batch_scores USING ({PROFILE})"""

UPLOAD_DECISIONS = f"""{WITH_UPLOADS}
SELECT d.upload_id, d.status, output_name, nullif(w.upload_id, d.upload_id) AS replaced_by
FROM decided d LEFT JOIN winners w USING (output_name)"""

_WITH_UPLOAD_SCORES = f"""{WITH_UPLOADS}, {scoring_ctes("upload_profiles", CLASSIFIERS, "web")},
upload_scores AS (
    FROM winners JOIN upload_profiles USING (upload_id)
    JOIN web_scores USING ({PROFILE}, model_type))"""

UPLOAD_PREDICTIONS = f"""{_WITH_UPLOAD_SCORES}
SELECT upload_id, output_name, {FEATURES}, result FROM upload_scores"""

UPLOAD_RESULTS = f"""{_WITH_UPLOAD_SCORES}
SELECT w.file_name, w.model_type, upload_id, count(result) AS profiles,
       count(*) FILTER (result = 1) AS predicted
FROM winners w LEFT JOIN upload_scores USING (upload_id) GROUP BY ALL"""

HOURLY_ACCURACY = f"""{WITH_CLICKS}, {scoring_ctes("past", ("LRlbfgs",))}
SELECT date_trunc('hour', click_time) AS hour_start, count(*) AS click_count,
       sum(is_attributed)::BIGINT AS attributed, sum(result)::BIGINT AS predicted,
       avg((result = is_attributed)::INT) AS accuracy
FROM past JOIN batch_scores USING ({PROFILE}) GROUP BY ALL"""
