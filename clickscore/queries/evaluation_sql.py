"""DuckDB reference queries for the exact expected results of ``evaluation``."""

from clickscore.queries.shared_sql import (
    CLASSIFIERS,
    PROFILE,
    WITH_CLICKS,
    scoring_ctes,
)


def _with_scored_examples(*model_types: str) -> str:
    return f"""{WITH_CLICKS}, {scoring_ctes("examples", model_types)},
judged AS (FROM examples JOIN batch_scores USING ({PROFILE}))"""


_DEPTHS_CTE = """
depths AS (
    SELECT store_name, model_type, tree_no, node_no, 0 AS depth FROM model_nodes WHERE node_no = 0
    UNION ALL
    SELECT store_name, model_type, tree_no, unnest([left_no, right_no]), depth + 1
    FROM depths JOIN model_nodes USING (store_name, model_type, tree_no, node_no)
    WHERE feature_no >= 0),
deep_nodes AS (FROM model_nodes JOIN depths USING (store_name, model_type, tree_no, node_no))"""

EVALUATED_EXAMPLES = f"""{_with_scored_examples("LRlbfgs")}
SELECT {PROFILE}, is_attributed, result, if(result = is_attributed, 'Yes', 'No') AS outcome
FROM judged"""

OUTCOME_COUNTS = (
    f"SELECT outcome, count(*) AS examples FROM ({EVALUATED_EXAMPLES}) GROUP BY outcome"
)

MODEL_ACCURACY = f"""{_with_scored_examples(*CLASSIFIERS)}
SELECT model_type,
       count(*) FILTER (result = 1 AND is_attributed = 1) AS true_positives,
       count(*) FILTER (result = 1 AND is_attributed = 0) AS false_positives,
       count(*) FILTER (result = is_attributed) AS yes_count,
       count(*) FILTER (result <> is_attributed) AS no_count,
       avg((result = is_attributed)::INT) AS accuracy,
       avg(1 - is_attributed) AS baseline_accuracy
FROM judged GROUP BY model_type"""

# Compute AUC with the rank-sum formula, assigning tied margins their mean rank.
MODEL_AUC = f"""{_with_scored_examples(*CLASSIFIERS)},
ranked AS (
    SELECT model_type, is_attributed,
           rank() OVER (PARTITION BY model_type ORDER BY round(margin, 9))
               + (count(*) OVER (PARTITION BY model_type, round(margin, 9)) - 1) / 2 AS mean_rank
    FROM judged)
SELECT model_type,
       count(*) FILTER (is_attributed = 1) AS positives,
       count(*) FILTER (is_attributed = 0) AS negatives,
       (sum(mean_rank * is_attributed) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY model_type"""

VOTE_THRESHOLDS = f"""{_with_scored_examples("RF")},
forest AS (SELECT count(DISTINCT tree_no) AS trees FROM batch_nodes),
flags AS (
    SELECT min_votes::INT AS min_votes, is_attributed, (margin + trees) / 2 >= min_votes AS flag
    FROM judged, (SELECT trees, unnest(range(trees + 1)) AS min_votes FROM forest))
SELECT min_votes,
       count(*) FILTER (flag) AS flagged,
       count(*) FILTER (flag AND is_attributed = 1) AS true_positives,
       true_positives / nullif(flagged, 0) AS precision,
       true_positives / nullif(sum(is_attributed), 0) AS recall,
       avg((flag::INT = is_attributed)::INT) AS accuracy
FROM flags GROUP BY min_votes"""

LEAF_COVERAGE = f"""{_with_scored_examples("RF")}, {_DEPTHS_CTE},
arrivals AS (
    SELECT tree_no, node_no, is_attributed FROM examples JOIN batch_leaves USING ({PROFILE}))
SELECT tree_no, node_no, depth, leaf_value::INT AS vote, count(is_attributed) AS examples,
       count(*) FILTER (is_attributed = leaf_value) AS correct_rows
FROM deep_nodes LEFT JOIN arrivals USING (tree_no, node_no)
WHERE store_name = 'batch' AND model_type = 'RF' AND feature_no < 0
GROUP BY tree_no, node_no, depth, leaf_value"""

STAGED_ACCURACY = f"""{_with_scored_examples("GBDT")},
stages AS (
    SELECT {PROFILE}, tree_no + 1 AS rounds,
           sum(tree_weight * leaf_value) OVER (PARTITION BY {PROFILE} ORDER BY tree_no) AS score
    FROM batch_leaves)
SELECT rounds, avg(((score > 0)::INT = is_attributed)::INT) AS accuracy,
       avg(pow(score - (2 * is_attributed - 1), 2)) AS squared_error
FROM examples JOIN stages USING ({PROFILE}) GROUP BY rounds"""

MODEL_DESCRIPTIONS = f"""WITH RECURSIVE {_DEPTHS_CTE},
described AS (
    SELECT store_name, 'KMeans' AS model_type, count(*) AS components, NULL::BIGINT AS nodes,
           NULL::INT AS max_depth, sum(abs(centre_weekday) + abs(centre_hour)) AS abs_sum
    FROM model_centres GROUP BY store_name
    UNION ALL
    SELECT store_name, model_type, len(weights), NULL, NULL, list_sum([abs(w) FOR w IN weights])
    FROM model_weights
    UNION ALL
    SELECT store_name, model_type, count(DISTINCT tree_no), count(*), max(depth),
           sum(abs(tree_weight * leaf_value)) FILTER (feature_no < 0)
    FROM deep_nodes GROUP BY store_name, model_type)
SELECT store_name, model_type, num_features, components::INT AS components, nodes, max_depth,
       abs_sum
FROM saved_models JOIN described USING (store_name, model_type)"""
