"""Test every query that has an exact result against its DuckDB reference SQL."""

import pytest

from clickscore.queries import (
    clustering,
    clustering_sql,
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    streams,
    traffic,
    traffic_sql,
)
from tests import duck

SQL_BY_QUERY = {
    scoring.score_with_forest: scoring_sql.FOREST_PREDICTIONS,
    scoring.score_with_boosting: scoring_sql.BOOSTING_PREDICTIONS,
    scoring.score_with_all_models: scoring_sql.ALL_PREDICTIONS,
    scoring.score_unclustered: scoring_sql.UNCLUSTERED_PREDICTIONS,
    scoring.score_each_click: scoring_sql.CLICK_PREDICTIONS,
    scoring.score_uploads: scoring_sql.UPLOAD_PREDICTIONS,
    scoring.admit_uploads: scoring_sql.UPLOAD_DECISIONS,
    preparation.quarantine_shards: preparation_sql.QUARANTINED_LINES,
    preparation.infer_upload_schemas: preparation_sql.INFERRED_TYPES,
    preparation.validate_clicks: preparation_sql.VERDICT_COUNTS,
    preparation.calendar_features: preparation_sql.CALENDAR_FEATURES,
    preparation.scoring_profiles: preparation_sql.SCORING_PROFILES,
    preparation.training_examples: preparation_sql.TRAINING_EXAMPLES,
    preparation.labelled_vectors: preparation_sql.LABELLED_VECTORS,
    preparation.merge_shards: preparation_sql.MERGED_EXAMPLES,
    evaluation.import_model_stores: evaluation_sql.MODEL_DESCRIPTIONS,
    evaluation.mark_correct: evaluation_sql.EVALUATED_EXAMPLES,
    evaluation.count_outcomes: evaluation_sql.OUTCOME_COUNTS,
    evaluation.saved_model_accuracy: evaluation_sql.MODEL_ACCURACY,
    evaluation.saved_model_auc: evaluation_sql.MODEL_AUC,
    evaluation.vote_threshold_curve: evaluation_sql.VOTE_THRESHOLDS,
    evaluation.forest_leaf_coverage: evaluation_sql.LEAF_COVERAGE,
    evaluation.boosting_staged_accuracy: evaluation_sql.STAGED_ACCURACY,
    clustering.cluster_summary: clustering_sql.CLUSTER_SUMMARY,
    traffic.predicted_slots: traffic_sql.SLOT_RANKING,
    traffic.channel_predictions: traffic_sql.CHANNEL_RATES,
    traffic.top_unattributed_ips: traffic_sql.SUSPICIOUS_IPS,
    traffic.label_conflicts: traffic_sql.LABEL_CONFLICTS,
    traffic.unseen_codes: traffic_sql.UNSEEN_CODES,
    traffic.model_agreement: traffic_sql.MODEL_AGREEMENT,
    traffic.store_prediction_changes: traffic_sql.PREDICTION_CHANGES,
    streams.stream_profiles: scoring_sql.FOREST_PREDICTIONS,
    streams.stream_uploads: scoring_sql.UPLOAD_RESULTS,
    streams.stream_hourly_accuracy: scoring_sql.HOURLY_ACCURACY,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small, query):
    expected = duck.connect(small.folder).sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert expected.num_rows
    duck.assert_same_table(query(spark, small.folder).toArrow(), expected)
