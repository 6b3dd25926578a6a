"""DuckDB SQL equivalents of the ``traffic`` queries."""

from clickscore.queries.shared_sql import (
    CLASSIFIERS,
    CODES,
    PROFILE,
    WITH_CLICKS,
    scoring_ctes,
)

SLOT_RANKING = f"""{WITH_CLICKS}, {scoring_ctes("profiles", ("LRlbfgs",))}
SELECT weekday, hour, count(*) AS profiles, sum(result)::BIGINT AS predicted,
       avg(result) AS predicted_share, rank() OVER (ORDER BY sum(result) DESC)::INT AS slot_rank
FROM batch_scores GROUP BY weekday, hour"""

CHANNEL_RATES = f"""{WITH_CLICKS}, {scoring_ctes("profiles", ("GBDT",))}
SELECT channel, count(is_attributed) AS past_clicks, avg(is_attributed) AS past_rate,
       count(result) AS new_clicks, avg(result) AS predicted_rate
FROM (SELECT channel, is_attributed FROM past
      UNION ALL BY NAME
      SELECT channel, result FROM fresh JOIN batch_scores USING ({PROFILE}))
GROUP BY channel"""

SUSPICIOUS_IPS = f"""{WITH_CLICKS}, {scoring_ctes("profiles", ("LRlbfgs",))},
suspects AS (
    SELECT ip, row_number() OVER (ORDER BY sum(1 - result) DESC, ip)::INT AS ip_rank,
           count(*) AS new_clicks, sum(1 - result)::BIGINT AS unattributed
    FROM fresh JOIN batch_scores USING ({PROFILE}) GROUP BY ip HAVING unattributed > 0)
SELECT ip, ip_rank, new_clicks, unattributed,
       count(*) FILTER (is_attributed IN (0, 1)) AS past_clicks,
       count(*) FILTER (is_attributed = 1) AS past_attributed
FROM suspects LEFT JOIN train_clicks USING (ip) WHERE ip_rank <= 100 GROUP BY ALL"""

LABEL_CONFLICTS = f"""{WITH_CLICKS}
SELECT {PROFILE}, count(*) FILTER (is_attributed = 1) AS attributed_clicks,
       count(*) FILTER (is_attributed = 0) AS other_clicks
FROM past GROUP BY ALL HAVING count(DISTINCT is_attributed) = 2"""

UNSEEN_CODES = WITH_CLICKS + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, (SELECT count(DISTINCT {name}) FROM examples) AS train_codes,
           count(DISTINCT {name}) AS score_codes,
           count(DISTINCT {name}) FILTER (unseen) AS new_codes,
           count(*) FILTER (unseen) AS new_profiles, count(*) FILTER (outside) AS outside_profiles
    FROM (SELECT {name}, {name} NOT IN (SELECT {name} FROM examples) AS unseen,
                 {name} < (SELECT min({name}) FROM examples)
                     OR {name} > (SELECT max({name}) FROM examples) AS outside
          FROM profiles)""" for name in CODES.split(", "))

MODEL_AGREEMENT = f"""{WITH_CLICKS}, {scoring_ctes("profiles", CLASSIFIERS)}
SELECT a.model_type AS model_a, b.model_type AS model_b,
       count(*) FILTER (a.result = 1 AND b.result = 1) AS both_one,
       count(*) FILTER (a.result = 1 AND b.result = 0) AS only_a,
       count(*) FILTER (a.result = 0 AND b.result = 1) AS only_b,
       count(*) FILTER (a.result = 0 AND b.result = 0) AS both_zero,
       avg((a.result = b.result)::INT) AS agreement
FROM batch_scores a JOIN batch_scores b USING ({PROFILE})
WHERE a.model_type < b.model_type GROUP BY ALL"""

PREDICTION_CHANGES = f"""{WITH_CLICKS},
{scoring_ctes("profiles", CLASSIFIERS)}, {scoring_ctes("profiles", CLASSIFIERS, "web")}
SELECT model_type, {PROFILE}, w.result AS web_result, b.result AS batch_result
FROM web_scores w JOIN batch_scores b USING (model_type, {PROFILE}) WHERE w.result <> b.result"""
