"""DuckDB reference queries for the exact expected results of ``clustering``."""

from clickscore.queries.shared_sql import PROFILE, WITH_CLICKS

CLUSTER_SUMMARY = f"""{WITH_CLICKS},
members AS (
    SELECT *, kmeans_feature AS cluster_no
    FROM (SELECT {PROFILE}, is_attributed, count(*) AS clicks FROM past GROUP BY ALL)
    JOIN batch_slots USING (weekday, hour))
SELECT cluster_no, count(DISTINCT weekday * 24 + hour)::INT AS slots,
       coalesce(sum(clicks), 0)::BIGINT AS click_count, count(ip) AS examples,
       count(DISTINCT ip) AS ips, avg(is_attributed) AS attributed_share,
       coalesce(sum(distance), 0) AS cost
FROM model_centres LEFT JOIN members USING (cluster_no)
WHERE store_name = 'batch' GROUP BY cluster_no"""
