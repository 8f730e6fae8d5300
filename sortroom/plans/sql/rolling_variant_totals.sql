WITH days AS (
    SELECT variant_id, report_date,
           sum(coalesce(all_platform_impressions, 0))::BIGINT AS impressions,
           sum(coalesce(all_platform_clicks, 0))::BIGINT AS clicks
    FROM push_stats
    WHERE variant_id IS NOT NULL AND report_date IS NOT NULL
    GROUP BY variant_id, report_date
),
weeks AS (
    SELECT d.variant_id, d.report_date, d.impressions,
           (sum(e.impressions) FILTER (d.report_date - e.report_date < 7))::BIGINT AS impressions_7d,
           (sum(e.clicks) FILTER (d.report_date - e.report_date < 7))::BIGINT AS clicks_7d,
           sum(e.impressions) FILTER (d.report_date - e.report_date >= 7) AS impressions_before,
           sum(e.clicks) FILTER (d.report_date - e.report_date >= 7) AS clicks_before
    FROM days d
    JOIN days e ON e.variant_id = d.variant_id AND d.report_date - e.report_date BETWEEN 0 AND 13
    GROUP BY d.variant_id, d.report_date, d.impressions
)
SELECT variant_id, report_date, impressions, impressions_7d, clicks_7d,
       CASE WHEN impressions_7d > 0 THEN clicks_7d::DOUBLE / impressions_7d END AS click_rate_7d,
       CASE WHEN impressions_before > 0 THEN clicks_before::DOUBLE / impressions_before END AS previous_rate_7d
FROM weeks
