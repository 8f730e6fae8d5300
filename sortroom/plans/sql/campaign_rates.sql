WITH totals AS (
    SELECT journey, campaign_name,
           sum(coalesce(total_sent, 0))::BIGINT AS sent,
           sum(coalesce(total_open, 0))::BIGINT AS opens,
           sum(coalesce(total_clicks, 0))::BIGINT AS click_count,
           sum(coalesce(goal_1_click_through_converted_users, 0))::BIGINT AS conversions
    FROM email_stats
    WHERE report_date IS NOT NULL AND campaign_name IS NOT NULL
    GROUP BY journey, campaign_name
)
SELECT *,
       CASE WHEN sent > 0 THEN opens::DOUBLE / sent END AS open_rate,
       CASE WHEN sent > 0 THEN click_count::DOUBLE / sent END AS click_rate,
       CASE WHEN sent > 0 THEN conversions::DOUBLE / sent END AS conversion_rate,
       CASE WHEN conversions > 0 THEN (sent * 0.02)::DOUBLE / conversions END AS cost_per_conversion
FROM totals
