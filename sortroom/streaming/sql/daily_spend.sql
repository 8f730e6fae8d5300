WITH facts AS (
    SELECT 'email' AS channel, 0.02 AS unit_cost, journey, campaign_name, report_date,
           total_sent AS sent, goal_1_click_through_converted_users AS conversions
    FROM email_stats
    UNION ALL
    SELECT 'sms', 0.14, journey, campaign_name, report_date, sent, goal_1_conversions
    FROM sms_stats
)
SELECT channel, journey, report_date,
       sum(coalesce(sent, 0))::BIGINT AS sent,
       sum(coalesce(conversions, 0))::BIGINT AS conversions,
       trunc(sum(coalesce(sent, 0) * unit_cost))::BIGINT AS daily_spent
FROM facts
WHERE report_date IS NOT NULL AND campaign_name IS NOT NULL
GROUP BY channel, journey, report_date
