WITH all_rows AS (
    SELECT 'email' AS channel, journey, campaign_name, report_date,
           total_sent AS volume, goal_1_click_through_converted_users AS conversions
    FROM email_stats
    UNION ALL
    SELECT 'push', journey, campaign_name, report_date,
           all_platform_impressions, goal_1_click_through_converted_users_all_platform
    FROM push_stats
    UNION ALL
    SELECT 'sms', journey, campaign_name, report_date, sent, goal_1_conversions
    FROM sms_stats
),
facts AS (
    SELECT * REPLACE (coalesce(volume, 0) AS volume, coalesce(conversions, 0) AS conversions)
    FROM all_rows
    WHERE report_date IS NOT NULL AND campaign_name IS NOT NULL
),
months AS (
    SELECT channel, journey, strftime(report_date, '%Y-%m') AS report_month, campaign_name,
           sum(volume)::BIGINT AS volume, sum(conversions)::BIGINT AS conversions
    FROM facts
    GROUP BY ALL
)
SELECT channel, journey, report_month,
       (row_number() OVER (PARTITION BY channel, journey, report_month
                           ORDER BY conversions DESC, campaign_name))::INTEGER AS place,
       campaign_name, volume, conversions
FROM months
QUALIFY place <= 3
