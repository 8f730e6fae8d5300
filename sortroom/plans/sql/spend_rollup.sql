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
days AS (
    SELECT channel, journey, strftime(report_date, '%Y-%m') AS report_month, sum(volume) AS sent,
           trunc(sum(volume)::BIGINT * CASE channel WHEN 'email' THEN 0.02 ELSE 0.14 END) AS spent
    FROM facts
    WHERE channel != 'push'
    GROUP BY channel, journey, report_date
),
levels AS (
    SELECT 3 AS depth, channel, journey, report_month, sent, spent FROM days
    UNION ALL SELECT 2, channel, journey, 'all', sent, spent FROM days
    UNION ALL SELECT 1, channel, 'all', 'all', sent, spent FROM days
    UNION ALL SELECT 0, 'all', 'all', 'all', sent, spent FROM days
)
SELECT depth, channel, journey, report_month, sum(sent)::BIGINT AS sent, sum(spent)::BIGINT AS spent
FROM levels
GROUP BY depth, channel, journey, report_month
