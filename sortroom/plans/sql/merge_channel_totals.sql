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
    SELECT journey, report_date,
           (sum(volume) FILTER (channel = 'email'))::BIGINT AS email_sent,
           (sum(conversions) FILTER (channel = 'email'))::BIGINT AS email_conversions,
           (sum(volume) FILTER (channel = 'push'))::BIGINT AS push_impressions,
           (sum(conversions) FILTER (channel = 'push'))::BIGINT AS push_conversions,
           (sum(volume) FILTER (channel = 'sms'))::BIGINT AS sms_sent,
           (sum(conversions) FILTER (channel = 'sms'))::BIGINT AS sms_conversions
    FROM facts
    GROUP BY journey, report_date
    HAVING count(DISTINCT channel) = 3
)
SELECT *, (trunc(email_sent * 0.02) + trunc(sms_sent * 0.14))::BIGINT AS daily_spent
FROM days
