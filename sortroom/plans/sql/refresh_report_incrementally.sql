WITH days AS (
    SELECT journey, report_date,
           sum(coalesce(sent, 0))::BIGINT AS total_sent,
           sum(coalesce(goal_1_conversions, 0))::BIGINT AS total_conversions,
           (sum(coalesce(sent, 0)) FILTER (updated_datetime < TIMESTAMPTZ '2023-12-01 00:00:00+00'))::BIGINT AS earlier,
           bool_or(updated_datetime >= TIMESTAMPTZ '2023-12-01 00:00:00+00') AS refreshed
    FROM sms_stats
    WHERE report_date IS NOT NULL AND campaign_name IS NOT NULL
    GROUP BY journey, report_date
)
SELECT journey, report_date, total_sent, total_conversions,
       trunc(total_sent * 0.14)::BIGINT AS daily_spent,
       trunc(earlier * 0.14)::BIGINT AS previous_spent,
       refreshed
FROM days
