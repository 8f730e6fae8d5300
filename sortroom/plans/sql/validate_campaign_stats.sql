WITH all_rows AS (
    SELECT 'email' AS channel, journey, campaign_name, variant_id, report_date, updated_datetime,
           [total_sent, total_open, total_clicks, goal_1_click_through_converted_users] AS counts
    FROM email_stats
    UNION ALL
    SELECT 'push', journey, campaign_name, variant_id, report_date, updated_datetime,
           [all_platform_impressions, all_platform_clicks, goal_1_click_through_converted_users_all_platform]
    FROM push_stats
    UNION ALL
    SELECT 'sms', journey, campaign_name, variant_id, report_date, updated_datetime, [sent, goal_1_conversions]
    FROM sms_stats
),
checked AS (
    SELECT *,
           count(*) OVER (PARTITION BY channel, journey) AS checked_rows,
           row_number() OVER (
               PARTITION BY channel, journey, campaign_name, variant_id, report_date, updated_datetime, counts
           ) AS copy_no,
           EXISTS (
               SELECT 1 FROM report_specs s
               WHERE s.layout = 'cohort' AND s.channel = all_rows.channel AND s.journey = all_rows.journey
           ) AS is_cohort
    FROM all_rows
),
broken AS (
    SELECT channel, journey, checked_rows, unnest([
        CASE WHEN report_date IS NULL THEN 'null_date' END,
        CASE WHEN campaign_name IS NULL THEN 'null_name' END,
        CASE WHEN is_cohort AND NOT regexp_full_match(campaign_name, '[^:]*:[^:&]*&[^:&]*') THEN 'malformed_name' END,
        CASE WHEN len([n FOR n IN counts IF n IS NULL]) > 0 THEN 'null_measure' END,
        CASE WHEN len([n FOR n IN counts IF n < 0]) > 0 THEN 'negative_measure' END,
        CASE WHEN len([n FOR n IN counts IF n > counts[1]]) > 0 THEN 'exceeds_volume' END,
        CASE WHEN copy_no > 1 THEN 'repeated_row' END
    ]) AS rule_name
    FROM checked
)
SELECT channel, journey, rule_name, count(*) AS bad_rows, checked_rows
FROM broken
WHERE rule_name IS NOT NULL
GROUP BY channel, journey, rule_name, checked_rows
