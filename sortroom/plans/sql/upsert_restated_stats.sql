SELECT journey, campaign_name, variant_id, report_date, total_sent, total_open, total_clicks,
       goal_1_click_through_converted_users AS conversions, updated_datetime,
       CASE WHEN min(updated_datetime) OVER versions >= TIMESTAMPTZ '2023-12-01 00:00:00+00' THEN 'inserted'
            WHEN max(updated_datetime) OVER versions >= TIMESTAMPTZ '2023-12-01 00:00:00+00' THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM email_stats
WHERE journey IS NOT NULL AND campaign_name IS NOT NULL AND variant_id IS NOT NULL AND report_date IS NOT NULL
WINDOW versions AS (PARTITION BY journey, campaign_name, variant_id, report_date)
QUALIFY row_number() OVER (
    versions ORDER BY updated_datetime DESC, total_sent DESC NULLS LAST, total_open DESC NULLS LAST,
                      total_clicks DESC NULLS LAST, goal_1_click_through_converted_users DESC NULLS LAST
) = 1
