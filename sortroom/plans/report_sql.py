"""DuckDB reference queries for the six reports in long format, used by the tests to verify job output."""

_REPORT_SQL_TEMPLATE = """
WITH measure_names(measure_no, total_name, prefix) AS (VALUES {measures}),
labelled AS (
    SELECT report_name, report_date, {week} AS week, {label} AS label, [{columns}] AS counts
    FROM {channel}_stats JOIN report_specs USING (journey)
    WHERE channel = '{channel}' AND layout = '{layout}' AND report_date IS NOT NULL AND {has_label}
),
sums AS (
    SELECT report_name, report_date, week, label, measure_no, sum(coalesce(amount, 0))::BIGINT AS amount
    FROM (SELECT *, unnest(counts) AS amount, generate_subscripts(counts, 1) AS measure_no FROM labelled)
    GROUP BY report_name, report_date, week, label, measure_no
),
totals AS (
    SELECT report_name, report_date, week, measure_no, total_name, prefix, sum(amount)::BIGINT AS total
    FROM sums JOIN measure_names USING (measure_no)
    GROUP BY ALL
),
cells AS (
    SELECT report_name, report_date, week, measure_no, label, prefix || '_' || label AS raw_name,
           coalesce(amount, {absent}) AS amount
    FROM totals
    JOIN (SELECT DISTINCT report_name, label FROM sums) USING (report_name)
    LEFT JOIN sums USING (report_name, report_date, week, label, measure_no)
    UNION ALL
    SELECT report_name, report_date, week, measure_no, NULL, total_name, total FROM totals
    UNION ALL
    SELECT report_name, report_date, week, NULL, NULL, 'Daily_Spent', trunc(total * {unit_cost})::BIGINT
    FROM totals
    WHERE measure_no = 1 AND {unit_cost} IS NOT NULL
)
SELECT report_name, {keys},
       ({key_count} + row_number() OVER (
           PARTITION BY report_name, report_date, week ORDER BY measure_no NULLS LAST, label NULLS FIRST
       ))::INTEGER AS column_no,
       regexp_replace(raw_name, ': |[-: ]', '_', 'g') AS column_name,
       amount
FROM cells
"""

_CAMPAIGN_PARAMS = {
    "layout": "campaign",
    "keys": "report_date",
    "key_count": 1,
    "week": "''",
    "label": "campaign_name",
    "has_label": "campaign_name IS NOT NULL",
    "absent": "NULL",
}
_COHORT_PARAMS = {
    "layout": "cohort",
    "keys": "report_date, week",
    "key_count": 2,
    "week": "split_part(split_part(campaign_name, ':', 2), '&', 1)",
    "label": "replace(split_part(split_part(campaign_name, ':', 2), '&', 2), ' ', '')",
    "has_label": "regexp_full_match(campaign_name, '[^:]*:[^:&]*&[^:&]*')",
    "absent": "0",
    "unit_cost": "NULL",
}
_EMAIL_PARAMS = {
    "channel": "email",
    "columns": "total_sent, total_open, total_clicks, goal_1_click_through_converted_users",
    "measures": (
        "(1, 'Sent_Total', 'Total_Sent'), (2, 'Open_Total', 'Total_Open'),"
        " (3, 'Clicks_Total', 'Total_clicks'), (4, 'CTR_Total', 'CTCR')"
    ),
    "unit_cost": "0.02",
}
_PUSH_PARAMS = {
    "channel": "push",
    "columns": "all_platform_impressions, all_platform_clicks, goal_1_click_through_converted_users_all_platform",
    "measures": (
        "(1, 'Total_Impressions', 'All_Platform_Impressions'), (2, 'Total_Clicks', 'All_Platform_Clicks'),"
        " (3, 'Total_CTR', 'CTR')"
    ),
    "unit_cost": "NULL",
}
_SMS_PARAMS = {
    "channel": "sms",
    "columns": "sent, goal_1_conversions",
    "measures": "(1, 'Total_Sent', 'Sent'), (2, 'Total_Conversions', 'Goal_1_Conversions')",
    "unit_cost": "0.14",
}
_COHORT_SMS_PARAMS = _SMS_PARAMS | {
    "measures": "(1, 'Total_Sent', 'Sent'), (2, 'Total_Goal_1_Conversions', 'Goal_1_Conversions')"
}

CAMPAIGN_EMAIL_REPORT_SQL = _REPORT_SQL_TEMPLATE.format_map(
    _EMAIL_PARAMS | _CAMPAIGN_PARAMS
)
CAMPAIGN_PUSH_REPORT_SQL = _REPORT_SQL_TEMPLATE.format_map(
    _PUSH_PARAMS | _CAMPAIGN_PARAMS
)
CAMPAIGN_SMS_REPORT_SQL = _REPORT_SQL_TEMPLATE.format_map(
    _SMS_PARAMS | _CAMPAIGN_PARAMS
)
COHORT_EMAIL_REPORT_SQL = _REPORT_SQL_TEMPLATE.format_map(
    _EMAIL_PARAMS | _COHORT_PARAMS
)
COHORT_PUSH_REPORT_SQL = _REPORT_SQL_TEMPLATE.format_map(_PUSH_PARAMS | _COHORT_PARAMS)
COHORT_SMS_REPORT_SQL = _REPORT_SQL_TEMPLATE.format_map(
    _COHORT_SMS_PARAMS | _COHORT_PARAMS
)
