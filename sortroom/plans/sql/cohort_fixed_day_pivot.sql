WITH cohorts AS (
    SELECT journey, report_date, coalesce(sent, 0) AS sent,
           split_part(split_part(campaign_name, ':', 2), '&', 1) AS week,
           replace(split_part(split_part(campaign_name, ':', 2), '&', 2), ' ', '') AS cohort_day
    FROM sms_stats
    WHERE report_date IS NOT NULL
      AND len(string_split(campaign_name, ':')) = 2
      AND len(string_split(split_part(campaign_name, ':', 2), '&')) = 2
)
SELECT journey, report_date, week,
       sum(sent)::BIGINT AS total_sent,
       sum(if(cohort_day = 'Day1', sent, 0))::BIGINT AS sent_day1,
       sum(if(cohort_day = 'Day10', sent, 0))::BIGINT AS sent_day10,
       sum(if(cohort_day = 'Day2', sent, 0))::BIGINT AS sent_day2,
       sum(if(cohort_day = 'Day3', sent, 0))::BIGINT AS sent_day3,
       sum(if(cohort_day = 'Day7', sent, 0))::BIGINT AS sent_day7,
       sum(if(cohort_day IN ('Day1', 'Day10', 'Day2', 'Day3', 'Day7'), 0, sent))::BIGINT AS sent_other
FROM cohorts
GROUP BY journey, report_date, week
