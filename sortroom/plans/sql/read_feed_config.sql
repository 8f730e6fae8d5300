WITH parsed AS (
    SELECT * REPLACE (
               string_split(input_columns, ',') AS input_columns,
               string_split(output_columns, ',') AS output_columns,
               string_split(report_names, ',') AS report_names
           ),
           string_split(lower(output_columns) || ',,updated_datetime', ',') AS taken_names,
           CASE WHEN regexp_full_match(last_run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(last_run_date AS DATE) END AS cursor_date,
           DATE '2024-01-10' AS run_date,
           10 AS run_hour
    FROM feeds
)
SELECT feed_id, input_columns, output_columns, report_names, cursor_date,
       coalesce(
           destination != '' AND if_exists IN ('append', 'replace', 'fail') AND (
               file_type IN ('url_drive', 'url_zip_files') OR (
                   file_type IN ('csv', 'excel', 'zip', 'url_csv', 'url_excel', 'url_zip')
                   AND len(input_columns) = len(output_columns)
                   AND len(list_distinct(taken_names)) = len(taken_names)
               )
           ),
           false
       ) AS is_valid,
       coalesce(
           CASE WHEN cursor_date IS NULL THEN run_type IN ('Daily', 'Hourly')
                WHEN run_type = 'Daily' THEN cursor_date + run_gap <= run_date AND time_to_run <= run_hour
                WHEN run_type = 'Hourly'
                THEN cursor_date < run_date OR (cursor_date = run_date AND last_run_hour + run_gap <= run_hour)
           END,
           false
       ) AS is_due
FROM parsed
