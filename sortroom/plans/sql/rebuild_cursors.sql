WITH last_loads AS (
    -- Asia/Kolkata is always 330 minutes ahead of UTC.
    SELECT feed_id, make_timestamp(epoch_us(max(loaded_at))) + INTERVAL 330 MINUTE AS last_load
    FROM ingest_ledger
    GROUP BY feed_id
),
cursors AS (
    SELECT feed_id, last_load::DATE AS new_date, hour(last_load)::INTEGER AS new_hour, last_run_hour AS old_hour,
           CASE WHEN regexp_full_match(last_run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(last_run_date AS DATE) END AS old_date
    FROM feeds LEFT JOIN last_loads USING (feed_id)
),
compared AS (
    SELECT *,
           new_date IS NOT NULL AND (
               old_date IS NULL OR new_date > old_date OR (new_date = old_date AND new_hour > coalesce(old_hour, -1))
           ) AS advanced
    FROM cursors
)
SELECT feed_id,
       if(advanced, new_date, old_date) AS last_run_date,
       if(advanced, new_hour, old_hour) AS last_run_hour,
       advanced
FROM compared
