SELECT nullif(nullif(order_id, 'nan'), '') AS order_id,
       nullif(nullif(customer_ref, 'nan'), '') AS customer_ref,
       nullif(nullif(status, 'nan'), '') AS status,
       CASE WHEN regexp_full_match(replace(total, ',', ''), '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(round(try_cast(replace(total, ',', '') AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2))
       END AS total,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
            WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y')
       END::DATE AS order_date,
       nullif(nullif(priority, 'nan'), '') AS priority,
       updated_datetime,
       copies
FROM (SELECT *, count(*) AS copies FROM loaded_orders GROUP BY ALL)
