SELECT strftime(loaded_at, '%Y-%m') AS load_month,
    count(*) AS rows_in_source, count(*) AS rows_added, count(*) AS rows_archived
FROM spend_raw
GROUP BY 1
