SELECT table_name, day AS backup_day,
       table_name || strftime(day, '/%Y/%m/') || table_name || '_' || day AS copy_name,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM {{fact_rows}}
GROUP BY ALL
