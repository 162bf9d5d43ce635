SELECT index_id, granularity_item_id, data_timestamp, count(*) AS versions,
       count(DISTINCT data_value) + bool_or(data_value IS NULL)::INT AS distinct_values,
       first(data_value ORDER BY createdate, data_value NULLS FIRST) AS original_value,
       last(data_value ORDER BY createdate, data_value NULLS FIRST) AS current_value,
       min(createdate) AS first_loaded_at, max(createdate) AS last_loaded_at
FROM indx_index_data
GROUP BY ALL
HAVING count(*) > 1
