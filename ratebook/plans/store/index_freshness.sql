WITH stored AS (
    SELECT index_id, count(*) AS row_count, count(DISTINCT granularity_item_id) AS series_count,
           min(data_timestamp) AS first_date, max(data_timestamp) AS last_date,
           max(createdate) AS last_loaded_at
    FROM indx_index_data
    GROUP BY index_id
)
SELECT coalesce(id, index_id) AS index_id, ticker, coalesce(row_count, 0) AS row_count,
       coalesce(series_count, 0) AS series_count, first_date, last_date, last_loaded_at,
       ((SELECT max(data_timestamp) FROM indx_index_data) - last_date)::INT AS days_behind
FROM stored FULL JOIN indx_index_definition ON id = index_id
