WITH current_rows AS (
    SELECT * FROM indx_index_data
    WHERE data_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY index_id, granularity_item_id, data_timestamp
        ORDER BY createdate DESC, data_value DESC NULLS LAST
    ) = 1
)
SELECT index_id, granularity_item_id, date_trunc('month', data_timestamp)::DATE AS month_start,
       arg_min(data_value, data_timestamp) AS open_value, max(data_value) AS high_value,
       min(data_value) AS low_value, arg_max(data_value, data_timestamp) AS close_value,
       CASE WHEN abs(avg(data_value)) <= 1e-9 THEN 0 ELSE avg(data_value) END AS mean_value,
       count(*) AS day_count
FROM current_rows
WHERE data_value IS NOT NULL
GROUP BY ALL
