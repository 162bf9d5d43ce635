WITH delays AS (
    SELECT index_id, list((createdate::DATE - data_timestamp)::INT) AS days, count(*) AS row_count
    FROM indx_index_data
    WHERE data_timestamp IS NOT NULL
    GROUP BY index_id
)
SELECT index_id, row_count,
       list_sort(days)[(row_count * 50 + 99) // 100] AS p50_days,
       list_sort(days)[(row_count * 90 + 99) // 100] AS p90_days,
       list_sort(days)[(row_count * 99 + 99) // 100] AS p99_days
FROM delays
