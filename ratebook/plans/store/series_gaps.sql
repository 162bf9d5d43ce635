WITH neighbours AS (
    SELECT granularity_item_id, data_timestamp AS date_before,
           lead(data_timestamp) OVER (PARTITION BY granularity_item_id ORDER BY data_timestamp)
               AS date_after
    FROM indx_index_data
    WHERE index_id = 4884 AND data_timestamp IS NOT NULL
),
skipped_days AS (
    SELECT *, date_before + unnest(range(1, date_after - date_before))::INT AS day FROM neighbours
)
SELECT granularity_item_id, date_before, date_after, count(*)::INT AS missing_weekdays
FROM skipped_days
WHERE isodow(day) <= 5
GROUP BY ALL
