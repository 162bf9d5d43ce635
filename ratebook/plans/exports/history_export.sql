WITH current_rows AS (
    SELECT * FROM indx_index_data
    WHERE data_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY index_id, granularity_item_id, data_timestamp
        ORDER BY createdate DESC, data_value DESC NULLS LAST
    ) = 1
)
SELECT granularity_item_id, nullif(granularity1, '') AS granularity1,
       nullif(description, '') AS description, data_timestamp, data_value,
       year(data_timestamp)::INT AS data_year
FROM current_rows LEFT JOIN indx_granularity_item ON id = granularity_item_id
WHERE index_id = 4884
