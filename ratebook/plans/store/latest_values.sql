WITH current_rows AS (
    SELECT * FROM indx_index_data
    WHERE data_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY index_id, granularity_item_id, data_timestamp
        ORDER BY createdate DESC, data_value DESC NULLS LAST
    ) = 1
),
latest AS (
    SELECT *, lead(data_timestamp) OVER newest_first AS previous_date,
           lead(data_value) OVER newest_first AS previous_value
    FROM current_rows
    WHERE data_value IS NOT NULL
    WINDOW newest_first AS (PARTITION BY index_id, granularity_item_id ORDER BY data_timestamp DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT index_id, granularity_item_id, ticker, granularity1, data_timestamp, data_value,
       previous_date, previous_value, data_value - previous_value AS value_change
FROM latest
LEFT JOIN indx_index_definition definition ON definition.id = index_id
LEFT JOIN indx_granularity_item item ON item.id = granularity_item_id
