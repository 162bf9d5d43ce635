SELECT * FROM indx_index_data
WHERE createdate <= TIMESTAMP '2020-01-02 00:00:00'
QUALIFY row_number() OVER (
    PARTITION BY index_id, granularity_item_id, data_timestamp
    ORDER BY createdate DESC, data_value DESC NULLS LAST
) = 1
