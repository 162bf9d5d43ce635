SELECT *, row_number() OVER (
    PARTITION BY index_id, granularity_item_id, data_timestamp
    ORDER BY createdate DESC, data_value DESC NULLS LAST
) AS rn
FROM indx_index_data SEMI JOIN index_id_list USING (index_id)
