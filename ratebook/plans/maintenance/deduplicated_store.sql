SELECT * FROM indx_index_data
QUALIFY row_number() OVER (
    PARTITION BY index_id, granularity_item_id, data_timestamp
    ORDER BY createdate DESC, data_value DESC NULLS LAST
) = 1 OR index_id NOT IN (SELECT index_id FROM index_id_list WHERE index_id IS NOT NULL)
