SELECT * FROM indx_index_data WHERE index_id = 4884 ORDER BY data_timestamp DESC NULLS LAST
