SELECT * FROM indx_index_data
