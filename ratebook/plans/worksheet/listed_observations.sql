SELECT * FROM indx_index_data SEMI JOIN index_id_list USING (index_id)
