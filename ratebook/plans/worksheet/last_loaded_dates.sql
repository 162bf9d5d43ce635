SELECT index_id, max(data_timestamp) AS last_date FROM indx_index_data GROUP BY index_id
