SELECT id AS index_id, coalesce(max(data_timestamp), DATE '1960-01-01') AS mark
FROM indx_index_definition LEFT JOIN indx_index_data ON index_id = id
GROUP BY id
