SELECT 'rates' AS source, min(rate_date) AS first_date FROM fx_rates_usd
UNION ALL
SELECT 'index', min(data_timestamp) FROM indx_index_data WHERE index_id = 4884
