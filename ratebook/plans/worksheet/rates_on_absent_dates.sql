WITH stored AS (
    SELECT * EXCLUDE (createdate) FROM indx_index_data WHERE index_id = 4884
)
SELECT * FROM fx_rates_usd ANTI JOIN stored ON data_timestamp IS NOT DISTINCT FROM rate_date
