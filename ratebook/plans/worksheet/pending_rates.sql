WITH mark AS (
    SELECT coalesce(max(data_timestamp), DATE '1960-01-01') AS day
    FROM indx_index_data WHERE index_id = 4884
)
SELECT * FROM fx_rates_usd WHERE rate_date > (SELECT day FROM mark)
