WITH mark AS (
    SELECT coalesce(max(data_timestamp), DATE '1960-01-01') AS day
    FROM indx_index_data WHERE index_id = 4884
),
publishable AS (
    SELECT * FROM fx_rates_usd
    WHERE iso_currency NOT IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999')
),
pairs AS (
    SELECT 'to_usd' AS direction, iso_currency || 'USD' AS ticker, exch_rate_usd AS rate, *
    FROM publishable
    UNION ALL
    SELECT 'per_usd', 'USD' || iso_currency, exch_rate_per_usd, * FROM publishable
)
SELECT DISTINCT ticker AS granularity1
FROM pairs
ANTI JOIN indx_granularity_item item ON item.granularity1 = ticker AND granularity_level_id = 58
WHERE rate_date > (SELECT day FROM mark)
