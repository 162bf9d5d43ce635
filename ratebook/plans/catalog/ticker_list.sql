WITH publishable AS (
    SELECT * FROM fx_rates_usd
    WHERE iso_currency NOT IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999')
),
pairs AS (
    SELECT 'to_usd' AS direction, iso_currency || 'USD' AS ticker, exch_rate_usd AS rate, *
    FROM publishable
    UNION ALL
    SELECT 'per_usd', 'USD' || iso_currency, exch_rate_per_usd, * FROM publishable
)
SELECT DISTINCT direction, granularity1
FROM pairs JOIN indx_granularity_item ON granularity1 = ticker AND granularity_level_id = 58
