WITH pairs AS (
    SELECT 'to_usd' AS direction, iso_currency || 'USD' AS ticker, exch_rate_usd AS rate, *
    FROM fx_rates_usd
    UNION ALL
    SELECT 'per_usd', 'USD' || iso_currency, exch_rate_per_usd, * FROM fx_rates_usd
)
SELECT DISTINCT iso_currency, direction, ticker AS granularity1
FROM pairs
ANTI JOIN indx_granularity_item item ON item.granularity1 = ticker AND granularity_level_id = 58
WHERE iso_currency IS NOT NULL
