SELECT 'to_usd' AS direction, concat(iso_currency, 'USD') AS granularity1, rate_date,
       exch_rate_usd AS data_value
FROM fx_rates_usd
UNION ALL
SELECT 'per_usd', concat('USD', iso_currency), rate_date, exch_rate_per_usd FROM fx_rates_usd
