SELECT DISTINCT concat(iso_currency, 'USD') AS granularity1, rate_date, exch_rate_usd
FROM fx_rates_usd
