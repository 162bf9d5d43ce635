SELECT * FROM fx_rates_usd
UNION ALL
SELECT iso_currency, rate_date, exch_rate_usd, exch_rate_per_usd FROM fx_rate_feed
