SELECT * FROM fx_rates_usd
ORDER BY rate_date DESC NULLS LAST, iso_currency NULLS LAST,
         exch_rate_usd DESC NULLS LAST, exch_rate_per_usd DESC NULLS LAST
LIMIT 1000
