SELECT x.iso_currency, x.rate_date,
       x.exch_rate_usd AS exch_rate_usd_x, x.exch_rate_per_usd AS exch_rate_per_usd_x, y.message_id,
       y.exch_rate_usd AS exch_rate_usd_y, y.exch_rate_per_usd AS exch_rate_per_usd_y
FROM fx_rates_usd x
JOIN fx_rate_feed y ON x.iso_currency IS NOT DISTINCT FROM y.iso_currency
                   AND x.rate_date IS NOT DISTINCT FROM y.rate_date
