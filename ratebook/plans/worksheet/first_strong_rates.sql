SELECT * FROM fx_rates_usd
WHERE exch_rate_usd > 1
  AND iso_currency NOT IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999')
ORDER BY rate_date NULLS FIRST, exch_rate_usd DESC NULLS LAST,
         iso_currency NULLS FIRST, exch_rate_per_usd DESC NULLS LAST
LIMIT 1000
