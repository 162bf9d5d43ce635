SELECT * FROM fx_rates_usd
WHERE exch_rate_usd > 1
  AND iso_currency NOT IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999')
  AND rate_date > DATE '2000-01-01'
