WITH publishable AS (
    SELECT * FROM fx_rates_usd
    WHERE iso_currency NOT IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999')
)
SELECT iso_currency, nullif(currency_desc, '') AS currency_description
FROM iso_currency_map
WHERE iso_currency IN (SELECT iso_currency FROM publishable)
  AND iso_currency || 'USD' IN (
      SELECT granularity1 FROM indx_granularity_item WHERE granularity_level_id = 58
  )
