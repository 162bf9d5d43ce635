SELECT iso_currency, currency_desc FROM iso_currency_map
WHERE active = 1
  AND iso_currency NOT IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999')
