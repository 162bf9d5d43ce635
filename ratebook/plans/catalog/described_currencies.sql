SELECT iso_currency, currency_desc FROM iso_currency_map
WHERE active = 1 AND currency_desc <> 'N/A'
