SELECT * FROM iso_currency_map WHERE currency_desc <> 'N/A'
