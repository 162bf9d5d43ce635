SELECT * FROM iso_currency_map WHERE active = 1
