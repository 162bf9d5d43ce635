SELECT * FROM fx_rates_usd WHERE iso_currency = 'CAD'
