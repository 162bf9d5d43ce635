SELECT * FROM fx_rates_usd JOIN iso_currency_map USING (iso_currency)
