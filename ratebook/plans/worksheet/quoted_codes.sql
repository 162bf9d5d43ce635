SELECT DISTINCT iso_currency FROM fx_rates_usd
