SELECT * FROM fx_rates_usd WHERE exch_rate_usd > 1
