SELECT *, concat(iso_currency, 'USD') AS to_usd, concat('USD', iso_currency) AS per_usd
FROM fx_rates_usd
