SELECT iso_currency, iso_currency || 'USD' AS to_usd, 'USD' || iso_currency AS per_usd
FROM iso_currency_map
