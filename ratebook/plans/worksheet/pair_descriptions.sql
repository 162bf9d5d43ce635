SELECT iso_currency, concat(currency_desc, ' to USD') AS to_usd,
       concat('USD to ', currency_desc) AS per_usd
FROM iso_currency_map
