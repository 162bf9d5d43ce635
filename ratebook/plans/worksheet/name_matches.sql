SELECT iso_currency, id AS granularity_item_id
FROM iso_currency_map
JOIN indx_granularity_item ON lower(rtrim(description, ' ')) = lower(rtrim(currency_desc, ' '))
WHERE granularity_level_id = 58
