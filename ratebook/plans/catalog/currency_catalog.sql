SELECT 58::BIGINT AS granularity_level_id, iso_currency AS granularity1,
       NULL::VARCHAR AS granularity2, currency_desc AS description, NULL::VARCHAR AS shapefile
FROM iso_currency_map
WHERE active = 1
  AND iso_currency NOT IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', '999')
