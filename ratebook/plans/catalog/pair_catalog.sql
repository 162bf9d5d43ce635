WITH currencies AS (
    SELECT iso_currency, currency_desc FROM iso_currency_map
    WHERE active = 1
      AND iso_currency NOT IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999')
),
proposed AS (
    SELECT iso_currency || 'USD' AS granularity1, concat(currency_desc, ' to USD') AS description,
           1 AS preference
    FROM currencies
    UNION ALL
    SELECT 'USD' || iso_currency, concat('USD to ', currency_desc), 2 FROM currencies
)
SELECT 58::BIGINT AS granularity_level_id, granularity1, NULL::VARCHAR AS granularity2,
       description, NULL::VARCHAR AS shapefile
FROM proposed
