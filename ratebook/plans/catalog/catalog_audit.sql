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
),
expected AS (
    SELECT granularity1, list(description) AS descriptions FROM proposed GROUP BY granularity1
),
entered AS (
    SELECT granularity1, count(*) AS items, min(description) AS description
    FROM indx_granularity_item
    WHERE granularity_level_id = 58 AND granularity1 IS NOT NULL
    GROUP BY granularity1
)
SELECT granularity1,
       CASE WHEN items IS NULL THEN 'missing'
            WHEN descriptions IS NULL THEN 'unexpected'
            WHEN items > 1 THEN 'repeated'
            WHEN description IS NULL OR NOT list_contains(descriptions, description) THEN 'renamed'
       END AS problem,
       coalesce(items, 0) AS entries
FROM expected FULL JOIN entered USING (granularity1)
WHERE problem IS NOT NULL
