WITH publishable AS (
    SELECT * FROM fx_rates_usd
    WHERE iso_currency NOT IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999')
),
pairs AS (
    SELECT 'to_usd' AS direction, iso_currency || 'USD' AS ticker, exch_rate_usd AS rate, *
    FROM publishable
    UNION ALL
    SELECT 'per_usd', 'USD' || iso_currency, exch_rate_per_usd, * FROM publishable
),
observations AS (
    SELECT 4884::BIGINT AS index_id, item.id AS granularity_item_id,
           rate_date AS data_timestamp, rate AS data_value
    FROM pairs
    JOIN indx_granularity_item item ON granularity1 = ticker AND granularity_level_id = 58
),
current_rows AS (
    SELECT * FROM indx_index_data
    WHERE data_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY index_id, granularity_item_id, data_timestamp
        ORDER BY createdate DESC, data_value DESC NULLS LAST
    ) = 1
),
quoted AS (
    SELECT granularity_item_id, data_timestamp, max(data_value) AS source_value, true AS is_quoted
    FROM observations WHERE data_timestamp IS NOT NULL
    GROUP BY ALL
),
stored AS (
    SELECT granularity_item_id, data_timestamp, data_value AS stored_value, true AS is_stored
    FROM current_rows WHERE index_id = 4884
)
SELECT granularity_item_id, data_timestamp,
       CASE WHEN is_stored IS NULL THEN 'missing'
            WHEN is_quoted IS NULL THEN 'extra'
            ELSE 'different'
       END AS status,
       source_value, stored_value
FROM quoted FULL JOIN stored USING (granularity_item_id, data_timestamp)
WHERE is_stored IS NULL OR is_quoted IS NULL OR source_value IS DISTINCT FROM stored_value
