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
    SELECT index_id, granularity_item_id, data_timestamp, max(data_value) AS data_value
    FROM observations
    GROUP BY ALL
)
SELECT quoted.*
FROM quoted JOIN current_rows USING (index_id, granularity_item_id, data_timestamp)
WHERE quoted.data_value IS DISTINCT FROM current_rows.data_value
