WITH pairs AS (
    SELECT 'to_usd' AS direction, iso_currency || 'USD' AS ticker, exch_rate_usd AS rate, *
    FROM fx_rates_usd
    UNION ALL
    SELECT 'per_usd', 'USD' || iso_currency, exch_rate_per_usd, * FROM fx_rates_usd
),
observations AS (
    SELECT 4884::BIGINT AS index_id, item.id AS granularity_item_id,
           rate_date AS data_timestamp, rate AS data_value
    FROM pairs
    JOIN indx_granularity_item item ON granularity1 = ticker AND granularity_level_id = 58
)
SELECT * FROM observations
