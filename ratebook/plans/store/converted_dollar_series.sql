WITH current_rows AS (
    SELECT * FROM indx_index_data
    WHERE data_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY index_id, granularity_item_id, data_timestamp
        ORDER BY createdate DESC, data_value DESC NULLS LAST
    ) = 1
),
daily_rates AS (
    SELECT rate_date, max(exch_rate_per_usd) AS rate FROM fx_rates_usd
    WHERE iso_currency = 'CAD' AND rate_date IS NOT NULL AND exch_rate_per_usd > 0
    GROUP BY rate_date
)
SELECT index_id, granularity_item_id, data_timestamp, data_value, rate_date,
       data_value * rate AS converted_value
FROM current_rows ASOF LEFT JOIN daily_rates ON data_timestamp >= rate_date
WHERE index_id IN (SELECT id FROM indx_index_definition WHERE unit_type = 'USD')
