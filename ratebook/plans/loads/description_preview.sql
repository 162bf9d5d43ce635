WITH history AS (
    SELECT 4789::BIGINT AS index_id, item.id AS granularity_item_id,
           rate_date AS data_timestamp, exch_rate_usd AS data_value
    FROM iso_currency_map
    JOIN indx_granularity_item item
      ON lower(rtrim(description, ' ')) = lower(rtrim(currency_desc, ' '))
    JOIN fx_rates_usd USING (iso_currency)
    WHERE active = 1 AND granularity_level_id = 58
      AND iso_currency NOT IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', '999')
)
SELECT data_timestamp, data_value, granularity_item_id, index_id FROM history
ORDER BY granularity_item_id DESC, data_timestamp DESC NULLS LAST, data_value DESC NULLS LAST
LIMIT 1000
