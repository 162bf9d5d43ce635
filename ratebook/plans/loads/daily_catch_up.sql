WITH messages AS (
    SELECT DISTINCT * FROM fx_rate_feed
),
publishable AS (
    SELECT * FROM messages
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
           rate_date AS data_timestamp, rate AS data_value, sent_at::DATE AS run_date
    FROM pairs
    JOIN indx_granularity_item item ON granularity1 = ticker AND granularity_level_id = 58
),
marks AS (
    SELECT run_date,
           greatest(DATE '1960-01-01',
                    (SELECT max(data_timestamp) FROM observations
                     WHERE observations.run_date < runs.run_date)) AS mark_before,
           greatest(DATE '1960-01-01',
                    (SELECT max(data_timestamp) FROM observations
                     WHERE observations.run_date <= runs.run_date)) AS mark_after
    FROM (SELECT DISTINCT sent_at::DATE AS run_date FROM messages) runs
)
SELECT run_date, mark_before, mark_after,
       count(*) FILTER (data_timestamp > mark_before) AS appended,
       count(*) FILTER (data_timestamp <= mark_before) AS skipped
FROM marks LEFT JOIN observations USING (run_date)
GROUP BY run_date, mark_before, mark_after
