WITH mark AS (
    SELECT coalesce(max(data_timestamp), DATE '1960-01-01') AS day
    FROM indx_index_data WHERE index_id = 4884
),
quotes AS (
    SELECT iso_currency, rate_date, unnest([iso_currency || 'USD', 'USD' || iso_currency]) AS ticker
    FROM fx_rates_usd
),
matched AS (
    SELECT *, (SELECT count(*) FROM indx_granularity_item
               WHERE granularity1 = ticker AND granularity_level_id = 58) AS matches
    FROM quotes
),
classified AS (
    SELECT *,
           CASE WHEN iso_currency IS NULL THEN 'no_code'
                WHEN iso_currency
                     IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999')
                     THEN 'excluded'
                WHEN rate_date IS NULL THEN 'no_date'
                WHEN rate_date <= (SELECT day FROM mark) THEN 'not_new'
                WHEN matches = 0 THEN 'unmatched'
                ELSE 'loaded'
           END AS fate
    FROM matched
)
SELECT iso_currency, fate, count(*) AS quotes,
       sum(CASE WHEN fate = 'loaded' THEN matches ELSE 0 END)::BIGINT AS observations
FROM classified
GROUP BY iso_currency, fate
