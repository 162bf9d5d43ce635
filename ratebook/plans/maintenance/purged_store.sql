WITH codes AS (
    SELECT unnest(['BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999']) AS code
),
tickers AS (
    SELECT unnest([code, code || 'USD', 'USD' || code]) AS ticker FROM codes
)
SELECT * FROM indx_index_data
WHERE granularity_item_id NOT IN (
    SELECT id FROM indx_granularity_item
    WHERE granularity_level_id = 58 AND granularity1 IN (SELECT ticker FROM tickers)
)
