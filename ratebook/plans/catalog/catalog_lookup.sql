SELECT 'level' AS lookup, id AS granularity_item_id, granularity_level_id, granularity1, description
FROM indx_granularity_item WHERE granularity_level_id = 58
UNION ALL
SELECT 'id', id, granularity_level_id, granularity1, description
FROM indx_granularity_item WHERE id = 319971
