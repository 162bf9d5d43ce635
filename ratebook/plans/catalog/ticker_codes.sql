SELECT id, granularity1, left(granularity1, 3) AS code
FROM indx_granularity_item
WHERE regexp_matches(granularity1, '^[A-Z]{3}')
