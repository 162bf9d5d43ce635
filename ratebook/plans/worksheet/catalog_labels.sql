SELECT id AS granularity_item_id, granularity1, description FROM indx_granularity_item
