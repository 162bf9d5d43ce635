SELECT message_id, origin,
       CASE WHEN lower(origin) IN ('s', 'src', 'source') THEN 'source'
            WHEN lower(origin) IN ('t', 'tgt', 'target') THEN 'target'
            WHEN lower(origin) IN ('w', 'wh', 'ware', 'warehouse') THEN 'warehouse'
       END AS origin_label
FROM fx_rate_feed
