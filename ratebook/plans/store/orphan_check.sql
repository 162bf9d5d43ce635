WITH series AS (
    SELECT index_id, granularity_item_id, definition.id IS NULL AS no_index,
           item.id IS NULL AS no_item, item.id IS NOT NULL AND level.id IS NULL AS no_level,
           count(*) AS row_count
    FROM indx_index_data
    LEFT JOIN indx_index_definition definition ON definition.id = index_id
    LEFT JOIN indx_granularity_item item ON item.id = granularity_item_id
    LEFT JOIN indx_granularity_levels level ON level.id = granularity_level_id
    GROUP BY ALL
)
SELECT * FROM series WHERE no_index OR no_item OR no_level
