WITH typed AS (
    SELECT CASE WHEN regexp_full_match(index_id, ' *[0-9]{1,18} *')
                THEN try_cast(index_id AS BIGINT) END AS index_id,
           CASE WHEN regexp_full_match(granularity_item_id, ' *[0-9]{1,18} *')
                THEN try_cast(granularity_item_id AS BIGINT) END AS granularity_item_id,
           data_timestamp,
           CASE WHEN regexp_full_match(trim(data_value, ' '),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(data_value AS DOUBLE))
                THEN try_cast(data_value AS DOUBLE) END AS data_value,
           staged.index_id AS index_id_text,
           staged.granularity_item_id AS granularity_item_id_text,
           staged.data_value AS data_value_text
    FROM staged_index_data staged
)
SELECT * FROM typed
