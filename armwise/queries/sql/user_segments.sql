-- uses: latest_snapshot
SELECT user_id, dimension, coalesce(nullif(lowered, ''), 'unknown') AS segment
FROM (
    SELECT user_id, unnest(['country', 'platform']) AS dimension,
        translate(
            trim(unnest([country, platform]), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS lowered
    FROM (
        FROM latest_snapshot
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_date, file_name) = 1
    )
)
