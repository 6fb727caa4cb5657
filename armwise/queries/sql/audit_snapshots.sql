-- uses: snapshot_objects, snapshot_arms, latest_snapshot
SELECT file_name, count(*) AS n_rows,
    count(*) FILTER (fate = 'unreadable') AS n_unreadable,
    count(*) FILTER (fate = 'not enrolled') AS n_not_enrolled,
    count(*) FILTER (fate = 'no user') AS n_no_user,
    count(*) FILTER (fate = 'superseded') AS n_superseded,
    count(*) FILTER (fate = 'kept') AS n_kept,
    max(user_rows) AS max_user_rows
FROM (
    SELECT file_name, count(user_id) OVER (PARTITION BY file_name, user_id) AS user_rows,
        CASE
            WHEN object IS NULL THEN 'unreadable'
            WHEN (file_name, line_no) NOT IN (SELECT file_name, line_no FROM snapshot_arms)
                THEN 'not enrolled'
            WHEN user_id IS NULL THEN 'no user'
            WHEN (file_name, line_no) IN (SELECT file_name, line_no FROM latest_snapshot)
                THEN 'kept'
            ELSE 'superseded'
        END AS fate
    FROM snapshot_objects
)
GROUP BY file_name
