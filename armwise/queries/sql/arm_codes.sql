-- Every latest snapshot's arm in every experiment, -1 where it has none.
-- uses: latest_snapshot, discover_experiments, snapshot_arms
SELECT experiment, user_id, file_date, coalesce(arm, -1) AS arm
FROM (
    SELECT *, unnest((SELECT list(experiment) FROM discover_experiments)) AS experiment
    FROM latest_snapshot
)
LEFT JOIN snapshot_arms USING (file_name, line_no, experiment)
