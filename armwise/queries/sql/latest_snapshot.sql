-- uses: snapshot_arms
SELECT file_name, user_id, file_date, line_no, ts, country, platform, arms
FROM user_snapshots JOIN (
    SELECT file_name, line_no, string_agg(experiment || '=' || arm, ',' ORDER BY experiment) AS arms
    FROM snapshot_arms
    GROUP BY ALL
) USING (file_name, line_no)
WHERE user_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY file_name, user_id ORDER BY ts DESC NULLS FIRST, line_no DESC
)
