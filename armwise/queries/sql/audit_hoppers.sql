-- uses: discover_experiments, arm_codes
SELECT experiment,
    count(*) FILTER (codes IN ([0], [1])) AS n_stable,
    count(*) FILTER (codes IN ([0, 1], [-1, 0, 1])) AS n_switched,
    count(*) FILTER (codes IN ([-1, 0], [-1, 1])) AS n_partly_assigned,
    count(*) FILTER (codes = [-1]) AS n_never_assigned
FROM discover_experiments LEFT JOIN (
    SELECT experiment, user_id, list_sort(list(DISTINCT arm)) AS codes FROM arm_codes GROUP BY ALL
) USING (experiment)
GROUP BY experiment
