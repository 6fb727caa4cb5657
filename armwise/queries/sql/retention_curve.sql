-- uses: latest_snapshot, build_cohorts
SELECT experiment, arm, day_offset, count(*) AS n_eligible, count(visit.file_date) AS n_retained,
    n_retained / n_eligible AS retention
FROM (
    SELECT *, unnest(generate_series(1, last_day - first_day))::INT AS day_offset
    FROM (SELECT *, (SELECT max(file_date) FROM latest_snapshot) AS last_day FROM build_cohorts)
) AS member
LEFT JOIN (SELECT DISTINCT user_id, file_date FROM latest_snapshot) AS visit
    ON visit.user_id = member.user_id AND visit.file_date = first_day + day_offset
GROUP BY experiment, arm, day_offset
