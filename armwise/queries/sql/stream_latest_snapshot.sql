-- uses: latest_snapshot
SELECT * EXCLUDE (country, platform) FROM latest_snapshot
