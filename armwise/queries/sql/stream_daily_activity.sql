-- uses: join_activity_corrected
SELECT * FROM join_activity_corrected
