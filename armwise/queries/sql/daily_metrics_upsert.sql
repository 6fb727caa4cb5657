-- uses: user_metrics
SELECT * FROM user_metrics
