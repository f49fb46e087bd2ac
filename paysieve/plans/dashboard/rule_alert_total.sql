-- uses: structuring_alerts
SELECT count(*) AS total_alerts FROM structuring_alerts
