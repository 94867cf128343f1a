SELECT hour, count(*) AS count FROM cleaned GROUP BY ALL
