SELECT category, count(*) AS count FROM purchases GROUP BY ALL
