WITH RECURSIVE priced AS (SELECT subsector_id, cents FROM cleaned WHERE cents IS NOT NULL),
passes AS (
    SELECT subsector_id, 0 AS rounds, count(*) AS amounts, count(*) AS kept, avg(cents) AS mean,
        4 * stddev_samp(cents) AS reach, min(cents) AS lowest, max(cents) AS highest
    FROM priced
    GROUP BY subsector_id
    UNION ALL
    SELECT p.subsector_id, rounds + 1, amounts, count(*), avg(cents), 4 * stddev_samp(cents), min(cents), max(cents)
    FROM passes p JOIN priced ON p.subsector_id IS NOT DISTINCT FROM priced.subsector_id
    WHERE greatest(highest - mean, mean - lowest) > reach
        AND cents BETWEEN lowest AND highest AND abs(cents - mean) <= reach
    GROUP BY p.subsector_id, rounds, amounts
)
SELECT subsector_id, rounds, kept, amounts - kept AS removed, mean / 100 AS mean_amount, lowest / 100 AS lowest,
    highest / 100 AS highest
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY subsector_id)
