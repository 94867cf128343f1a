WITH places AS (
    SELECT city_id, state_id, count(*) AS n FROM purchases WHERE city_id <> -1 AND state_id <> -1 GROUP BY ALL
)
SELECT city_id, count(*) AS states, first(state_id ORDER BY n DESC, state_id) AS usual_state,
    sum(n)::BIGINT AS transactions, (sum(n) - max(n))::BIGINT AS in_other_states
FROM places
GROUP BY city_id
HAVING count(*) > 1
