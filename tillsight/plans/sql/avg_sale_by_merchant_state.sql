SELECT merchant, state_id,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100 AS average_amount
FROM sales
GROUP BY ALL
