SELECT installments, count(*) AS transactions,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100 AS avg_ticket,
    round(100 * avg(cumulative_default), 2) AS cumulative_default_pct,
    round(fsum(cents * margin) / count(cents)) / 100 AS avg_expected_profit,
    round(100 * fsum(cents * margin) / nullif(sum(cents), 0), 2) AS effective_margin_pct
FROM scored
GROUP BY ALL
