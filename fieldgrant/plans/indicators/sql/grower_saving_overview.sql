WITH $balances
SELECT count(*) AS growers, coalesce(sum(b.grants), 0)::BIGINT AS grants,
    coalesce(sum(b.received), 0) AS received, avg(b.grants) AS grants_per_grower,
    avg(b.received) AS mean_received, avg(cost - b.received) AS mean_net_cost,
    count(*) FILTER (b.received >= cost) AS fully_covered,
    first(beneficiario_id ORDER BY covered DESC, b.received DESC, beneficiario_id) AS best_saver_id,
    max(100 * b.received / cost) AS best_saving_pct
FROM balances b
