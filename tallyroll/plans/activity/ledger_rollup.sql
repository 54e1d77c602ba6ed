SELECT coalesce(account_type, 'all') AS account_type,
    coalesce(day::VARCHAR, month, 'all') AS period, count(*) AS n_transactions,
    count(DISTINCT accountId) AS n_accounts, sum(greatest(amount, 0))::BIGINT AS increases,
    sum(greatest(-amount, 0))::BIGINT AS decreases
FROM ledger
GROUP BY ROLLUP (ledger.account_type), GROUPING SETS ((day), (month), ()) HAVING count(*) > 0
