SELECT account_type, accountId, bank_acc_id, min(create_ts) AS ac_ts,
    min(link_ts) AS first_link_ts, count(DISTINCT link_seq) AS n_links
FROM matches GROUP BY ALL
