WITH spells AS (
    SELECT * FROM card_writes WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY bank_acc_id ORDER BY ts, seq)
),
moves AS (
    SELECT bank_acc_id, status AS from_status, lead(status) OVER own AS to_status,
        lead(ts) OVER own - ts AS stay
    FROM spells WINDOW own AS (PARTITION BY bank_acc_id ORDER BY ts, seq)
)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT bank_acc_id) AS n_cards,
    avg(stay) / 86400000 AS mean_stay_days,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves WHERE to_status IS NOT NULL GROUP BY from_status, to_status
