WITH RECURSIVE nodes AS (
    SELECT id, count(*) OVER () AS n, id IN (SELECT payer_id FROM transfers) AS pays
    FROM (SELECT payer_id AS id FROM transfers UNION SELECT payee_id FROM transfers)
),
shares AS (
    SELECT payer_id, payee_id, amount / sum(amount) OVER (PARTITION BY payer_id) AS share
    FROM transfers
),
scores AS (
    SELECT 0 AS step, id, n, pays, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, id, n, pays,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(pays, 0, score)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT payee_id AS id, sum(score * share) AS received
        FROM scores JOIN shares ON payer_id = id GROUP BY payee_id
    ) USING (id)
    WHERE step < 20
)
SELECT id AS bank_acc_id, score FROM scores WHERE step = 20
