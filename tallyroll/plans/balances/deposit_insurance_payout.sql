WITH balances AS (
    SELECT account_type, bank_acc_id, last(value ORDER BY ts, seq) AS balance
    FROM savings_transactions GROUP BY ALL
),
shares AS (
    SELECT accountId, bank_acc_id, count(*) OVER (PARTITION BY bank_acc_id) AS n_owners,
        (balance + n_owners - row_number() OVER (PARTITION BY bank_acc_id ORDER BY accountId))
            // n_owners AS share
    FROM balances JOIN owners USING (account_type, bank_acc_id) WHERE balance > 0
),
claims AS (
    SELECT *, sum(share) OVER (PARTITION BY accountId ORDER BY share DESC, bank_acc_id) AS claimed
    FROM shares
)
SELECT accountId, bank_acc_id, n_owners, share,
    (least(claimed, 2000000) - least(claimed - share, 2000000))::BIGINT AS insured,
    share - insured AS uninsured
FROM claims
