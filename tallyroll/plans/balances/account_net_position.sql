WITH totals AS (
    SELECT DISTINCT accountId, ts, (sum(balance_diff) OVER own)::BIGINT AS savings_total,
        (sum(card_used_diff) OVER own)::BIGINT AS card_total, savings_total - card_total AS net
    FROM ledger WINDOW own AS (PARTITION BY accountId ORDER BY ts)
)
SELECT *, max(net) OVER (PARTITION BY accountId ORDER BY ts) - net AS drawdown FROM totals
