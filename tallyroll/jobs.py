"""Registry of jobs by name, used by the CLI and schedulers."""

from tallyroll.plans.activity import patterns, totals
from tallyroll.plans.balances import insurance, interest, positions, statements
from tallyroll.plans.cards import credit, lifecycle, provision
from tallyroll.plans.customers import identity
from tallyroll.plans.feeds import delivery, landing, pseudonyms, quality, retention
from tallyroll.plans.fraud import charges, takeover
from tallyroll.plans.history import current, timeline, versions, warehouse
from tallyroll.plans.ledger import controls, journal, publish, stages, upkeep, variants
from tallyroll.plans.models import anomalies, cards, segments
from tallyroll.plans.transfers import communities, flows, rings
from tallyroll.streaming import alerts, feeds, ledger, sessions

JOBS = {
    job.__name__: job
    for job in (
        publish.transaction_ledger,
        publish.ledger_from_files,
        publish.ledger_single_csv,
        publish.delivery_to_ledger,
        stages.account_links,
        stages.instrument_openings,
        stages.instrument_owners,
        stages.owned_changes,
        stages.ledger_detail,
        variants.ledger_from_opening,
        variants.ownership_periods,
        variants.ledger_by_ownership_period,
        upkeep.ledger_incremental_merge,
        upkeep.ledger_month_backfill,
        journal.ledger_correction_journal,
        controls.ledger_run_audit,
        controls.ledger_reconciliation,
        controls.ledger_audit_sample,
        landing.land_feeds,
        landing.feed_quarantine,
        landing.feed_schema_drift,
        delivery.logs_from_files,
        delivery.merge_feed_delivery,
        quality.record_rule_violations,
        quality.link_integrity,
        quality.same_time_conflicts,
        quality.late_record_profile,
        quality.approx_busiest_ids,
        retention.log_compaction,
        retention.erase_deleted_accounts,
        pseudonyms.pseudonymised_logs,
        versions.account_history,
        versions.instrument_history,
        versions.field_change_audit,
        current.account_state_upsert,
        timeline.account_timeline,
        warehouse.warehouse_star_load,
        statements.monthly_statements,
        statements.daily_savings_balances,
        positions.holdings_as_of,
        positions.daily_bank_position,
        positions.account_net_position,
        positions.deposit_concentration,
        insurance.deposit_insurance_payout,
        interest.savings_interest_accrual,
        interest.rate_change_response,
        credit.over_limit_episodes,
        credit.card_debt_aging,
        credit.card_repayments_from_savings,
        provision.card_loss_provision,
        lifecycle.card_activation_funnel,
        lifecycle.card_status_transitions,
        charges.inactive_card_charges,
        charges.card_spend_velocity,
        charges.unusual_charges,
        charges.reversed_and_double_charges,
        takeover.contact_change_withdrawals,
        totals.ledger_rollup,
        totals.largest_transactions,
        totals.approx_active_accounts,
        totals.approx_amount_quantiles,
        patterns.recurring_payments,
        patterns.dormant_periods,
        patterns.account_cohort_retention,
        flows.savings_transfers,
        flows.transfer_rank,
        flows.funds_trace,
        rings.transfer_rings,
        communities.transfer_communities,
        identity.account_households,
        identity.duplicate_customers,
        segments.account_segments,
        cards.card_closure_model,
        cards.card_spend_forecast,
        anomalies.transaction_anomaly_scores,
        feeds.stream_feed_landing,
        feeds.stream_hourly_activity,
        ledger.stream_ledger,
        ledger.stream_current_balances,
        ledger.stream_link_resolution,
        sessions.stream_card_sessions,
        alerts.stream_velocity_alerts,
        alerts.stream_overdraft_alerts,
        alerts.stream_activation_timeouts,
    )
}
