"""Example cases for the history, balance and activity jobs."""

from datetime import date

from tallyroll.functions.time import DAY_MS, midnight_ms
from tallyroll.sources.feeds import ACCOUNTS, CARDS, SAVINGS
from tests.examples import example

DAYS = [date(1970, 1, day) for day in (1, 2, 3)]


@example("instrument_history", "version valid_from valid_to value status")
def a_record_that_alters_nothing_makes_no_version(bank):
    bank.create(CARDS, "c", 1, credit_used=5, status="PENDING")
    bank.change(CARDS, "c", 2, 5)
    bank.update(CARDS, "c", 3, status="")
    bank.change(CARDS, "c", 3, 6)
    return [(1, 1, 3, 5, "PENDING"), (2, 3, 3, 5, ""), (3, 3, None, 6, "")]


@example("field_change_audit", "ts field old_value new_value")
def case_is_an_edit_and_a_rate_must_be_finite(bank):
    bank.create(ACCOUNTS, "ida", 1, email="i@x.example")
    bank.update(ACCOUNTS, "ida", 2, email="I@x.example", card_id="")
    bank.create(SAVINGS, "s", 3, interest_rate_percent=1.5)
    for ts, rate in ((4, float("nan")), (5, 1.5), (6, 2.03125)):
        bank.update(SAVINGS, "s", ts, interest_rate_percent=rate, balance=ts)
    return [
        (2, "card_id", None, ""),
        (2, "email", "i@x.example", "I@x.example"),
        (6, "interest_rate_percent", "1.5000", "2.0313"),
    ]


@example("account_timeline", "ts name card_feed_id credit_used")
def a_card_shows_only_while_it_is_linked(bank):
    bank.create(ACCOUNTS, "ida", 1, name="Ida")
    bank.create(CARDS, "b", 0, card_id="C")
    bank.create(CARDS, "a", 99, card_id="C")
    bank.link("ida", CARDS, "C", 3)
    bank.link("ida", CARDS, "", 5)
    for ts in (2, 4, 4, 6):
        bank.charge("a", ts, 10)
    linked_rows = [(3, "Ida", "a", 10), (4, "Ida", "a", 30)]
    return [(1, "Ida", None, None), *linked_rows, (5, "Ida", None, None)]


@example(
    "warehouse_star_load",
    "transaction_time account_version name instrument_version status",
)
def a_version_is_in_force_from_its_very_instant(bank):
    bank.open(CARDS, "c", "ida", ts=0)
    bank.charge("c", 1, 5)
    bank.charge("c", 2, 0)
    for status in ("PENDING", "PENDING", "ACTIVE"):
        bank.update(CARDS, "c", 2, status=status)
    bank.create(ACCOUNTS, "ida", 2, name="Ida")
    bank.create(ACCOUNTS, "ida", 3, name="Ida B")
    return [(1, 0, None, 0, None), (2, 1, "Ida", 2, "ACTIVE")]


@example("daily_savings_balances", "day closing_balance lowest_balance n_changes")
def the_lowest_balance_includes_what_is_brought_forward(bank):
    for ts, balance in ((0, 3), (DAY_MS - 1, 8), (2 * DAY_MS, 20)):
        bank.change(SAVINGS, "s", ts, balance)
    return [(DAYS[0], 8, 3, 2), (DAYS[1], 8, 8, 0), (DAYS[2], 20, 8, 1)]


@example(
    "holdings_as_of",
    "accountId n_cards n_savings card_total savings_total net net_as_known",
)
def the_closing_instant_itself_is_excluded(bank):
    cutoff_ts = midnight_ms("2024-10-01")
    bank.open(SAVINGS, "s", "ida")
    bank.open(CARDS, "c", "ida")
    bank.link("joe", SAVINGS, "S", landed=cutoff_ts)
    bank.link("kim", SAVINGS, "S", cutoff_ts)
    bank.change(SAVINGS, "s", cutoff_ts - 1, 100)
    bank.change(SAVINGS, "s", cutoff_ts, 999)
    bank.change(CARDS, "c", cutoff_ts - 1, 30, landed=cutoff_ts)
    return [("ida", 1, 1, 30, 100, 70, 100), ("joe", 0, 1, 0, 100, 100, 0)]


@example(
    "daily_bank_position",
    "day deposits overdrafts n_overdrawn card_debt n_cards_in_debt",
)
def a_card_in_credit_is_no_debt(bank):
    bank.change(SAVINGS, "s", 0, 50)
    bank.change(SAVINGS, "t", 0, -5)
    bank.change(CARDS, "c", DAY_MS - 1, 7)
    bank.change(SAVINGS, "s", 2 * DAY_MS, -1)
    bank.change(CARDS, "c", 2 * DAY_MS, -7)
    return [
        (DAYS[0], 50, 5, 1, 7, 1),
        (DAYS[1], 50, 5, 1, 7, 1),
        (DAYS[2], 0, 6, 2, 0, 0),
    ]


@example("account_net_position", "ts savings_total card_total net drawdown")
def a_repayment_leaves_the_net_position_alone(bank):
    bank.open(SAVINGS, "s", "ida")
    bank.open(CARDS, "c", "ida")
    bank.charge("c", 1, 10)
    bank.move(SAVINGS, "s", 2, 100)
    bank.charge("c", 3, 30)
    bank.move(SAVINGS, "s", 4, -40)
    bank.charge("c", 4, -40)
    return [
        (1, 0, 10, -10, 0),
        (2, 100, 10, 90, 0),
        (3, 100, 40, 60, 30),
        (4, 60, 0, 60, 30),
    ]


@example("deposit_concentration", "band n_instruments total_balance cumulative_share")
def few_accounts_leave_bands_empty(bank):
    for savings_id, balance in zip("abcde", (20, 60, 20, 0, -5)):
        bank.values(SAVINGS, savings_id, 1_000, balance)
    return [(1, 1, 60, 0.6), (34, 1, 20, 0.8), (67, 1, 20, 1.0)]


@example(
    "deposit_insurance_payout", "accountId bank_acc_id n_owners share insured uninsured"
)
def the_odd_unit_goes_to_the_first_owner_and_the_largest_share_is_covered_first(bank):
    bank.open(SAVINGS, "joint", "ida", "Joe")
    bank.open(SAVINGS, "own", "ida")
    for savings_id, balance in (
        ("joint", 1_000_001),
        ("own", 1_600_000),
        ("nobody's", 5),
    ):
        bank.change(SAVINGS, savings_id, 1, balance)
    return [
        ("Joe", "joint", 2, 500_001, 500_001, 0),
        ("ida", "joint", 2, 500_000, 400_000, 100_000),
        ("ida", "own", 1, 1_600_000, 1_600_000, 0),
    ]


@example("savings_interest_accrual", "month average_balance interest")
def ten_days_each_at_one_percent_at_two_and_overdrawn(bank):
    bank.create(SAVINGS, "s", 0, interest_rate_percent=1.0)
    bank.change(SAVINGS, "s", midnight_ms("2024-04-01"), 36_500)
    bank.update(SAVINGS, "s", midnight_ms("2024-04-11"), interest_rate_percent=2.0)
    bank.change(SAVINGS, "s", midnight_ms("2024-04-21"), -13_000)
    return [("2024-04", 20_000.0, 30.0)]


@example("rate_change_response", "old_rate new_rate flow_before flow_after")
def both_windows_include_their_start_only(bank):
    for ts, rate in ((0, 1.0), (1, 1.0), (40 * DAY_MS, 2.0)):
        bank.update(SAVINGS, "s", ts, interest_rate_percent=rate)
    for day, amount in ((10, 1), (40, 4), (70, 16)):
        bank.move(SAVINGS, "s", day * DAY_MS - 1, amount)
        bank.move(SAVINGS, "s", day * DAY_MS, 2 * amount)
    return [(1.0, 2.0, 2 + 4, 8 + 16)]


@example(
    "ledger_rollup", "account_type period n_transactions n_accounts increases decreases"
)
def accounts_do_not_add_up_across_types(bank):
    bank.open(CARDS, "c", "ida", "joe")
    bank.open(SAVINGS, "s", "ida")
    bank.charge("c", 0, 5)
    bank.move(SAVINGS, "s", DAY_MS, -3)
    cards = (2, 2, 10, 0)
    savings = (1, 1, 0, 3)
    totals = (3, 2, 10, 3)
    return [
        ("all", "1970-01", *totals),
        ("all", "1970-01-01", *cards),
        ("all", "1970-01-02", *savings),
        ("all", "all", *totals),
        *(
            ("credit_card", period, *cards)
            for period in ("1970-01", "1970-01-01", "all")
        ),
        *(
            ("saving_account", period, *savings)
            for period in ("1970-01", "1970-01-02", "all")
        ),
    ]


@example("recurring_payments", "amount first_month last_month n_months usual_day")
def a_month_with_two_payments_ends_the_run(bank):
    for day in "01-09 02-07 03-08 04-01 04-02 05-01 06-01".split():
        bank.move(SAVINGS, "s", midnight_ms(f"2024-{day}"), -50)
    return [(-50, "2024-01", "2024-03", 3, 7)]


@example("dormant_periods", "silent_from idle_days woke_ts woke_amount")
def exactly_90_days_are_dormant_and_a_zero_amount_wakes_nothing(bank):
    for ts, amount in ((0, 5), (DAY_MS, 0), (90 * DAY_MS, -2), (180 * DAY_MS - 1, 1)):
        bank.charge("c", ts, amount)
    bank.add(CARDS, "other", "d", 280 * DAY_MS)
    return [(0, 90, 90 * DAY_MS, -2), (180 * DAY_MS - 1, 100, None, None)]
