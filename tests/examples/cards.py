"""Example cases for the card debt, card lifecycle, fraud detection and alerting jobs."""

from tallyroll.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, midnight_ms
from tallyroll.sources.feeds import ACCOUNTS, CARDS, SAVINGS
from tests.examples import example


@example("over_limit_episodes", "start_ts end_ts n_changes peak_excess")
def exactly_at_the_limit_is_not_over_and_zero_is_a_limit(bank):
    bank.create(CARDS, "c", 2, monthly_limit=100)
    bank.create(CARDS, "c", 7, monthly_limit=0)
    for ts, value in ((1, 500), (3, 100), (4, 130), (5, 101), (6, 100), (8, 1)):
        bank.change(CARDS, "c", ts, value)
    return [(4, 6, 2, 30), (8, None, 1, 1)]


@example(
    "card_debt_aging",
    "debt days_0_29 days_30_59 days_60_89 days_90_plus oldest_unpaid_ts",
)
def repayments_clear_the_oldest_charges_first(bank):
    for ts, amount in (
        (0, 10),
        (10 * DAY_MS, 20),
        (10 * DAY_MS + 1, 40),
        (70 * DAY_MS, 80),
    ):
        bank.charge("c", ts, amount)
    bank.charge("c", 70 * DAY_MS + 1, 160)
    bank.charge("c", 100 * DAY_MS, -15)
    return [(295, 160, 80, 40, 15, 10 * DAY_MS)]


@example("card_repayments_from_savings", "ts card_feed_id paid savings_feed_id")
def a_withdrawal_pays_one_card_only(bank):
    bank.open(SAVINGS, "s", "ida")
    for card in "cd":
        bank.open(CARDS, card, "ida")
        bank.charge(card, 1, -30)
    bank.move(SAVINGS, "s", 1, -30)
    bank.charge("c", 2, -9)
    bank.move(SAVINGS, "s", 3, -9)
    return [(1, "c", 30, "s"), (1, "d", 30, None), (2, "c", 9, None)]


@example(
    "card_loss_provision", "bank_acc_id debt stage default_probability expected_loss"
)
def two_in_five_cards_roll_on_from_stage_zero_and_all_from_later_stages(bank):
    for card, first_month in (("silent", 1), ("late", 3), ("paying", 1)):
        bank.charge(card, midnight_ms(f"2024-0{first_month}-01"), 100)
    for month in (2, 3, 4):
        bank.charge("paying", midnight_ms(f"2024-0{month}-01"), -10)
    # To default within 12 monthly transitions, a card must leave stage 0 in the first 10.
    default_probability = 1 - 0.6**10
    paying_row = ("paying", 70, 0, default_probability, 70 * default_probability)
    return [("late", 100, 1, 1.0, 100.0), paying_row, ("silent", 100, 3, 1.0, 100.0)]


@example(
    "card_activation_funnel",
    "n_created n_activated n_used n_repaid median_activation_ms",
)
def a_stage_counts_only_from_the_one_before_it(bank):
    for card, activated_ts in (("early", 5), ("idle", 40), ("used", 20)):
        bank.create(CARDS, card, 10, status="PENDING")
        bank.charge(card, 15, -1)
        bank.charge(card, 20, 5)
        bank.update(CARDS, card, activated_ts, status="ACTIVE")
    return [(3, 2, 1, 0, 10)]


@example(
    "card_status_transitions",
    "from_status to_status n_transitions mean_stay_days share",
)
def a_repeated_status_continues_its_spell(bank):
    for day, status in (
        (0, "A"),
        (1, "A"),
        (3, "B"),
        (3, "A"),
        (4, "B"),
        (6, "A"),
        (7, "a"),
    ):
        bank.update(CARDS, "c", day * DAY_MS, status=status)
    return [
        ("A", "B", 2, 2.0, 2 / 3),
        ("A", "a", 1, 1.0, 1 / 3),
        ("B", "A", 2, 1.0, 1.0),
    ]


@example("inactive_card_charges", "ts amount status status_ts")
def a_charge_sees_the_status_in_its_own_record(bank):
    bank.charge("c", 1, 5)
    bank.update(CARDS, "c", 2, credit_used=9, status="ACTIVE")
    bank.charge("c", 3, 1)
    bank.update(CARDS, "c", 3, status="active")
    bank.charge("c", 4, -2)
    bank.charge("c", 5, 7)
    return [(1, 5, None, None), (5, 7, "active", 3)]


@example("card_spend_velocity", "amount n_1h n_24h total_24h total_30d")
def a_span_excludes_its_start_and_includes_ties(bank):
    for ts, amount in ((0, 1), (HOUR_MS, 2), (HOUR_MS, 4), (HOUR_MS, -5), (DAY_MS, 8)):
        bank.charge("c", ts, amount)
    bank.charge("c", 30 * DAY_MS, 16)
    same_ts_rows = [(2, 2, 3, 7, 7), (4, 2, 3, 7, 7)]
    return [(1, 1, 1, 1, 1), *same_ts_rows, (8, 1, 3, 14, 15), (16, 1, 1, 16, 30)]


@example("unusual_charges", "amount usual_amount n_history")
def exactly_ten_times_the_median_is_not_unusual(bank):
    for ts, amount in enumerate([*[10] * 9, 5_000, 100, 101]):
        bank.charge("c", ts, amount)
    return [(101, 10, 11)]


@example("reversed_and_double_charges", "bank_acc_id kind gap_ms")
def both_time_limits_are_inclusive(bank):
    for card, max_gap_ms, amount in (
        ("a", 2 * MINUTE_MS, 50),
        ("b", 720 * HOUR_MS, -50),
    ):
        for card_feed_id, gap_ms in (
            (card, max_gap_ms),
            (f"{card} too late", max_gap_ms + 1),
        ):
            bank.charge(card_feed_id, 0, 50)
            bank.charge(card_feed_id, 1, 7)
            bank.charge(card_feed_id, gap_ms, amount)
    return [("a", "double", 2 * MINUTE_MS), ("b", "reversed", 720 * HOUR_MS)]


@example(
    "contact_change_withdrawals",
    "accountId ts amount n_contact_updates last_contact_ts",
)
def an_update_counts_from_its_instant_for_exactly_48_hours(bank):
    bank.open(SAVINGS, "s", "ida", "joe")
    bank.update(ACCOUNTS, "ida", 0, email="")
    bank.update(ACCOUNTS, "ida", 1, phone_number="555")
    bank.update(ACCOUNTS, "ida", 9, address="1 Mill Lane")
    cutoff_ts = 48 * HOUR_MS + 1
    for ts, amount in (
        (1, -50_000),
        (2, -49_999),
        (cutoff_ts, -60_000),
        (cutoff_ts + 1, -70_000),
    ):
        bank.move(SAVINGS, "s", ts, amount)
    return [("ida", 1, -50_000, 2, 1), ("ida", cutoff_ts, -60_000, 1, 1)]


@example("stream_velocity_alerts", "bank_acc_id window_start n_changes value_range")
def a_window_excludes_its_end(bank):
    for card, last_ts in (("in", 10 * MINUTE_MS - 1), ("out", 10 * MINUTE_MS)):
        for ts in [*range(7), last_ts]:
            bank.logs[CARDS].append(bank.charge(card, ts, 3))
    return [("in", 0, 8, 21)]


@example("stream_activation_timeouts", "bank_acc_id deadline_ts activated_ts")
def an_activation_on_the_deadline_is_in_time(bank):
    deadline_ts = 1 + 7 * DAY_MS
    for card, activated_ts in (
        ("before", 0),
        ("in time", deadline_ts),
        ("late", deadline_ts + 1),
    ):
        bank.create(CARDS, card, 1, status="PENDING")
        bank.update(CARDS, card, activated_ts, status="ACTIVE")
    bank.create(CARDS, "not due", 2, status="PENDING")
    return [("before", deadline_ts, None), ("late", deadline_ts, deadline_ts + 1)]


@example("stream_link_resolution", "link_ts bank_acc_id create_ts")
def a_link_reaches_exactly_a_day_and_the_first_record_wins_a_tie(bank):
    bank.create(CARDS, "later", 2 * DAY_MS, card_id="C")
    bank.create(CARDS, "earlier", 0, card_id="C")
    for ts in (DAY_MS - 1, DAY_MS, 3 * DAY_MS + 1):
        bank.link("ida", CARDS, "C", ts)
    return [
        (DAY_MS - 1, "earlier", 0),
        (DAY_MS, "later", 2 * DAY_MS),
        (3 * DAY_MS + 1, None, None),
    ]
