"""Example cases for ledger stages, variants and audit controls, and feed data quality checks."""

import hmac
from decimal import Decimal

from tallyroll.functions.time import HOUR_MS
from tallyroll.sources.feeds import ACCOUNTS, CARDS, SAVINGS
from tests.examples import example
from tests.support.bank import as_document


@example("account_links", "account_type ts instrument_key action")
def one_record_links_one_type_and_unlinks_the_other(bank):
    bank.logs[ACCOUNTS].append(
        bank.update(ACCOUNTS, "ida", 1, card_id="C", savings_account_id="")
    )
    bank.update(ACCOUNTS, "ida", 2, email="ida@x.example")
    return [("credit_card", 1, "C", "link"), ("saving_account", 1, "", "unlink")]


@example("instrument_openings", "bank_acc_id ts instrument_key")
def only_creates_with_a_key_open_an_instrument(bank):
    for ts, key in enumerate(["A", "", None, "B"]):
        bank.create(CARDS, "c", ts, card_id=key)
    bank.add(CARDS, "c", "r", 9, data={"card_id": "R"})
    return [("c", 0, "A"), ("c", 3, "B")]


@example("instrument_owners", "accountId bank_acc_id ac_ts first_link_ts n_links")
def links_to_two_keys_of_one_card_make_one_ownership(bank):
    for ts, key in ((1, "UNUSED"), (7, "A"), (5, "B")):
        bank.create(CARDS, "c", ts, card_id=key)
    for ts, key in ((1, "a"), (2, "A"), (3, "B"), (4, "A"), (5, "")):
        bank.logs[ACCOUNTS].append(bank.link("ida", CARDS, key, ts))
    return [("ida", "c", 5, 2, 3)]


@example("owned_changes", "accountId friendly_date value")
def every_owner_sees_the_value(bank):
    bank.open(SAVINGS, "joint", "ida", "joe")
    bank.change(SAVINGS, "joint", 1_999, 7)
    bank.change(SAVINGS, "nobody's", 5, 8)
    return [("ida", "1970-01-01 00:00:01", 7), ("joe", "1970-01-01 00:00:01", 7)]


@example("ledger_from_opening", "transaction_time balance_diff")
def the_first_stated_opening_counts_even_after_the_changes(bank):
    bank.open(SAVINGS, "s", "ida", ts=0)
    bank.create(SAVINGS, "s", 9, balance=999)
    bank.create(SAVINGS, "s", 8, balance=500)
    bank.change(SAVINGS, "s", 1, 800)
    bank.change(SAVINGS, "s", 2, 750)
    return [(1, 300), (2, -50)]


@example("ownership_periods", "valid_from instrument_key valid_to ended_by")
def a_period_may_have_no_length(bank):
    for ts, key in ((1, "A"), (2, "A"), (3, "B"), (3, ""), (4, ""), (5, "A")):
        bank.link("ida", CARDS, key, ts)
    return [(1, "A", 3, "replacement"), (3, "B", 3, "unlink"), (5, "A", None, None)]


@example("ledger_by_ownership_period", "transaction_time accountId amount")
def a_change_at_the_handover_goes_to_the_new_holder(bank):
    bank.open(CARDS, "c")
    for account, ts, key in (("ida", 2, "C"), ("ida", 4, ""), ("joe", 4, "C")):
        bank.link(account, CARDS, key, ts)
    bank.link("kim", CARDS, "C", 2)
    bank.link("kim", CARDS, "", 2)
    for ts, value in ((1, 10), (2, 30), (4, 70)):
        bank.change(CARDS, "c", ts, value)
    return [(2, "ida", 20), (4, "joe", 40)]


@example("ledger_run_audit", "feed outcome n_rows n_ids")
def each_row_gets_the_first_outcome_that_applies(bank):
    bank.open(CARDS, "c", "ida", "joe")
    bank.update(ACCOUNTS, "ida", 1, card_id="", savings_account_id="S")
    bank.link("ida", CARDS, "")
    bank.logs[CARDS] += [bank.change(CARDS, "c", 1, 5)] * 2
    bank.add(CARDS, "c", "U", 2, set={"credit_used": 6})
    bank.update(CARDS, "c", 3, status="CLOSED")
    bank.change(SAVINGS, "c", 1, 5)
    card_counts = [
        ("create", 1),
        ("other_op", 1),
        ("other_update", 1),
        ("posted", 1),
        ("repeat", 2),
    ]
    return [
        ("accounts", "link", 3, 2),
        ("accounts", "unlink", 1, 1),
        *(("cards", outcome, n_rows, 1) for outcome, n_rows in card_counts),
        ("savings_accounts", "unowned", 1, 1),
    ]


@example("ledger_reconciliation", "ts op stated_value ledger_value difference")
def a_statement_includes_the_change_in_its_own_record(bank):
    bank.create(SAVINGS, "s", 1, balance=40)
    bank.add(SAVINGS, "s", "u", 2, data={"balance": 90}, set={"balance": 90})
    bank.add(SAVINGS, "s", "r", 3, data={"balance": 85})
    bank.change(SAVINGS, "s", 3, 85)
    return [(1, "c", 40, 0, 40), (3, "r", 85, 90, -5)]


@example("ledger_audit_sample", "cumulative amount hits")
def a_point_belongs_to_the_change_that_reaches_it(bank):
    bank.move(SAVINGS, "s", 1, 1)
    for ts, amount in ((1, 999_999), (2, 0), (3, -2_500_000), (4, 499_999)):
        bank.charge("c", ts, amount)
    return [(1_000_000, 1, 1), (3_500_000, -2_500_000, 2)]


@example("delivery_to_ledger", "accountId transaction_time card_used_diff")
def a_file_follows_the_log_at_the_same_time_and_may_bring_the_link(bank):
    bank.open(CARDS, "c")
    existing_record = as_document(bank.change(CARDS, "c", 5, 10))
    bank.file("cards/again.json", existing_record)
    bank.file("cards/a.json", existing_record | {"set": {"credit_used": 10.25}})
    bank.file("cards/copy.json", existing_record | {"set": {"credit_used": 10.25}})
    bank.file(
        "accounts/1.json", {"id": "ida", "op": "u", "ts": 9, "set": {"card_id": "C"}}
    )
    return [("ida", 5, Decimal("0.25")), ("ida", 5, 10)]


@example("feed_quarantine", "path reason n_chars")
def unsound_files_are_listed_with_their_length(bank):
    bank.file("cards/1.json", '{"id": "c", "op": "?", "ts": 1, "new": 2}')
    bank.file("cards/2.json", None)
    bank.file("cards/3.json", "💳")
    bank.file("cards/4.json", '{"id": 1}')
    bank.file("cards/5.json", '{"id":"c","op":"u","ts":"1"}')
    bank.file("loans/6.json", "")
    return [
        ("cards/2.json", "empty", None),
        ("cards/3.json", "not_json", 1),
        ("cards/4.json", "missing_envelope", 9),
        ("cards/5.json", "wrong_type", 28),
        ("loans/6.json", "stray_path", 0),
    ]


@example("logs_from_files", "feed seq ts")
def records_are_numbered_by_path_and_stored_once(bank):
    for path, ts in (("cards/b", 1), ("cards/a", 2), ("cards/c", 2), ("accounts/z", 2)):
        bank.file(f"{path}.json", {"id": "x", "op": "u", "ts": ts})
    return [("accounts", 1, 2), ("cards", 1, 2), ("cards", 2, 1)]


@example("record_rule_violations", "seq rule")
def a_record_can_break_several_rules(bank):
    bank.update(CARDS, "c", 5, status="")
    bank.create(CARDS, "c", 5, card_id="C")
    bank.add(CARDS, "c", "c", 6, set={"status": "ACTIVE"})
    bank.update(CARDS, "c", 8, landed=7)
    bank.add(CARDS, "c", "U", 9)
    return [
        (1, "update_before_create"),
        *(
            (3, rule)
            for rule in ("create_without_key", "misplaced_payload", "repeated_create")
        ),
        (4, "empty_update"),
        (4, "future_time"),
        (5, "unknown_op"),
    ]


@example("link_integrity", "finding subject n")
def keys_compare_exactly(bank):
    bank.open(CARDS, "c", "ida", "joe", "joe")
    bank.link("kim", CARDS, "C ")
    bank.create(CARDS, "d", 1, card_id="TWICE")
    bank.create(CARDS, "e", 1, card_id="TWICE")
    bank.logs[CARDS].append(bank.change(CARDS, "d", 2, 5))
    unowned = [("unowned", "d", 1), ("unowned", "e", 0)]
    return [
        ("dangling_key", "C ", 1),
        ("reused_key", "TWICE", 2),
        ("shared", "c", 2),
        *unowned,
    ]


@example("same_time_conflicts", "ts n_changes n_values min_value max_value final_value")
def equal_values_at_one_time_are_no_conflict(bank):
    for ts, value in ((1, 4), (1, 4), (2, 9), (2, 3), (2, 9), (2, 5)):
        bank.change(CARDS, "c", ts, value)
    bank.change(SAVINGS, "c", 1, 8)
    return [(2, 4, 3, 3, 9, 5)]


@example(
    "late_record_profile",
    "n_rows n_records n_late p95_delay_ms max_delay_ms n_out_of_order",
)
def exactly_an_hour_is_not_late(bank):
    for ts, delay_ms in zip(
        [*range(1, 19), 18, 0], [-1, *[0] * 17, HOUR_MS, HOUR_MS + 1]
    ):
        bank.change(CARDS, "c", ts, 0, landed=ts + delay_ms)
    bank.logs[CARDS].append(bank.logs[CARDS][-1])
    return [(21, 20, 1, HOUR_MS, HOUR_MS + 1, 1)]


@example("pseudonymised_logs", "feed seq id card_id value")
def equal_texts_get_equal_tokens_and_an_unlink_stays_one(bank):
    bank.open(CARDS, "c", "zoë", credit_used=7)
    bank.link("zoë", CARDS, "")
    account_token, card_token, key_token = (
        hmac.digest(b"example-secret", text.encode(), "sha256").hex()
        for text in ("zoë", "c", "C")
    )
    links = [
        ("accounts", 1, account_token, key_token, None),
        ("accounts", 2, account_token, "", None),
    ]
    return [*links, ("cards", 1, card_token, key_token, 7)]
