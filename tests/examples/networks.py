"""Example cases for the transfer graph and entity resolution jobs."""

from tallyroll.functions.time import HOUR_MS
from tallyroll.sources.feeds import ACCOUNTS, CARDS
from tests.examples import example


@example("transfer_rank", "bank_acc_id score")
def an_account_that_nobody_pays_keeps_only_the_even_part(bank):
    for ts, (payer, payee) in enumerate(["ab", "ac", "bc", "cb"]):
        bank.transfer(payer, payee, ts, 10)
    return [("a", 0.05), ("b", 0.475), ("c", 0.475)]


@example("funds_trace", "payee_id origin_id hops")
def money_is_followed_for_exactly_48_hours_and_never_grows(bank):
    bank.transfer("a", "b", 0, 100)
    bank.transfer("b", "c", 48 * HOUR_MS, 100)
    bank.transfer("b", "too late", 48 * HOUR_MS + 1, 5)
    bank.transfer("c", "too much", 49 * HOUR_MS, 101)
    bank.transfer("c", "d", 50 * HOUR_MS, 60)
    return [("c", "a", 1), ("d", "a", 2)]


@example("transfer_rings", "origin_id n_transfers end_ts sent returned")
def a_ring_may_take_exactly_72_hours_and_lose_exactly_a_tenth_per_step(bank):
    for start_ts, (ring, duration_ms, returned_amount) in enumerate(
        [
            ("abc", 72 * HOUR_MS, 810),
            ("def", 72 * HOUR_MS + 1, 810),
            ("ghi", 2 * HOUR_MS, 809),
        ]
    ):
        bank.transfer(ring[0], ring[1], start_ts, 1_000)
        bank.transfer(ring[1], ring[2], start_ts + HOUR_MS, 900)
        bank.transfer(ring[2], ring[0], start_ts + duration_ms, returned_amount)
    return [("a", 3, 72 * HOUR_MS, 1_000, 810)]


@example("account_households", "accountId household_id household_size")
def connections_chain_through_former_contacts(bank):
    bank.open(CARDS, "card", "a", "b")
    bank.update(ACCOUNTS, "b", 1, email=" B@x.example")
    bank.update(ACCOUNTS, "b", 2, email="")
    bank.create(ACCOUNTS, "c", 1, email="b@X.example", phone_number="+1 23")
    bank.create(ACCOUNTS, "D", 1, phone_number="12-3")
    bank.create(ACCOUNTS, "e", 1, email="", phone_number="none")
    return [*((account, "D", 4) for account in "Dabc"), ("e", "e", 1)]


@example("duplicate_customers", "left_id right_id name_distance n_shared")
def names_may_be_exactly_two_edits_apart(bank):
    bank.create(
        ACCOUNTS, "a", 1, name="Zoë  Marsh", phone_number="1", email="z@x.example"
    )
    bank.create(
        ACCOUNTS, "b", 1, name="ZOË MARSH", phone_number="(1)", email="Z@x.example"
    )
    bank.create(ACCOUNTS, "c", 1, name="Zoe March", phone_number="1")
    bank.create(ACCOUNTS, "d", 1, name="Zoë Marshall", phone_number="1")
    bank.create(ACCOUNTS, "moved", 1, name="Zoë Marsh", phone_number="1")
    bank.update(ACCOUNTS, "moved", 2, phone_number="2")
    return [("a", "b", 0, 2), ("a", "c", 2, 1), ("b", "c", 2, 1)]
