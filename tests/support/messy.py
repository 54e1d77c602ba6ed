"""Generator for a small random bank dataset with a high rate of edge cases.

All data, including the deliberately corrupted files, is synthetic. Values are drawn from small
pools, and timestamps fall on or next to the thresholds that the jobs check, so that ties, key
collisions and boundary cases occur within a few hundred records.
"""

import json
from random import Random

from tallyroll.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, midnight_ms
from tallyroll.sources.feeds import ACCOUNTS, CARDS, FEEDS, SAVINGS, Feed
from tests.support.bank import Bank, as_document

EDGE_CASE_IDS = [
    "",
    " padded ",
    'quo"te,d',
    "two\nlines\r\n",
    "back\\slash",
    "Ünï",
    "\U0001f4b3",
    "～",
]
IDS = {
    ACCOUNTS: [f"a{n}" for n in range(14)] + EDGE_CASE_IDS,
    CARDS: [f"i{n}" for n in range(10)] + EDGE_CASE_IDS[:4],
    SAVINGS: [f"i{n}" for n in range(6, 14)] + EDGE_CASE_IDS[3:],
}
KEYS = [f"K{n}" for n in range(16)] + ["", "", "k1", "K1 "]
MONEY_VALUES = [0, 0, 100, 200, 300, 300, 500, -100, -60_000, 90_000, 2_500_000]
VALUE_POOLS = {
    "account_id": KEYS,
    "card_id": KEYS,
    "savings_account_id": KEYS,
    "card_number": ["0001", "0002", ""],
    "name": [
        "Zoë Marsh",
        "zoë  marsh",
        "Zoe Marsch",
        "Joe March",
        "ZOË\tMARSH ",
        "Al",
        "Bo",
        "",
    ],
    "address": [f"{n} Mill Lane" for n in range(8)]
    + ["1 MILL\nLANE", '"Dunroamin"', " "],
    "email": [f"u{n}@x.example" for n in range(200)]
    + [" U1@X.example", "Ü@x.example", ""],
    "phone_number": [f"+999 {n}" for n in range(200)] + ["999-1", "none", ""],
    "status": [
        "ACTIVE",
        "ACTIVE",
        "PENDING",
        "PENDING",
        "BLOCKED",
        "CLOSED",
        "active",
        "",
    ],
    "balance": MONEY_VALUES,
    "credit_used": MONEY_VALUES,
    "monthly_limit": [0, 200, 1_000],
    "interest_rate_percent": [
        0.0,
        1.5,
        1.50005,
        1.500051,
        -0.25,
        3.0,
        float("nan"),
        float("inf"),
    ],
}
DATES = [
    "2024-02-29",
    "2024-06-01",
    "2024-07-01",
    "2024-08-01",
    "2024-10-01",
    "2024-12-01",
]
TIME_OFFSETS_MS = [
    0,
    0,
    2 * MINUTE_MS,
    30 * MINUTE_MS,
    HOUR_MS,
    DAY_MS,
    2 * DAY_MS,
    7 * DAY_MS,
    30 * DAY_MS,
]
LANDING_DELAYS_MS = [
    0,
    0,
    0,
    -1,
    HOUR_MS,
    HOUR_MS + 1,
    DAY_MS,
    DAY_MS + 1,
    45 * DAY_MS,
    130 * DAY_MS,
]


def make_messy_bank(seed: int) -> Bank:
    rng, bank = Random(seed), Bank()
    for feed, n_records in ((ACCOUNTS, 170), (CARDS, 330), (SAVINGS, 260)):
        for _ in range(n_records):
            _add_record(bank, rng, feed)
    _add_patterns(bank, rng)
    _add_transfers(bank, rng)
    _add_files(bank, rng)
    for log in bank.logs.values():
        log += rng.sample(log, 25) + [rng.choice(log)] * 45
        rng.shuffle(log)
    return bank


def _random_timestamp(rng: Random) -> int:
    offset = rng.choice(TIME_OFFSETS_MS) * rng.choice([-1, 1]) + rng.choice(
        [0, 0, 0, -1, 1]
    )
    return midnight_ms(rng.choice(DATES)) + offset


def _add_record(bank: Bank, rng: Random, feed: Feed) -> None:
    id_ = IDS[feed][0] if rng.random() < 0.33 else rng.choice(IDS[feed])
    op = rng.choices(["u", "c", "d", "r", "U"], [75, 13, 8, 2, 2])[0]
    payloads = {}
    for payload, expected_op, fill_rate in (("data", "c", 0.85), ("set", "u", 0.3)):
        if rng.random() < (0.95 if op == expected_op else 0.1):
            payloads[payload] = {
                field: rng.choice(VALUE_POOLS[field])
                for field in feed.payloads[payload]
                if rng.random() < (0.85 if field == feed.value_field else fill_rate)
            }
    ts = _random_timestamp(rng)
    bank.add(feed, id_, op, ts, ts + rng.choice(LANDING_DELAYS_MS), **payloads)


def _add_patterns(bank: Bank, rng: Random) -> None:
    """Add scenarios that random generation would rarely produce."""
    bank.open(CARDS, "steady", "leaver", status="PENDING")
    for month in range(1, 13):
        day_ms = midnight_ms(f"2024-{month:02d}-{rng.choice([3, 4, 5]):02d}")
        for repeat in range(rng.choice([1, 1, 1, 1, 2])):
            bank.charge("steady", day_ms + repeat, 999)
    bank.charge("steady", midnight_ms("2024-12-20"), 9_991)
    bank.add(ACCOUNTS, "leaver", "d", midnight_ms("2024-12-31"))

    bank.create(CARDS, IDS[CARDS][0], _random_timestamp(rng), card_id="POOL")
    for account in IDS[ACCOUNTS]:
        bank.link(account, CARDS, "POOL", _random_timestamp(rng) + 2)
    for index, name in enumerate(VALUE_POOLS["name"] * 2):
        email = rng.choice(["branch@x.example", None])
        details = {"name": name, "phone_number": "0", "email": email}
        bank.create(ACCOUNTS, f"twin{index}", _random_timestamp(rng), **details)


def _add_transfers(bank: Bank, rng: Random) -> None:
    """Add a dense burst of similar transfers around a hub, forming many cycles and chains."""
    accounts = ["hub", "hub", "hub", *(f"t{n}" for n in range(7))]
    ts = midnight_ms("2024-04-01")
    for _ in range(110):
        ts += rng.choice([0, 1, 1, 2, 3, 12]) * HOUR_MS
        amount = rng.choice([1_000, 1_000, 950, 900, 899, 810, 729])
        bank.transfer(*rng.sample(accounts, 2), ts, amount)


def _add_files(bank: Bank, rng: Random) -> None:
    scratch_bank = Bank()
    for index in range(260):
        feed = rng.choice(FEEDS)
        _add_record(scratch_bank, rng, feed)
        document = as_document(
            rng.choice(rng.choice([bank, scratch_bank, scratch_bank]).logs[feed])
        )
        text = json.dumps(
            document, indent=rng.choice([None, 2]), ensure_ascii=index % 2 == 0
        )
        text = (
            text.replace("NaN", "2")
            .replace("Infinity", "2.5e0")
            .replace(": 500", ": 500.25")
        )
        corrupt_variants = [
            text[:-5],
            text + text,
            f"[{text}]",
            text.replace("\n", "\r\n"),
            text.replace('"op"', '"Op"'),
            text.replace('"ts": ', '"ts": 0.'),
            text.replace(": 300", ': "300"'),
            text.replace('"set": {', '"set": {"status": 7, "extra": [null]}, "old": {'),
            text.replace('"data": {', '"data": "{}", "old": {'),
            " \r\n\t",
            None,
        ]
        directory = (
            feed.name if rng.random() < 0.9 else rng.choice(["Cards", "cards/old", "x"])
        )
        path = f"{directory}/{index}.json" + (".tmp" if rng.random() < 0.03 else "")
        bank.file(
            path,
            rng.choice(corrupt_variants) if rng.random() < 0.3 else text,
            _random_timestamp(rng),
        )
    bank.file("README", "not a record")
