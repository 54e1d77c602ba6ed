"""The three change data capture (CDC) feeds and their declared schemas.

Every record has the envelope ``id``, ``op`` and ``ts`` (epoch milliseconds). A create (op ``c``)
carries the full state in ``data``; an update (op ``u``) carries the changed fields in ``set``.
A landed log adds ``seq``, the record's sequence number, and ``landed_ts``, its arrival time.
"""

from collections.abc import Iterable
from dataclasses import dataclass

# Landed logs store money as integer minor units; raw files may contain fractional amounts.
INTEGER_MONEY_TYPE = "bigint"
FILE_MONEY_TYPE = "decimal(18,2)"
MERGED_MONEY_TYPE = "decimal(21,2)"

PAYLOAD_COLUMNS = ("data", "set")
MONEY_FIELDS = ("balance", "credit_used", "monthly_limit")
RATE_FIELD = "interest_rate_percent"


def field_type(field: str, money_type: str) -> str:
    """Return the SQL type of a payload field."""
    if field in MONEY_FIELDS:
        return money_type
    return "double" if field == RATE_FIELD else "string"


def payload_type(fields: Iterable[str], money_type: str) -> str:
    """Return the SQL struct type for the given payload fields."""
    return f"struct<{', '.join(f'{field}: {field_type(field, money_type)}' for field in fields)}>"


@dataclass(frozen=True)
class Feed:
    """A feed definition. *Instruments* (cards and savings accounts) also have a running balance."""

    name: str
    table: str
    key_field: str
    data_fields: tuple[str, ...]
    set_fields: tuple[str, ...]
    account_type: str | None = None
    value_field: str | None = None

    @property
    def payloads(self) -> dict[str, tuple[str, ...]]:
        """The fields of each payload struct."""
        return {"data": self.data_fields, "set": self.set_fields}

    @property
    def fields(self) -> tuple[str, ...]:
        """The distinct fields across both payloads."""
        return tuple(dict.fromkeys(self.data_fields + self.set_fields))

    def record_schema(self, money_type: str) -> str:
        """Return the DDL schema of the envelope and payloads."""
        payload_ddl = ", ".join(
            f"`{name}` {payload_type(fields, money_type)}"
            for name, fields in self.payloads.items()
        )
        return f"id string, op string, ts bigint, {payload_ddl}"

    def log_schema(self, money_type: str) -> str:
        """Return the DDL schema of the landed log."""
        return f"{self.record_schema(money_type)}, seq bigint, landed_ts bigint"


ACCOUNTS = Feed(
    name="accounts",
    table="account_log",
    key_field="account_id",
    data_fields=("account_id", "address", "email", "name", "phone_number"),
    set_fields=("address", "card_id", "email", "phone_number", "savings_account_id"),
)
CARDS = Feed(
    name="cards",
    table="card_log",
    key_field="card_id",
    data_fields=("card_id", "card_number", "credit_used", "monthly_limit", "status"),
    set_fields=("credit_used", "status"),
    account_type="credit_card",
    value_field="credit_used",
)
SAVINGS = Feed(
    name="savings_accounts",
    table="savings_log",
    key_field="savings_account_id",
    data_fields=("balance", "interest_rate_percent", "savings_account_id", "status"),
    set_fields=("balance", "interest_rate_percent"),
    account_type="saving_account",
    value_field="balance",
)

FEEDS = (ACCOUNTS, CARDS, SAVINGS)
INSTRUMENT_FEEDS = (CARDS, SAVINGS)
