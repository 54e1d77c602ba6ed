"""Builder for small source directories. All people, IDs and contact details are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyroll.functions.time import midnight_ms
from tallyroll.sources.feeds import ACCOUNTS, CARDS, FEEDS, SAVINGS, Feed, field_type

START_MS = midnight_ms("2024-01-01")

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "content": pa.string(), "landed_ts": pa.int64()}
)


def log_schema(feed: Feed) -> pa.Schema:
    payloads = {
        payload: pa.struct(
            {name: ARROW_TYPES[field_type(name, "bigint")] for name in fields}
        )
        for payload, fields in feed.payloads.items()
    }
    envelope = {"id": pa.string(), "op": pa.string(), "ts": pa.int64()}
    return pa.schema(envelope | payloads | {"seq": pa.int64(), "landed_ts": pa.int64()})


class Bank:
    """Collects CDC records and raw files, and writes them as tables in a source directory."""

    def __init__(self):
        self.logs: dict[Feed, list[dict]] = {feed: [] for feed in FEEDS}
        self.files: list[dict] = []
        self._written = dict.fromkeys(FEEDS, 0)

    def add(
        self, feed: Feed, id_: str, op: str, ts: int, landed=None, **payloads
    ) -> dict:
        """Append a record with the log's next sequence number. `landed` defaults to `ts`."""
        record = {"id": id_, "op": op, "ts": ts, **payloads}
        record |= {
            "seq": len(self.logs[feed]) + 1,
            "landed_ts": ts if landed is None else landed,
        }
        self.logs[feed].append(record)
        return record

    def create(self, feed: Feed, id_: str, ts: int, landed=None, **fields) -> dict:
        return self.add(feed, id_, "c", ts, landed, data=fields)

    def update(self, feed: Feed, id_: str, ts: int, landed=None, **fields) -> dict:
        return self.add(feed, id_, "u", ts, landed, set=fields)

    def link(
        self, account: str, feed: Feed, key: str, ts: int = START_MS, landed=None
    ) -> dict:
        return self.update(ACCOUNTS, account, ts, landed, **{feed.key_field: key})

    def open(
        self, feed: Feed, id_: str, *owners: str, ts: int = START_MS, **fields
    ) -> None:
        """Create an instrument with its uppercased ID as business key and link it to each owner."""
        self.create(feed, id_, ts, **{feed.key_field: id_.upper()}, **fields)
        for owner in owners:
            self.link(owner, feed, id_.upper(), ts)

    def change(self, feed: Feed, id_: str, ts: int, value: float, landed=None) -> dict:
        return self.update(feed, id_, ts, landed, **{feed.value_field: value})

    def values(self, feed: Feed, id_: str, *values: float, step: int = 1_000) -> None:
        """Append one update per value for an instrument, `step` milliseconds apart."""
        for index, value in enumerate(values, start=1):
            self.change(feed, id_, START_MS + index * step, value)

    def move(self, feed: Feed, id_: str, ts: int, amount: int) -> dict:
        """Append an update that adds `amount` to the instrument's most recently appended value."""
        updates = (
            r.get("set") or {} for r in reversed(self.logs[feed]) if r["id"] == id_
        )
        last_value = next(
            (u[feed.value_field] for u in updates if feed.value_field in u), 0
        )
        return self.change(feed, id_, ts, last_value + amount)

    def charge(self, card: str, ts: int, amount: int) -> dict:
        return self.move(CARDS, card, ts, amount)

    def transfer(self, payer: str, payee: str, ts: int, amount: int) -> None:
        self.move(SAVINGS, payer, ts, -amount)
        self.move(SAVINGS, payee, ts, amount)

    def file(
        self, path: str, content: str | dict | None, landed: int = START_MS
    ) -> None:
        text = json.dumps(content, indent=2) if isinstance(content, dict) else content
        self.files.append({"path": path, "content": text, "landed_ts": landed})

    def write(self, source_dir: Path, part: int = 0) -> str:
        """Write one Parquet part file per table and return the source directory."""
        tables = {
            feed.table: (rows, log_schema(feed)) for feed, rows in self.logs.items()
        }
        for name, (rows, schema) in (
            tables | {"feed_files": (self.files, FILES_SCHEMA)}
        ).items():
            table_dir = source_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(rows, schema), table_dir / f"part-{part}.parquet"
            )
        return str(source_dir)

    def write_new(self, source_dir: Path) -> str:
        """Write the records added since the last `write_new` call as a new part file per log."""
        increment = Bank()
        part = sum(self._written.values())
        increment.logs = {
            feed: rows[self._written[feed] :] for feed, rows in self.logs.items()
        }
        self._written = {feed: len(rows) for feed, rows in self.logs.items()}
        return increment.write(source_dir, part)

    def write_folders(self, root: Path) -> str:
        """Write each record as a JSON file in its feed's directory, and the raw files verbatim."""
        for feed, records in self.logs.items():
            (root / feed.name).mkdir(parents=True, exist_ok=True)
            for record in records:
                path = root / feed.name / f"{record['seq']:06d}.json"
                path.write_text(json.dumps(as_document(record), indent=2))
        for file in self.files:
            (root / file["path"]).parent.mkdir(parents=True, exist_ok=True)
            (root / file["path"]).write_text(file["content"], newline="")
        return str(root)

    def deal(self, num_partitions: int) -> list["Bank"]:
        """Partition rows round-robin so each part spans the time range and duplicates are split."""
        partitions = [Bank() for _ in range(num_partitions)]
        for index, partition in enumerate(partitions):
            partition.logs = {
                feed: rows[index::num_partitions] for feed, rows in self.logs.items()
            }
            partition.files = self.files[index::num_partitions]
        return partitions


def as_document(record: dict) -> dict:
    """Return the record as sent by the source system, without ingestion metadata."""
    return {
        name: value
        for name, value in record.items()
        if name not in ("seq", "landed_ts")
    }
