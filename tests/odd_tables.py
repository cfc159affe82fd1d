"""Generate random data for the standard tables, enforcing only key and not-null constraints.

Values are sampled from small pools to make ties and collisions frequent. All text, including the
malformed JSON, is synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from postbag import schemas
from postbag.sources.tables import table_path
from tests.support import add_parquet_file, march_utc

PRODUCERS = ["billing"] * 6 + ["shipping"] * 2 + ["Billing", "billing ", "a:b", ""]
EVENT_IDS = [
    *range(-3, 60),
    -1_000_001,
    999_999,
    1_000_000,
    2**32 + 1,
    2**53,
    2**53 + 1,
]
ACCOUNT_IDS = [*range(-2, 25), -1001, 999, 1000, 2**53, 2**53 + 1]
ENTITY_IDS = [7] * 16 + ACCOUNT_IDS
TYPES = ["account.created", "account.updated", "account.deleted"] * 3
TYPES += [
    "parcel.scanned",
    "account.deleted ",
    "Account.Deleted",
    ".deleted",
    "",
    "  ",
    "\t",
]
TEXTS = [
    None,
    "",
    "null",
    "open",
    "Open",
    "open ",
    "two\nlines",
    'say " hi"',
    "\N{PACKAGE}",
]
TEXTS += ["\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"]
TEAMS = [None, "ops", "Ops", "../a b"]
HEADER_VALUES = [None, "", "0000", "0000", "t1", "t2", "T1"]
DOCUMENTS = [
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    "{}",
    ' {"trace_id" : "t1" ,\n"n": 1} ',
    '{"trace_id": 7, "n": "1", "gone": null}',
    '{"n": 1, "n": "last", "m": 2, "m": null}',
    '{"n": 2.5, "Z": true, "deep": {"b": [1, "x y"], "a": null}}',
    r'{"a \" b": "c\\", "": "\" ", "a.b": []}',
    '{"\N{PACKAGE}": 1, "\N{REPLACEMENT CHARACTER}": 2}',
    '{"n": 1',
    '{"n": 1} x',
    '{"n": 1}{"n": 2}',
    "{'n': 1}",
]
LINE_TIMES = ["2025-03-01T10:00:00Z", "2025-03-09T02:30:00.123456-03:30"] * 6
LINE_TIMES += ["2025-02-30T10:00:00Z", "2025-03-01T10:00:00", "2025-03-01", 1740823200]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every standard table, in random order."""
    gen = _RowGenerator(seed)
    tables = {
        "event_feed": gen.repeats([gen.event(offset * 3) for offset in range(300)]),
        "billing_outbox": gen.outbox("context"),
        "shipping_outbox": gen.outbox("depot"),
        "header_opt_in": gen.repeats([gen.opt_in() for _ in range(8)]),
        "delivery_ledger": gen.repeats([gen.delivery() for _ in range(150)]),
        "send_failures": gen.repeats(
            [gen.failure(failure_id) for failure_id in range(150)]
        ),
        "relay_runs": [gen.relay_run(run_id) for run_id in range(40)],
        "accounts_old": gen.accounts(),
        "accounts_new": gen.accounts(),
        "account_changes": gen.repeats([gen.change(lsn * 2) for lsn in range(-5, 150)]),
        "account_export": [gen.exported(row_no) for row_no in range(50)],
        "wal_lines": [gen.line(line_no) for line_no in range(300)],
    }
    for rows in tables.values():
        gen.shuffle(rows)
    for opt_in_row in tables["header_opt_in"]:
        opt_in_row["team"] = gen.choice(TEAMS)
    for row in tables["accounts_old"] + tables["account_changes"]:
        status_columns = (
            ["before_status", "after_status"] if "op" in row else ["status"]
        )
        row |= gen.some_of(dict.fromkeys(status_columns, "active"), 0.25)
    return tables


def write(tables: dict[str, list[dict]], folder, files: int) -> str:
    """Write each table round-robin across `files` Parquet files and return the folder path."""
    for name, schema in schemas.TABLES.items():
        for file_index in range(files):
            add_parquet_file(
                table_path(folder, name),
                schema,
                tables.get(name, [])[file_index::files],
            )
    return str(folder)


class _RowGenerator(random.Random):
    def repeats(self, rows: list[dict]) -> list[dict]:
        """Return the rows with duplicates added, skewed so one row is a third of the result."""
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return rows + [self.choice(rows)] * (len(rows) // 2)

    def instant(self) -> datetime:
        if self.random() < 0.04:
            return datetime(self.choice([1969, 1970]), 1, 1, 0, 30, tzinfo=timezone.utc)
        day = march_utc(self.choice([5, 10, 10, 10, 12, 15, 22, 27]))
        minutes = self.choice([0, 0, 5, 10, 15, 60])
        return day + timedelta(minutes=minutes, microseconds=self.choice([-1, 0, 0, 1]))

    def event_key(self) -> dict:
        return {"producer": self.choice(PRODUCERS), "event_id": self.choice(EVENT_IDS)}

    def some_of(self, fields: dict, fraction: float) -> dict:
        sampled = [pair for pair in fields.items() if self.random() < fraction]
        return dict(self.sample(sampled, len(sampled)))

    def event(self, offset: int) -> dict:
        cause = "{producer}:{event_id}".format(**self.event_key())
        headers = {
            "trace_id": self.choice(HEADER_VALUES),
            "cause": self.choice([cause] * 8 + ["billing:07", "", None]),
        }
        return {
            **self.event_key(),
            "feed_offset": offset,
            "entity_id": self.choice(ENTITY_IDS),
            "event_type": self.choice(TYPES),
            "occurred_at": self.instant(),
            "received_at": self.instant(),
            "tx_id": self.choice([None, *range(8)]),
            "payload": self.choice(DOCUMENTS),
            "headers": self.some_of(headers, 0.7) if self.random() < 0.8 else None,
        }

    def outbox(self, extra_column: str) -> list[dict]:
        return [
            {
                "id": event_id,
                "aggregate_id": self.choice([None] * 5 + ENTITY_IDS),
                "event_type": self.choice([None, *TYPES]),
                "created_at": self.instant(),
                "payload": self.choice(DOCUMENTS),
                extra_column: self.choice(DOCUMENTS),
            }
            for event_id in [*self.sample(EVENT_IDS, 60), 2**60]
        ]

    def opt_in(self) -> dict:
        return {
            "producer": self.choice(PRODUCERS),
            "event_type": self.choice([None, *TYPES]),
        }

    def delivery(self) -> dict:
        run_id = self.choice([None, 99, *range(5)])
        return {**self.event_key(), "delivered_at": self.instant(), "run_id": run_id}

    def failure(self, failure_id: int) -> dict:
        recurring_key = {"producer": "shipping", "event_id": self.randrange(100, 108)}
        return {
            **(recurring_key if self.random() < 0.3 else self.event_key()),
            "failure_id": failure_id,
            "failed_at": self.instant(),
            "status_code": self.choice([None, 429, 500]),
            "message": self.choice(TEXTS),
        }

    def relay_run(self, run_id: int) -> dict:
        start = march_utc(28, hours=self.randrange(14))
        return {
            "run_id": run_id,
            "slot_id": self.choice([0, 0, 1, 2, 3]),
            "producer": self.choice(PRODUCERS),
            "started_at": start,
            "signalled_at": self.choice([None, self.instant()]),
            "ended_at": self.choice(
                [None, *(start + timedelta(hours=n) for n in range(-1, 4))]
            ),
            "exit_code": self.choice([None, 0, 137]),
        }

    def account_values(self, prefix: str = "") -> dict:
        if self.random() < 0.4:
            return {}
        fields = {
            "holder": self.choice(TEXTS),
            "status": self.choice(TEXTS),
            "balance_cents": self.choice([0, -5, 2**53 + 1]),
            "parent_id": self.choice(ENTITY_IDS),
            "notes": self.choice(TEXTS),
        }
        return {
            prefix + name: value for name, value in self.some_of(fields, 0.7).items()
        }

    def accounts(self) -> list[dict]:
        return [
            {"account_id": n, **self.account_values()}
            for n in self.sample(ACCOUNT_IDS, 24)
        ]

    def change(self, lsn: int) -> dict:
        return {
            "lsn": lsn,
            "tx_id": self.choice([0] * 20 + [*range(60), 2**40]),
            "tx_size": self.randrange(4),
            "committed_at": self.instant(),
            "op": self.choice("IIIUUUUUDDuT"),
            "account_id": self.choice(ENTITY_IDS),
            **self.account_values("before_"),
            **self.account_values("after_"),
        }

    def exported(self, row_no: int) -> dict:
        return {
            "row_no": row_no,
            "account_id": self.choice([None] * 8 + ENTITY_IDS),
            "read_lsn": self.randrange(150, 300, 10),
            **self.account_values(),
        }

    def line(self, line_no: int) -> dict:
        row = {
            "state": self.choice([*TEXTS, 5]),
            "weight_g": self.choice([0, -7, 2**63 - 1, 2**63, "12", 1.0, True, None]),
            "note": self.choice([*TEXTS, {"note": "x"}]),
            "fragile": self.choice([True, False, "true", 1, None]),
        }
        fields = {
            "lsn": self.choice([*range(200), *["5", 5.0, 2**63, None] * 3]),
            "at": self.choice(LINE_TIMES),
            "op": self.choice("IIUUUUUUUDHi"),
            "table": self.choice(
                ["crates"] * 14 + ["racks", "Crates", "../a b", "", 5]
            ),
            "id": self.choice([*ENTITY_IDS, "7"]),
            "row": self.choice([self.some_of(row, 0.5)] * 12 + ["{}", [], None]),
        }
        text = json.dumps(self.some_of(fields, 0.98), ensure_ascii=self.random() < 0.5)
        line = self.choice(
            [text] * 30 + [text[:-1], text + ",", " ", self.choice(DOCUMENTS)]
        )
        return {"line_no": line_no, "file_name": f"seg-{line_no // 100}", "line": line}
