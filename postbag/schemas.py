"""Schemas of the standard tables, as DDL strings."""

# Ids are only unique within a producer, so the keys are composite. The id comes first because
# Spark sorts on a prefix of the leading column, and ids rarely tie on that prefix.
EVENT_KEY = ["event_id", "producer"]
ENTITY_KEY = ["entity_id", "producer"]

# Consumer-facing event columns, excluding headers.
EVENT_COLUMNS = [
    "producer",
    "event_id",
    "entity_id",
    "event_type",
    "occurred_at",
    "payload",
]
LATEST_COLUMNS = [
    "producer",
    "entity_id",
    "event_id",
    "event_type",
    "occurred_at",
    "payload",
]

# Null headers mean "not opted in"; an empty map means "opted in, but no headers set".
ENVELOPE = """
    producer string, event_id bigint, entity_id bigint, event_type string,
    occurred_at timestamp, payload string, headers map<string, string>
"""

EVENT_FEED = f"{ENVELOPE}, feed_offset bigint, received_at timestamp, tx_id bigint"

OUTBOX = "id bigint, aggregate_id bigint, event_type string, created_at timestamp, payload string"
BILLING_OUTBOX = f"{OUTBOX}, context string"
SHIPPING_OUTBOX = f"{OUTBOX}, depot string"

HEADER_OPT_IN = "producer string, event_type string, team string"

DELIVERY_LEDGER = (
    "producer string, event_id bigint, delivered_at timestamp, run_id bigint"
)

SEND_FAILURES = """
    failure_id bigint, producer string, event_id bigint, failed_at timestamp, run_id bigint,
    status_code int, message string
"""

RELAY_RUNS = """
    run_id bigint, slot_id bigint, producer string, host string, started_at timestamp,
    signalled_at timestamp, ended_at timestamp, exit_code int
"""

_ACCOUNT_VALUES = """
    {0}holder string, {0}status string, {0}balance_cents bigint, {0}parent_id bigint,
    {0}notes string
"""

ACCOUNTS = f"account_id bigint, {_ACCOUNT_VALUES.format('')}"

ACCOUNT_EXPORT = (
    f"row_no bigint, account_id bigint, read_lsn bigint, {_ACCOUNT_VALUES.format('')}"
)

ACCOUNT_CHANGES = f"""
    lsn bigint, tx_id bigint, tx_size int, committed_at timestamp, op string, account_id bigint,
    {_ACCOUNT_VALUES.format('before_')}, {_ACCOUNT_VALUES.format('after_')}
"""

WAL_LINES = "line_no bigint, file_name string, line string"

# A valid WAL line after parsing. `row` holds the line's "row" field as a JSON string.
WAL_CHANGES = """
    lsn bigint, table_name string, op string, row_id bigint, committed_at timestamp, row string,
    file_name string, line_no bigint
"""

TABLES = {
    "event_feed": EVENT_FEED,
    "billing_outbox": BILLING_OUTBOX,
    "shipping_outbox": SHIPPING_OUTBOX,
    "header_opt_in": HEADER_OPT_IN,
    "delivery_ledger": DELIVERY_LEDGER,
    "send_failures": SEND_FAILURES,
    "relay_runs": RELAY_RUNS,
    "accounts_old": ACCOUNTS,
    "accounts_new": ACCOUNTS,
    "account_changes": ACCOUNT_CHANGES,
    "account_export": ACCOUNT_EXPORT,
    "wal_lines": WAL_LINES,
}
