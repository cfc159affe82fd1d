"""Tests comparing invoice parsing with a Python reference. The malformed payloads are synthetic."""

import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from postbag import schemas
from postbag.jobs.ingest import store_invoices
from postbag.plans import feed
from postbag.sources.ledger import Ledger
from tests.support import to_multiset, crash, connect_duckdb, event, make_df

AMOUNTS = {
    "1": 100,
    '"007.50"': 750,
    "0.005": 1,
    '"-0.005"': -1,
    "0.00499999999999999999999999999999999999999999": 0,
    "1.5E2": 15000,
    "0e99": 0,
    "1e-999999999": 0,
    "-92233720368547758.08": -(2**63),
    "92233720368547758.075": None,
    "1e2147483647": None,
    **dict.fromkeys(
        ['"1e2"', '" 1"', '"1\\n"', '"1."', '"+1"', '"\u0661"', "null", "true", "[1]"]
    ),
}
LINES = {
    "[]": [],
    '[{"qty": -0, "sku": "a \\" \\u00e9", "x": 1.5}, {"sku": 1, "sku": "", "qty": 2}]': [
        ('a " \u00e9', 0),
        ("", 2),
    ],
    **dict.fromkeys(
        f'[{{"sku": "a", "qty": {qty}}}]' for qty in ['"1"', "1.0", "1e0", 2**63]
    ),
    **dict.fromkeys(
        ["null", "{}", '"[]"', "[null]", "[[]]", '[{"SKU": "a", "qty": 1}]']
    ),
    json.dumps([json.dumps({"sku": "a", "qty": 1})]): None,
}


def parse_expected_invoice(payload):
    """Parse a sample payload into (amount in cents, line items), or return None if invalid."""
    try:
        invoice = json.loads(payload, parse_float=Decimal)
        amount = invoice["amount"]
        lines = [(line["sku"], line["qty"]) for line in invoice["lines"]]
    except (TypeError, ValueError, KeyError):
        return None
    has_valid_lines = all((type(sku), type(qty)) == (str, int) for sku, qty in lines)
    if has_valid_lines and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", str(amount)):
        return int((Decimal(amount) * 100).to_integral(ROUND_HALF_UP)), lines
    return None


def test_edge_case_payloads_are_stored_or_quarantined_exactly_once(spark, tmp_path):
    cases = [(amount, "[]") for amount in AMOUNTS] + [("1", lines) for lines in LINES]
    payloads = [f'{{"amount": {amount}, "lines": {lines}}}' for amount, lines in cases]
    payloads += ["{", None]
    rows = [
        event(n, n, event_type="invoice.x", payload=text)
        for n, text in enumerate(payloads)
    ]
    conflicting_duplicates = [
        event(98, 98),
        event(99, 98, event_type="invoice.x", payload=payloads[0]),
    ]
    events_df = make_df(spark, schemas.EVENT_FEED, rows * 2 + conflicting_duplicates)
    with crash(Ledger, "append_new", call=3):
        store_invoices(events_df, str(tmp_path))
    invoices_df, lines_df = store_invoices(events_df, str(tmp_path))

    parsed = {
        n: (AMOUNTS[amount], LINES[text]) for n, (amount, text) in enumerate(cases)
    }
    valid_invoices = {
        n: invoice for n, invoice in parsed.items() if None not in invoice
    }
    assert to_multiset(invoices_df, "event_id", "amount_cents") == Counter(
        (n, valid_invoices[n][0]) for n in valid_invoices
    )
    assert to_multiset(lines_df, "event_id", "line_no", "sku", "qty") == Counter(
        (n, line_no, *line)
        for n in valid_invoices
        for line_no, line in enumerate(valid_invoices[n][1], 1)
    )
    reasons = {
        n: "bad_lines" if cents else "bad_amount" for n, (cents, _) in parsed.items()
    }
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine"), "payload", "reason"
    ) == Counter(
        (text, reasons.get(n, "not_an_object"))
        for n, text in enumerate(payloads)
        if n not in valid_invoices
    )


def test_unpack_invoices_matches_python_reference(spark, sample_folder):
    invoice_events = connect_duckdb(sample_folder).sql("""
        SELECT producer, event_id, entity_id, event_type, occurred_at, payload FROM event_feed
        QUALIFY row_number() OVER (PARTITION BY producer, event_id ORDER BY feed_offset) = 1
            AND starts_with(event_type, 'invoice.')
        """)
    expected = Counter(
        (producer, event_id, line_no, *metadata, invoice[0], *line)
        for producer, event_id, *metadata, payload in invoice_events.fetchall()
        if (invoice := parse_expected_invoice(payload))
        for line_no, line in list(enumerate(invoice[1], 1)) or [(0, (None, None))]
    )
    assert (
        expected and to_multiset(feed.unpack_invoices(spark, sample_folder)) == expected
    )
