"""Edge-case rows for a small test archive. All people, addresses and corrupt text are synthetic."""

from __future__ import annotations

import hashlib
import json
from datetime import date, timedelta

from tests.building import (
    utc_datetime,
    audit_row,
    document_row,
    flow_event,
    kafka_row,
    order,
    flow_progress_details,
    inventory_reading,
    store_row,
    transaction_row,
)

SNAPSHOT_TIMES = (
    "2023-01-01",
    "2023-06-01 03:00:00",
    "2024-01-01",
    "2024-03-01 12:00:00",
)

# Suffixes that make a complete JSON object look like a fragment of a larger object or array.
JSON_INJECTION_SUFFIXES = (
    ',"x":1',
    "] junk",
    ',"_closed":true}',
    '],"x":[1',
    ',"_body":{}',
)


def _make_snapshots(doc_id: str, *bodies: dict | str | None) -> list[tuple]:
    return [
        document_row(doc_id, timestamp, body)
        for timestamp, body in zip(SNAPSHOT_TIMES, bodies, strict=True)
        if body is not None
    ]


def _make_product(product_id, price, cost=None, brand="Acme", name="Tea") -> dict:
    return {
        "product_id": product_id,
        "product_name": name,
        "product_brand": brand,
        "product_retail_price": price,
        "product_cost": cost,
    }


def _make_customer(
    customer_id, city="Ash", email=None, phone=None, **extra_fields
) -> dict:
    contact = {"customer_email": email, "customer_phone": phone}
    return (
        {
            "customer_id": customer_id,
            "customer_city": city,
            "customer_country": city and city[0],
        }
        | contact
        | extra_fields
    )


def _make_capture_metadata(
    pipeline_id: str, update_id: str, step: str, watermark: str
) -> dict:
    return {
        "event_key": hashlib.sha256(
            f"{pipeline_id}|{update_id}|{step}".encode()
        ).hexdigest(),
        "event_timestamp": watermark,
    }


def _make_lineage_event(
    event_id: int, output_dataset: str | None, input_datasets: list
) -> tuple:
    details = {
        "flow_definition": {
            "output_dataset": output_dataset,
            "input_datasets": input_datasets,
        }
    }
    return flow_event(event_id, "2024-03-01", details, kind="flow_definition")


PRODUCTS = [
    *_make_snapshots(
        "p1",
        _make_product(1, 3, 1),
        _make_product("1", 3.0, 1.0, name="Green tea"),
        _make_product(1, 4.25),
        _make_product(1, 3, 1),
    ),
    *_make_snapshots(
        "p2",
        _make_product(2, 1.1, brand=None),
        None,
        _make_product(2, 1.1, brand=None),
        _make_product(2, 1.1, brand=None),
    ),
    *_make_snapshots(
        "p3", None, None, _make_product(3, 5, brand=""), _make_product(3, 5, brand="")
    ),
    *_make_snapshots(
        "p3b", None, None, None, _make_product("3", 7.5, 2, brand="Unbranded")
    ),
    *_make_snapshots(
        "p4", _make_product(4, 2), _make_product(4, 2), _make_product(4, 2), None
    ),
    *_make_snapshots(
        "p5",
        _make_product(5, 0),
        _make_product(5, -1),
        _make_product(5, "4.33"),
        _make_product(5, 0, 0.5),
    ),
    *_make_snapshots("p6", None, None, None, _make_product(None, 9) | {"id": " 66 "}),
    *_make_snapshots(
        "p7",
        None,
        None,
        _make_product(7, 1),
        '{"product_id": 7, "product_retail_price": 1, "pack": {"units"',
    ),
    *_make_snapshots("p8", None, None, None, _make_product("", 1.5, brand=" Acme")),
    *_make_snapshots(
        "p9", None, None, None, json.dumps(_make_product(9, 2)) + " and more"
    ),
    *_make_snapshots("p10", None, None, None, json.dumps([_make_product(10, 2)])),
    *_make_snapshots("p11", None, None, None, _make_product(5_000_000_000, 2)),
    *(
        document_row(
            f"spliced{n}", SNAPSHOT_TIMES[-1], json.dumps(_make_product(12, 2)) + suffix
        )
        for n, suffix in enumerate(JSON_INJECTION_SUFFIXES)
    ),
]

CUSTOMERS = [
    *_make_snapshots(
        "c1",
        _make_customer("c1"),
        _make_customer("c1", "Birch"),
        _make_customer("c1"),
        _make_customer("c1", email="a@mail.example"),
    ),
    *_make_snapshots(
        "c2",
        _make_customer(2),
        None,
        _make_customer("2"),
        _make_customer(2, email=" A@MAIL.EXAMPLE ", phone="+999 1"),
    ),
    *_make_snapshots(
        "c3",
        _make_customer(10, None),
        _make_customer(10, None),
        _make_customer(10, ""),
        _make_customer(10, phone=" +999 1"),
    ),
    *_make_snapshots(
        "c4",
        _make_customer(4, total_children=2),
        _make_customer(4, total_children="2"),
        _make_customer(4),
        None,
    ),
    *_make_snapshots(
        "c5",
        None,
        None,
        _make_customer(9, email=""),
        _make_customer(9, email=" ", phone=""),
    ),
    *_make_snapshots("c5b", None, None, _make_customer(9, "Cedar"), None),
    *_make_snapshots(
        "c6",
        None,
        None,
        None,
        _make_customer(6, email="+999 1", phone=" ", total_children=3_000_000_000),
    ),
    *_make_snapshots("c7", _make_customer(None), "not JSON", "null", {"id": 77}),
    *(
        document_row(
            f"spliced{n}", SNAPSHOT_TIMES[-1], json.dumps(_make_customer(12)) + suffix
        )
        for n, suffix in enumerate(JSON_INJECTION_SUFFIXES)
    ),
]

POS_TRANSACTIONS = [
    *[transaction_row()] * 3,
    *(
        transaction_row(quantity=text)
        for text in (" 3 ", "+2", "0", "-1", "2.5", "two", "", None)
    ),
    *(transaction_row(quantity=text) for text in ("2147483648", "\t4", "4\n")),
    *[transaction_row(product="2", quantity="2147483647", customer="bulk")] * 2,
    *(
        transaction_row(day)
        for day in (
            " 2024-02-29 ",
            "2023-02-29",
            "3/1/2024",
            "n/a",
            "",
            None,
            "2024",
            "2024-3-1",
        )
    ),
    *(
        transaction_row(day)
        for day in (
            "2024-03-01 23:59:59",
            "2024-03-01 24:00:00",
            "2024-03-01 12:00:00",
            "2023-12-31",
        )
    ),
    *(
        transaction_row(product=product)
        for product in ("3", "4", "5", "7", " 1", "01", "", None, "unknown")
    ),
    *(
        transaction_row(store=store, product="2")
        for store in ("s2", "s3", "s4", "s5", "s1 ", "", None)
    ),
    *(
        transaction_row("2023-06-01", customer=customer, loaded="2023-06-01 03:00:00")
        for customer in ("c1", "2", "4", "", None)
    ),
    *(
        transaction_row(day, "2", "2", loaded=day)
        for day in ("2021-03-05", "2023-03-05", "2023-07-01", "2024-01-01")
    ),
    transaction_row(stock='see "back room",\nshelf 4'),
    (
        None,
        None,
        None,
        None,
        None,
        None,
        "empty row.csv",
        utc_datetime("2024-03-31 23:59:59"),
    ),
    *(
        transaction_row(
            str(date(2024, 1, 1) + timedelta(day_offset)), product, "10", "s2"
        )
        for day_offset in range(21)
        for product in ("1", "2", "3", "4")[
            : 2 if day_offset == 0 else 3 if day_offset == 1 else 4
        ]
    ),
]

STORES = [
    store_row("s1", "2024-01-03"),
    store_row("s1", "2024-01-01"),
    store_row("s1", "2024-01-02", phone="+999 5"),
    *[store_row("s1", "2024-01-04", kind="depot")] * 2,
    store_row("s2", "2024-01-01", region="r2", name='The "Big", One'),
    store_row("s2", "2024-01-01", region="r2", name=None, file="b"),
    store_row("s3", "2024-01-01"),
    store_row("s4", "2024-01-01", region=None, city=None, state=None),
    store_row("s5", "2024-01-01", region="r3", state="South"),
    store_row("idle", "2024-01-01", region="gone"),
    store_row("", "2024-01-01", name=""),
    store_row(None, "2024-01-01"),
]

_REGIONS = [
    ("r1", "D1", "Coast"),
    ("r2", "D2", "Plains"),
    ("r2", "D2", "PLAINS"),
    ("r3", "D3", None),
    (None, "D4", "Coast"),
]
_DATE_STRINGS = (
    "2023-12-31",
    "2024-01-01",
    "2024-01-08",
    " 2024-03-01 ",
    "2024-03-01 10:00:00",
    "2024-02-30",
    "3/2/2024",
    None,
)
_RETURNS = (
    ("1", "2"),
    ("1", " 1"),
    ("1", "2.5"),
    ("1", "-1"),
    (None, "1"),
    ("never sold", "4"),
)

_CORRUPT_PAYLOADS = (
    None,
    b"",
    b"heartbeat",
    b'{"quantity": 1',
    b"[]",
    b"17",
    b'{"order_id": "\xff"}',
    b"{} {}",
    b"{}",
)

_ORDERS = [
    *[order()] * 2,
    order(unit_price=None),
    order(unit_price="2.5", customer_id="no price"),
    *(order(quantity=quantity) for quantity in (0, -1, "2", 2.5, None, 3_000_000_000)),
    *(order(product_id=product) for product in (1, "3", "4", "5", "", None)),
    order(product_id="unknown", quantity=0, customer_id=None),
    *(order(customer_id=customer) for customer in ("", None, 2)),
    order(order_id=None, store_id=None),
    order("2024-03-01T10:01:00Z", order_id=None),
    order("2024-03-01T00:00:00Z", order_id=""),
    order("2024-02-29T23:59:30Z"),
    *(
        order(transaction_date=text)
        for text in (
            "3/1/2024T11:00:00Z",
            "12/31/2023T23:00:00-09:00",
            "2024-03-02T01:00:00+05:30",
            "2024-03-01",
        )
    ),
    *(
        order(transaction_date=text)
        for text in (
            "2024-03-01 11:34:33",
            "2/30/2024T11:00:00Z",
            "pending",
            "2024",
            None,
        )
    ),
    order(transaction_date="pending", event_timestamp="just now"),
    order(event_timestamp="2024-03-01T10:00:30.250", coupon={"code": "ÉTÉ"}),
    *_CORRUPT_PAYLOADS,
    *((json.dumps(order()) + suffix).encode() for suffix in JSON_INJECTION_SUFFIXES),
]

_INVENTORY_READINGS = [
    *(
        inventory_reading(f"2024-03-01T{time_of_day}Z", level)
        for time_of_day, level in [
            ("10:01:01", 50),
            ("00:00:10", 20),
            ("09:59:59", 5),
            ("10:00:00", 21),
            ("10:01:00", 0),
        ]
    ),
    *[inventory_reading("2024-03-01T11:00:00Z", 90, restock_flag=True)] * 2,
    inventory_reading("2024-03-01T16:30:00+05:30", 3),
    inventory_reading(None, 99),
    *(inventory_reading("2024-03-02T00:00:00Z", level) for level in (-1, "low", None)),
    inventory_reading("2024-02-01T00:00:00Z", 1, product_id=2),
    inventory_reading("2024-02-02T00:00:00Z", 2_147_483_647, product_id="2"),
    inventory_reading(
        "2024-02-01T00:00:00Z",
        1,
        product_id="3",
        reorder_threshold=None,
        restock_flag="true",
    ),
    *[inventory_reading("just now", 1, store_id=None)] * 2,
    *_CORRUPT_PAYLOADS,
    *(
        (json.dumps(inventory_reading("2024-03-05T00:00:00Z", 7)) + suffix).encode()
        for suffix in JSON_INJECTION_SUFFIXES
    ),
]

_EXPECTATION = {"name": "valid", "passed_records": 8, "failed_records": 2}
_LONG_TRACE = {"error": {"message": "", "trace": "😀" * 3001}}
_TRUNCATED_DETAILS = '{"flow_progress": {"status": "FAILED", "metrics"'

FLOW_EVENTS = [
    flow_event(
        1,
        "2024-03-01 10:00:00.000900",
        flow_progress_details(rows="12", expectations=[_EXPECTATION, _EXPECTATION]),
    ),
    flow_event(
        2,
        "2024-03-01 10:00:01.005100",
        flow_progress_details(rows="unknown", expectations=[]),
        text="first of a tie",
    ),
    flow_event(
        3, "2024-03-01 10:00:01.005100", flow_progress_details(rows=2.5), text=None
    ),
    flow_event(
        4,
        "2024-03-01 10:00:05",
        flow_progress_details(rows=7, expectations=_EXPECTATION),
        flow="other.orders",
    ),
    flow_event(
        5,
        "2024-03-01 11:00:00",
        flow_progress_details("FAILED") | _LONG_TRACE,
        update=None,
    ),
    flow_event(
        6, "2024-03-01 11:00:00", _TRUNCATED_DETAILS, flow="plain", text="failed"
    ),
    flow_event(
        7, "2024-03-01 11:00:00", None, flow="ends.with.", text="Failed to start"
    ),
    flow_event(
        8,
        "2024-03-01 11:00:00",
        {"error": "text"} | flow_progress_details(expectations=[{"name": None}]),
        update="u2",
    ),
    flow_event(
        9,
        "2024-03-01 11:00:00",
        flow_progress_details(),
        flow="pipelines.flowTimeMetrics.missingFlowName",
    ),
    flow_event(
        10,
        "2024-03-01 11:00:00",
        {"error": {"message": "no\norigin"}},
        flow=None,
        job=None,
    ),
    (
        11,
        utc_datetime("2024-03-01"),
        "update_progress",
        None,
        None,
        json.dumps({"error": {"message": "lost", "trace": None}}),
    ),
    flow_event(
        12,
        "2024-02-20 09:59:59",
        flow_progress_details(rows=100),
        job="job-0002-b",
        update="at the mark",
    ),
    flow_event(
        13,
        "2024-02-20 10:00:00",
        flow_progress_details(rows=5),
        job="job-0002-b",
        update="at the mark",
    ),
    flow_event(
        14,
        "2024-03-01 10:00:00",
        flow_progress_details(),
        job="job-0002-b",
        update="known",
    ),
    *(_make_lineage_event(20 + n, f"t{n + 1}", [f"t{n}"]) for n in range(10)),
    _make_lineage_event(31, "t5", ["t1", "t1", None, "t5", "t8"]),
    _make_lineage_event(32, None, ["t1"]),
    _make_lineage_event(33, "alone", []),
]

_OLD_CAPTURE = _make_capture_metadata(
    "job-0002-b", "at the mark", "orders", "2024-02-20T10:00:00"
)
_NEW_CAPTURE = _make_capture_metadata(
    "job-0002-b", "known", "orders", "2024-02-20T11:00:00+02:00"
)
_UNSORTED_JSON = '{"z": [1, {"b": 1.5}], "a": "é"}'
_METADATA = (
    None,
    "user=ann",
    '["user"]',
    '{"user": null}',
    '{"user": "cut',
    '{"user": "x"} y',
    _UNSORTED_JSON,
)
_METADATA += tuple('{"user": "x"}' + suffix for suffix in JSON_INJECTION_SUFFIXES)

AUDIT_ROWS = [
    audit_row(
        "2024-02-20 10:00:00", job="dlt_pipeline_job-0002", metadata=_OLD_CAPTURE
    ),
    audit_row(
        "2024-02-24 12:00:00", job="dlt_pipeline_job-0002", metadata=_NEW_CAPTURE
    ),
    audit_row("2024-02-24", job="dltXpipeline", metadata={"event_timestamp": "soon"}),
    *(
        audit_row("2024-03-01", "started", 0, None, None, metadata)
        for metadata in _METADATA
    ),
    *(
        audit_row("2024-03-01 08:00:00", "FAILED", 0, error="boom", metadata=metadata)
        for metadata in _METADATA
    ),
    audit_row("2024-03-01 08:00:00", seconds=0.0001),
    audit_row(
        "2024-03-01 09:00:00",
        "FAILED",
        error=None,
        metadata={"user": "eve@staff.example"},
    ),
    audit_row("2024-03-01 09:30:00", "success"),
    audit_row("2024-03-01 12:00:00.500000", "COMPLETED", -1),
    audit_row("2024-03-01 12:00:00", seconds=0.0002, env=""),
    audit_row("2024-03-02 12:00:00", "FAILED", env="a/b=c %41"),
    audit_row("2024-03-02", "", env="007"),
    *(
        audit_row("2024-02-01", "BENCHMARK", 1, seconds, step="probe")
        for seconds in (8.0, 0.0, -1.0, None)
    ),
    *(
        audit_row("2024-02-02", records=n, seconds=0.1 + 0.3 * n, step="straight")
        for n in range(1, 15)
    ),
    *(
        audit_row(
            "2024-02-02", records=n, seconds=90.0 if n == 9 else 1.0, step="spiky"
        )
        for n in range(1, 20)
    ),
    *(
        audit_row("2024-02-02", records=5, seconds=float(n), step="one size")
        for n in range(1, 7)
    ),
]

USERS = [
    *[("ann@staff.example", "Coast")] * 2,
    ("ann@staff.example", None),
    ("bob@staff.example", "Plains"),
    ("bob@staff.example", "South"),
    ("BOB@staff.example", " Coast"),
    ("cat@staff.example", None),
    ("dan@staff.example", "ALL_REGIONS (ADMIN)"),
    ("fay@staff.example", ""),
    (None, "Coast"),
]

TABLE_ROWS = {
    "pos_transactions": POS_TRANSACTIONS,
    "pos_stores": STORES,
    "pos_regions": [
        (*region, "regions.csv", utc_datetime("2024-01-01")) for region in _REGIONS
    ],
    "pos_calendar": [
        (day, "calendar.csv", utc_datetime("2024-01-01")) for day in _DATE_STRINGS
    ],
    "pos_returns": [
        (
            None,
            product,
            "s1",
            quantity,
            f"_r{n % 3}: ü+%.csv",
            utc_datetime("2024-03-03"),
        )
        for n, (product, quantity) in enumerate(_RETURNS)
    ],
    "customer_docs": CUSTOMERS,
    "product_docs": PRODUCTS,
    "order_messages": [
        kafka_row(n + n // 7, payload, n % 2) for n, payload in enumerate(_ORDERS)
    ],
    "inventory_messages": [
        kafka_row(32_760 + n + n // 12, payload)
        for n, payload in enumerate(_INVENTORY_READINGS)
    ],
    "flow_events": FLOW_EVENTS,
    "audit_logs": AUDIT_ROWS,
    "user_region_mapping": USERS,
}
