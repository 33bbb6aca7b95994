"""Two small synthetic exports for the tests: a valid one, and one covering every kind of data quality issue."""

import json
import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketmill.model import SOURCE_SCHEMAS, TABLES, source_name
from marketmill.operators.frames import create_literal_df

NAN = float("nan")


def make_event(
    order="basket",
    kind="order_created",
    at="2023-01-10T09:00:00",
    customer="ana-1",
    **overrides,
) -> dict:
    """Build an event whose ID is derived from its other fields, including `overrides`."""
    fields = {
        "schema_version": 1,
        "event_type": kind,
        "order_id": order,
        "customer_id": customer,
        "timestamp": at,
    }
    fields = {**fields, "timestamp_basis": "source_local", **overrides}
    canonical_json = json.dumps(dict(sorted(fields.items())), separators=(",", ":"))
    return {**fields, "event_id": str(uuid.uuid5(uuid.NAMESPACE_URL, canonical_json))}


def message(
    offset: int, body, key=None, arrived="2023-01-10T09:00:05", topic="orders"
) -> tuple:
    """Build a message row from an event (keyed by its order ID by default) or from raw bytes."""
    if isinstance(body, dict):
        key = key or body["order_id"].encode()
        body = json.dumps(body, sort_keys=True).encode()
    return topic, 0, offset, key, body, datetime.fromisoformat(arrived)


def order(
    order_id,
    customer,
    status,
    purchase,
    approval=None,
    carrier=None,
    delivery=None,
    estimate=None,
) -> tuple:
    """Build an order row. Time components omitted from a timestamp are padded with zeros."""
    timestamps = (purchase, approval, carrier, delivery, estimate)
    return (
        order_id,
        customer,
        status,
        *(ts and ts + "0000-00-00 00:00:00"[len(ts) :] for ts in timestamps),
    )


def item(
    order_id, number, product, seller, price, freight, deadline="2023-01-20 12:00:00"
) -> tuple:
    return (
        order_id,
        number,
        product,
        seller,
        deadline,
        _parse_money(price),
        _parse_money(freight),
    )


def payment(order_id, number, value, kind="credit_card", installments=1) -> tuple:
    return order_id, number, kind, installments, _parse_money(value)


def review(order_id, review_id, score, answered, text=None) -> tuple:
    return order_id, review_id, score, None, text, "2023-01-21 00:00:00", answered


def make_product(product_id, category, weight, photos=1.0) -> tuple:
    return (
        product_id,
        category,
        30.0,
        200.0 + len(product_id),
        photos,
        weight,
        10.0,
        20.0,
        30.0,
    )


def sound() -> dict[str, list[tuple]]:
    """Return an export that passes both quality gates.

    Ana has two orders, Bo has one canceled order with no items, payments or reviews, and Cy has no orders.
    """
    on_time = (
        "2023-01-10 09",
        "2023-01-12",
        "2023-01-11",
        "2023-01-20 21",
        "2023-01-20",
    )
    three_days_late = (
        "2023-03-11 23:59:59",
        "2023-03-12 02:30",
        "2023-03-14",
        "2023-03-25",
        "2023-03-22",
    )
    return {
        "orders": [
            order("basket", "ana-1", "delivered", *on_time),
            order("slow", "ana-2", "delivered", *three_days_late),
            order("bare", "bo-1", "canceled", "2023-04-02 08"),
        ],
        "customers": [
            ("ana-1", "ana", 1234, "São Tomé", "AA"),
            ("ana-2", "ana", 77001, "sao tome", "BB"),
            ("bo-1", "bo", 55, "Vila Alta", None),
            ("cy-1", "cy", 1234, "São Tomé", "AA"),
        ],
        "items": [
            item("basket", 1, "kite", "north", "15.00", "2.50"),
            item("basket", 2, "kite", "north", "15.00", "0.00"),
            item("basket", 3, "lamp", "south", "50.00", "4.00"),
            item("slow", 1, "kite", "north", "18.00", "3.00"),
        ],
        "payments": [
            payment("basket", 1, "80.00", installments=3),
            payment("basket", 2, "6.50", "voucher", installments=0),
            payment("slow", 2, "21.00"),
        ],
        "reviews": [
            review("basket", "r1", 2, "2023-01-22 10:00:00"),
            review("basket", "r2", 5, "2023-01-23 10:00:00", " "),
            review("slow", "r2", 1, "2023-03-26 10:00:00"),
        ],
        "products": [
            make_product("kite", "pipas", 300.0, 3.0),
            make_product("lamp", "luzes", 0.0),
            make_product("idle", None, NAN),
        ],
        "sellers": [
            ("north", 1234, "\u00a0SÃO Tomé\t", "AA"),
            ("south", 99999, None, "CC"),
        ],
        "geolocation": [
            (1234, -23.0, -46.0, "São Tomé", "AA"),
            (1234, -23.0, -46.0, "São Tomé", "AA"),
            (1234, -23.0, -46.0, "sao tome", "AA"),
            (1234, -24.0, -47.0, "Alto", "BB"),
            (1234, -26.0, -49.0, None, "BB"),
            (1234, 40.0, -8.0, "Alto", "BB"),
            (77001, 5.3, -34.8, "Ponta", "BB"),
            (55, NAN, -40.0, "Vila Alta", "CC"),
        ],
        "translation": [("pipas", "kites"), ("pc_gamer", "gaming_computers")],
    }


def awkward() -> dict[str, list[tuple]]:
    """Extend the valid export with orphan rows, unparsable timestamps, invalid values and edge-case strings.

    Also adds the remaining sources: resent orders, order messages and CSV files.
    """
    tables = sound()
    tables["orders"] += [
        order(
            "stranger",
            "nobody",
            "delivered",
            "2023-12-31 23:59:59",
            delivery="2023-12-30",
            estimate="2024-01-05",
        ),
        order(
            "undated",
            "ana-1",
            "delivered",
            "2023-02-30",
            "2023-03-01T00:00:00",
            delivery="2023-03-09",
        ),
        order(
            "twin",
            "ana-1",
            "shipped",
            "2023-01-10 09",
            "2023-03-10",
            "2023-01-11",
            estimate="2023-01-20",
        ),
        order(
            "unpaid",
            "dé-1",
            "Delivered",
            "2024-01-01",
            delivery="2024-01-02",
            estimate="2024-01-01",
        ),
        order(
            'ç/"\\😀',
            "dé-1",
            "delivered",
            "2022-12-31 23:59:59",
            "2023-01-01",
            "2023-01-09",
            "2023-01-02",
        ),
        order("x" * 129, "bo-1", "created", "2023-06-01"),
    ]
    tables["customers"] += [
        ("dé-1", "dé", None, None, "aa"),
        ("ed-1", "Ed", 123456, "d´Oeste", "AA"),
    ]
    tables["items"] += [
        item("ghost", 1, "kite", "north", "999.99", "0.00"),
        item("stranger", 1, "unlisted", "nomad", "0.00", None, deadline="soon"),
        item("undated", 0, "twine", "south", None, "0.00"),
        item("undated", 1, "kite", "south", "-1.00", "1.00"),
        item("twin", 1, "mute", "north", None, None, deadline=None),
        *(
            item("unpaid", number, "twine", "east", f"{number}.10", "0.00")
            for number in range(1, 13)
        ),
    ]
    tables["payments"] += [
        payment("ghost", 1, "7.00", "not_defined"),
        payment("stranger", 1, "500.00", None, None),
        payment("stranger", 3, "0.00"),
        payment("undated", 0, "0.01"),
        payment("unpaid", 1, None, "Voucher"),
    ]
    tables["reviews"] += [
        review("ghost", "r1", 9, None),
        review("slow", "r0", None, "never", 'a, "b"\r\n\\'),
        review("slow", "r0", None, "never", 'a, "b"\r\n\\'),
        review("twin", "rZ", 4, "2023-01-01 00:00:00"),
        review("twin", "ra", 3, "2023-01-01 00:00:00"),
    ]
    tables["products"] += [
        make_product("twine", "fios", 5.0, NAN),
        make_product("mute", "mudo", 1e5, None),
    ]
    tables["sellers"] += [
        ("east", None, " ", None),
        ("Zed", 55, "Sa\u0303o  Tome", "AA"),
    ]
    tables["geolocation"] += [
        (55, None, -40.0, "Vila Alta", "CC"),
        (100000, -33.8, -73.9, None, None),
        *((99999, -10.0 - i % 4, -50.0 + i / 8, "Foz", "CC") for i in range(14)),
    ]
    tables["translation"] += [("fios", "kites"), ("mudo", None)]
    on_time_order, late_order, canceled_order, *other_orders = tables["orders"]
    tables["resent_orders"] = [
        *(
            on_time_order,
            on_time_order,
            (*late_order[:2], "SHIPPED", *late_order[3:6], None, late_order[7]),
            *other_orders,
        ),
        order(None, None, "lost", None),
        order(None, "ana-1", None, "yesterday, about noon"),
        order("new", "unheard-of", " delivered", "2023-05-02", "2023-05-01"),
    ]
    tables["order_messages"] = _make_edge_case_messages()
    tables["csv_files"] = _make_edge_case_files()
    return tables


def empty() -> dict[str, list[tuple]]:
    return {name: [] for name in SOURCE_SCHEMAS}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = SOURCE_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def write(tables: dict[str, list[tuple]], folder: Path) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(name, rows),
            folder / f"{source_name(name)}.parquet",
            write_statistics=False,
        )
    return str(folder)


def _make_edge_case_messages() -> list[tuple]:
    shipped_event = make_event("slow", "order_shipped", "2023-03-12T02:30:00.5")
    return [
        message(0, shipped_event, arrived="2023-06-01T00:00:00"),
        message(1, make_event(), key=b"another order"),
        message(
            2, make_event("novel", customer='dé/"😀"'), arrived="2023-01-11T09:00:00"
        ),
        message(3, None),
        message(5, make_event()),
        message(
            6,
            make_event("slow", "order_shipped", "2023-03-11T00:00:00"),
            arrived="2023-03-12T00:00:00.000001",
        ),
        message(7, make_event(kind="order_paid")),
        message(7, make_event(kind="order_paid"), topic="orders.replay"),
        message(3, None),
        message(8, json.dumps(make_event(), indent=1).encode(), key=b"basket"),
        message(9, shipped_event, arrived="2023-03-12T02:30:01"),
        message(10, make_event("bare", "review_submitted")),
    ]


def _make_edge_case_files() -> list[tuple]:
    files = {(1, f"{name}.csv"): b"a,b\n1,2\n" for name in TABLES}
    files |= {(2, name): content for (_, name), content in files.items()}
    files |= {
        (1, "notes.CSV"): b"\xff",
        (
            1,
            "reviews.csv",
        ): '\ufeffreview_score,order_id\r\n\r\n5,"é\r\n,"""\r\nfive'.encode(),
        (2, "extra.csv"): b"",
        (3, "orders.csv"): b'a,b\n1,"cut',
        (3, "items.csv"): b"a,b\n1,2,\n",
        (3, "sellers.csv"): b"a,b",
        (3, "reviews.csv"): b"a\n\xe9\n",
        (4, "readme.txt"): b"nothing today",
    }
    return [(*key, content, datetime(2023, 5, 1)) for key, content in files.items()]


def _parse_money(text: str | None) -> Decimal | None:
    return text and Decimal(text)


def frames(spark, tables: dict[str, list[tuple]]) -> dict:
    return {
        name: create_literal_df(spark, rows, SOURCE_SCHEMAS[name])
        for name, rows in tables.items()
    }
