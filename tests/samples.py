"""Build small source datasets for tests. All plants, products, customers and notes are fictional."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lotline.sources.tables import (
    FAMILY_LEADS,
    KPI_TARGETS,
    PLANT_CHANGES,
    PLANTS,
    PRODUCT_CHANGES,
    PRODUCTS,
    RAW_BATCHES,
    RAW_CUSTOMERS,
    RAW_LINKS,
    RAW_ORDERS,
    RAW_SHIPMENTS,
    RAW_TABLES,
    REGION_UNITS,
    ROLE_UNITS,
    SOURCE_MANIFEST,
    TRANSIT_LANES,
    Table,
)

NAN = float("nan")
N_SETTLED = 1000

RawRow = tuple[Table, dict]

MASTER_ROWS = {
    PLANTS: [
        ("P1", 'Mill "One", Hall 2', "North"),
        ("007", "Ånnex", "South"),
        ("IDLE", "Greenfield", "North"),
    ],
    PRODUCTS: [
        ("A", "Liquid", "bags", 100),
        ("B", "Powder", "vials", 60),
        ("C", "Unlisted", "tins", 80),
    ],
    FAMILY_LEADS: [("Liquid", 20), ("Powder", 30)],
    TRANSIT_LANES: [
        ("North", "North", 2),
        ("North", "South", 6),
        ("South", "South", 3),
    ],
    REGION_UNITS: [("North", "Unit N"), ("South", "Unit S"), ("East", "Unit E")],
    ROLE_UNITS: [
        ("north_a", "Unit N"),
        ("north_b", "Unit N"),
        ("south", "Unit S"),
        ("vets", "Unit V"),
    ],
    KPI_TARGETS: [
        ("P1", "otif_pct", 20.0),
        ("P1", "backorder_rate_pct", 1.0),
        ("007", "rft_pct", NAN),
        ("IDLE", "otif_pct", 90.0),
        ("p1", "rft_pct", 50.0),
    ],
    PLANT_CHANGES: [
        ("007", 1, True, "", ""),
        ("7", 1, False, "Seven", "East"),
        ("never listed", 1, True, "", ""),
        ("P1", 2, False, "Renamed", "East"),
        ("007", 3, False, "Back", "South"),
    ],
    PRODUCT_CHANGES: [("C", 3, True, "", "", 0)],
    SOURCE_MANIFEST: [
        *[(1, "raw_orders", 5, 0)] * 2,
        (2, "raw_orders", 5, 0),
        (3, "raw_orders", 9000, 29),
        (4, "raw_orders", 0, 31),
        (5, "raw_batches", None, 30),
        (6, "raw_batches", 3, 30),
        (7, "RAW_ORDERS", 3, 30),
    ],
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
VALID_VALUES = {
    "plant_id": "P1",
    "product_id": "A",
    "customer_id": "C1",
    "batch_id": "B1",
    "order_date_day": 10,
    "promised_date_day": 30.0,
    "qty_ordered": 10,
    "ship_date_day": 20.0,
    "delivery_date_day": 25.0,
    "qty_shipped": 10,
    "batch_start_day": 1,
    "batch_mfg_end_day": 11.0,
    "batch_release_day": 15.0,
    "qc_result": "Pass",
    "deviation_count": 0,
    "right_first_time": True,
    "region": "North",
    "business_unit": "Unit N",
    "extract_day": 40,
}


def raw_row(table: Table, key: str, **overrides) -> list[RawRow]:
    """Build a row from valid, on-time, in-full defaults with ``overrides`` applied."""
    assert overrides.keys() <= VALID_VALUES.keys()
    merged = {**VALID_VALUES, **overrides, table.key[0]: key}
    return [(table, {name: merged[name] for name in table.columns})]


def order(order_id: str, **overrides) -> list[RawRow]:
    return raw_row(RAW_ORDERS, order_id, **overrides)


def shipment(order_id: str, **overrides) -> list[RawRow]:
    return raw_row(RAW_SHIPMENTS, order_id, **overrides)


def link(order_id: str, **overrides) -> list[RawRow]:
    return raw_row(RAW_LINKS, order_id, **overrides)


def make_order_line_rows(order_id: str, **overrides) -> list[RawRow]:
    return (
        order(order_id, **overrides)
        + shipment(order_id, **overrides)
        + link(order_id, **overrides)
    )


def make_batch_rows(batch_id: str = "B1", **overrides) -> list[RawRow]:
    return raw_row(RAW_BATCHES, batch_id, **overrides)


def make_customer_rows(customer_id: str = "C1", **overrides) -> list[RawRow]:
    return raw_row(RAW_CUSTOMERS, customer_id, **overrides)


def to_arrow_table(table: Table, rows: Iterable[RawRow]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.fields.items()]
    )
    return pa.Table.from_pylist(
        [record for row_table, record in rows if row_table is table], schema
    )


def write_sources(
    source_dir: Path,
    *groups: list[RawRow],
    master: Mapping[Table, list[tuple]] | None = None,
) -> str:
    """Write all raw and master tables to ``source_dir`` and return its path."""
    master_rows = {**MASTER_ROWS, **(master or {})}
    rows = [row for group in groups for row in group]
    rows += [
        (table, dict(zip(table.columns, row, strict=True)))
        for table in master_rows
        for row in master_rows[table]
    ]
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in (*RAW_TABLES, *master_rows):
        pq.write_table(
            to_arrow_table(table, rows), source_dir / f"{table.name}.parquet"
        )
    return str(source_dir)


def write_stream_input(input_dir: Path, name: str, *groups: list[RawRow]) -> None:
    """Write one Parquet file per raw table to a stream's input directory."""
    rows = [row for group in groups for row in group]
    for table in RAW_TABLES:
        (input_dir / table.name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table, rows), input_dir / table.name / f"{name}.parquet"
        )


def generate_mostly_valid_rows() -> list[RawRow]:
    """Generate ``N_SETTLED`` valid order lines over two months, plus a few late, corrected and misspelt rows."""
    groups = [
        *(
            make_customer_rows(f"C{n}", business_unit=["Unit N", "Unit S", None][n % 3])
            for n in range(200)
        ),
        *(
            make_order_line_rows(
                f"O{n}", customer_id=f"C{n % 200}", order_date_day=n % 60
            )
            for n in range(N_SETTLED)
        ),
        *(
            make_order_line_rows(f"O{day}x", extract_day=day)
            for day in (300, 600, 700, 722, 740)
        ),
        *(
            shipment(f"O{n}", qty_shipped=4, extract_day=680 + n % 67)
            for n in range(0, N_SETTLED, 50)
        ),
        make_customer_rows("C7", business_unit="Unit E", extract_day=730),
        order("O8", qty_ordered=0, extract_day=730),
        make_batch_rows()
        + make_batch_rows("B2", plant_id="007")
        + make_batch_rows("B3", plant_id="p1"),
        make_order_line_rows("of 007", batch_id="B2")
        + make_order_line_rows("of p1", batch_id="B3")
        + make_order_line_rows("of c1", customer_id="c1"),
    ]
    return [row for group in groups for row in group]


def generate_dirty_rows(seed: int = 7, n_orders: int = 900) -> list[RawRow]:
    """Generate deliberately corrupted extracts, with ties on every boundary and hot customer, batch and order keys."""
    rng = random.Random(seed)
    days = [-31, -1, 0, 29, 30, 59, 60, 119, 149, 689, 690, 719, 750, 760]
    dirty_plant_ids = [
        None,
        "",
        "7",
        "p1",
        " P1",
        "a/b=%20c",
        "Pø",
        "__HIVE_DEFAULT_PARTITION__",
        "P" * 300,
    ]
    dirty_product_ids = [None, "", "a", "A "]

    def maybe_corrupt(value, *dirty_values):
        return value if rng.random() < 0.92 else rng.choice(dirty_values)

    def random_extract_day() -> int:
        return rng.choice([-2, 0, 29, 30, 300, 300, 600, 689, 690, 719, 719, 720, 749])

    def random_customer(key: str) -> list[RawRow]:
        region, unit = rng.choice(MASTER_ROWS[REGION_UNITS])
        return make_customer_rows(
            key,
            region=maybe_corrupt(region, None, "", "north", "South"),
            business_unit=maybe_corrupt(
                maybe_corrupt(unit, None),
                "",
                "Unit N ",
                "Unit S",
                'closed,\n"see note"',
            ),
            extract_day=random_extract_day(),
        )

    def random_batch(key: str) -> list[RawRow]:
        start_day = rng.choice(days)
        mfg_end_day = start_day + rng.choice([0, 1, 7.5, 29, 30, -2.5])
        return make_batch_rows(
            key,
            plant_id=maybe_corrupt(rng.choice(["P1", "007"]), *dirty_plant_ids),
            product_id=maybe_corrupt(rng.choice("AABC"), *dirty_product_ids),
            batch_start_day=maybe_corrupt(start_day, None),
            batch_mfg_end_day=maybe_corrupt(mfg_end_day, None, NAN),
            batch_release_day=maybe_corrupt(
                mfg_end_day + rng.choice([0, 0.0625, 5, 12.5, 25, 30, -1]), None, NAN
            ),
            qc_result=maybe_corrupt(
                rng.choice(["Pass", "Pass", "Conditional Pass", "Fail"]),
                None,
                " fAIL ",
                "faıl",
                "pass",
            ),
            deviation_count=maybe_corrupt(rng.choice([0, 0, 0, 1, 2, 3]), None, -1),
            right_first_time=rng.choice([True, True, False, None]),
            extract_day=random_extract_day(),
        )

    def random_order(key: str, day: int) -> list[RawRow]:
        return order(
            key,
            plant_id=maybe_corrupt(rng.choice(["P1", "P1", "007"]), *dirty_plant_ids),
            product_id=maybe_corrupt(rng.choice("AABC"), *dirty_product_ids),
            customer_id=maybe_corrupt(
                f"C{max(rng.randrange(-30, 60), 0)}",
                None,
                "",
                "c1",
                " C2",
                "note " * 600,
            ),
            order_date_day=maybe_corrupt(day, None, rng.choice(days)),
            promised_date_day=maybe_corrupt(
                day + rng.choice([-3, 20, 30, 30, 30.5]), None, NAN
            ),
            qty_ordered=maybe_corrupt(10, None, 0, -5, 4, 250),
            extract_day=random_extract_day(),
        )

    def random_shipment(key: str, day: int) -> list[RawRow]:
        return shipment(
            key,
            ship_date_day=maybe_corrupt(
                day + rng.choice([-1, 5, 5, 18.25, 31]), None, NAN
            ),
            delivery_date_day=maybe_corrupt(
                day + rng.choice([-0.5, 8, 8, 20, 29.9, 30, 30.1, 55]), None, NAN
            ),
            qty_shipped=maybe_corrupt(rng.choice([10] * 8 + [4, 0]), None, -1, 7, 250),
            extract_day=random_extract_day(),
        )

    def random_link(key: str, day: int) -> list[RawRow]:
        batch_id = maybe_corrupt(
            f"B{max(rng.randrange(-45, 90), 0)}", None, "UNASSIGNED", "b1", "B1;B2"
        )
        return link(key, batch_id=batch_id, extract_day=random_extract_day())

    rows = make_batch_rows("B0", extract_day=0) + make_customer_rows("", extract_day=0)
    for factory, keys in (
        (random_customer, [f"C{n}" for n in range(60)]),
        (random_batch, [f"B{n}" for n in range(1, 90)]),
    ):
        rows += [
            row
            for key in keys
            for _ in range(rng.choice([1, 1, 2, 4]))
            for row in factory(key)
        ]
    for order_index in range(n_orders):
        key, day = rng.choice(["O", "O", "o", "Ö", "Ｏ", "\U0001d40e"]) + str(
            order_index
        ), rng.choice(days)
        for factory in (random_order, random_shipment, random_link):
            n_versions = (
                60 if order_index == 0 else maybe_corrupt(rng.choice([1, 1, 2, 3]), 0)
            )
            rows += [row for _ in range(n_versions) for row in factory(key, day)]
    rows += rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows
