"""Build small source tables row by row. All names, addresses and malformed lines are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.orders.feed import FEED_FIELDS
from tillhouse.sales.channels import CHANNELS, STORE, Channel
from tillhouse.sources.schemas import SCHEMAS

FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2025, 3, 31)
LOADED_AT = datetime(2024, 12, 2, tzinfo=timezone.utc)


def to_date_key(day: date | str | None) -> int | None:
    """Return a date's surrogate key. Keys exceed 32 bits and decrease over time to catch reliance on key arithmetic."""
    if day is None:
        return None
    return 2**40 - 7 * date.fromisoformat(str(day)).toordinal()


def money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def make_order_record(
    order_id: str | None,
    ordered_at: str | None = "2024-12-01T10:00:00Z",
    **fields: object,
) -> dict:
    """Return an order record with all eleven feed fields, using valid defaults unless overridden."""
    defaults = {
        "customer_email": "ann@example.com",
        "item_category": "Home",
        "quantity": 1,
        "unit_price": 10.0,
    }
    return {
        **dict.fromkeys(FEED_FIELDS),
        **defaults,
        "order_id": order_id,
        "order_ts": ordered_at,
        "channel": "web",
        **fields,
    }


class ShopDataBuilder:
    """Buffer rows for the source tables. Each ``save`` appends the buffered rows as one Parquet file per table."""

    def __init__(self, folder: Path, calendar: bool = True):
        self.folder = folder
        self._rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._saves = 0
        if calendar:
            for day in (
                FIRST_DAY + timedelta(offset)
                for offset in range((LAST_DAY - FIRST_DAY).days + 1)
            ):
                self.add("date_dim", d_date_sk=to_date_key(day), d_date=day)

    def add(self, table: str, **row: object) -> None:
        self._rows[table].append(row)

    def customer(
        self, key: int, first_name="Ann", last_name="Lee", email=None, address=None
    ) -> None:
        attributes = {
            "c_first_name": first_name,
            "c_last_name": last_name,
            "c_email_address": email,
        }
        self.add(
            "customer_dim",
            c_customer_sk=key,
            c_customer_id=f"C{key}",
            c_current_addr_sk=address,
            **attributes,
        )

    def address(self, key: int, city: str | None, state: str | None) -> None:
        self.add(
            "customer_address",
            ca_address_sk=key,
            ca_address_id=f"A{key}",
            ca_city=city,
            ca_state=state,
        )

    def item(self, key: int, category="Home", item_class="lamps", text=None) -> None:
        attributes = {
            "i_category": category,
            "i_class": item_class,
            "i_item_desc": text,
            "i_product_name": f"P{key}",
        }
        self.add(
            "item_dim",
            i_item_sk=key,
            i_item_id=f"I{key}",
            i_current_price=money(key % 90),
            **attributes,
        )

    def sale(
        self,
        channel: Channel = STORE,
        customer=1,
        item=1,
        day="2024-12-01",
        amount=10,
        quantity=1,
        **details,
    ):
        """Add a sales row, ignoring detail columns that the channel does not have."""
        row = {
            channel.details[name]: value
            for name, value in details.items()
            if name in channel.details
        }
        keys = {
            channel.customer: customer,
            channel.item: item,
            channel.date: to_date_key(day),
        }
        self.add(
            channel.table,
            **row,
            **keys,
            **{channel.amount: money(amount), channel.quantity: quantity},
        )

    def order(
        self,
        order_id,
        ordered_at="2024-12-01T10:00:00Z",
        file="orders_1.json",
        loaded_at=LOADED_AT,
        **fields,
    ) -> None:
        self.add(
            "order_feed",
            **make_order_record(order_id, ordered_at, **fields),
            _ingested_at=loaded_at,
            _source_file=file,
        )

    def save(self) -> str:
        for name, rows in self._rows.items():
            if rows or not self._saves:
                table = pa.Table.from_pylist(
                    rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
                )
                (self.folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    table,
                    self.folder / f"{name}.parquet" / f"part-{self._saves}.parquet",
                )
                rows.clear()
        self._saves += 1
        return str(self.folder)


def build_dirty_shop(folder: Path) -> ShopDataBuilder:
    """Build skewed tables with assorted data quality issues. For each key, one value holds a third of the rows."""
    shop = ShopDataBuilder(folder)
    rng = random.Random(1)
    _add_dimensions(shop, rng)
    for _ in range(3):
        for _ in range(500):
            _add_sale(shop, rng)
        add_dirty_orders(shop, rng, 120)
        shop.save()
    _add_landing_lines(shop, rng)
    return shop


def add_dirty_orders(shop: ShopDataBuilder, rng: random.Random, count: int) -> None:
    """Add order records with conflicting duplicates, out-of-order arrivals, close timestamps and invalid values."""
    for _ in range(count):
        loaded_at = LOADED_AT + timedelta(hours=rng.randrange(-60, 60))
        record = _make_dirty_record(rng)
        shop.order(
            record.pop("order_id"),
            record.pop("order_ts"),
            f"orders_{_random_skewed_key(rng, 4)}.json",
            loaded_at,
            **record,
        )


def _random_skewed_key(rng: random.Random, key_count: int) -> int | None:
    """Return hot key 1 a third of the time; otherwise a key in 1..``key_count``, null or an orphan foreign key."""
    draw = rng.random()
    if draw < 1 / 3:
        return 1
    return (
        None
        if draw < 0.38
        else -rng.randrange(1, 4) if draw < 0.42 else rng.randrange(1, key_count + 1)
    )


def _add_dimensions(shop: ShopDataBuilder, rng: random.Random) -> None:
    for key in range(1, 121):
        email = rng.choice(
            [
                None,
                "",
                " HOT@example.com ",
                "hot@example.com",
                *[f"u{key // 2}@example.com"] * 4,
            ]
        )
        first_name = rng.choice(
            [None, " ", "Zoë", "ZOË ", "Zoe", "Иван", "ИВАН", "Ann"]
        )
        shop.customer(
            key,
            first_name,
            rng.choice(["Lee", "lee", "Okafor", None]),
            email,
            _random_skewed_key(rng, 40),
        )
    for key in range(1, 41):
        shop.address(
            key,
            rng.choice([None, "Springfield", "SALEM"]),
            rng.choice([None, "TX", "tx", "OR "]),
        )
        category = rng.choice([None, "Home", "Home", "HOME", " Toys", "Books"])
        shop.item(
            key,
            category,
            rng.choice([None, "lamps", "Lamps", "rugs", "émail", "kites"]),
            f"{category} thing",
        )
    for key in range(1, 9):
        start = FIRST_DAY + timedelta(rng.randrange(1000))
        period = {
            "p_start_date_sk": to_date_key(start),
            "p_end_date_sk": to_date_key(start + timedelta(key * 90 - 200)),
        }
        cost = money(rng.choice([None, 0, 500]))
        shop.add(
            "promotion",
            p_promo_sk=key,
            p_promo_id=f"P{key}",
            p_promo_name="Sale",
            p_cost=cost,
            **period,
        )
        shop.add(
            "store_dim",
            s_store_sk=key,
            s_store_id=f"S{key}",
            s_floor_space=rng.choice([None, 0, 80]),
        )


def _add_sale(shop: ShopDataBuilder, rng: random.Random) -> None:
    candidate_dates = [
        date(2024, 6, 14),
        date(2024, 12, 31),
        FIRST_DAY + timedelta(rng.randrange(1120)),
        None,
        date(1999, 1, 1),
    ]
    (sale_date,) = rng.choices(candidate_dates, [30, 1, 64, 3, 2])
    ship_date = sale_date and rng.choice(
        [None, sale_date + timedelta(rng.randrange(-2, 60))]
    )
    sale = {
        "channel": rng.choice(CHANNELS),
        "customer": _random_skewed_key(rng, 150),
        "item": _random_skewed_key(rng, 36),
        "day": sale_date,
        "amount": rng.choices(
            [None, 0, -5, 99999.99, rng.randrange(9000) / 100], [6, 2, 2, 0.2, 90]
        )[0],
        "quantity": rng.choice([None, 0, -1, 1, 1, 2, 3, 7]),
        "order_number": _random_skewed_key(rng, 90),
        "address_sk": _random_skewed_key(rng, 40),
        "store_sk": _random_skewed_key(rng, 6),
        "promo_sk": rng.choice([None, _random_skewed_key(rng, 7)]),
        "ship_date_sk": to_date_key(ship_date),
        "list_price": money(rng.choice([None, 0, 10, 30, 30])),
        "sales_price": money(rng.choice([None, 5, 10, 15, 30])),
        "coupon_amt": money(rng.choice([None, 0, 0, 3])),
        "net_profit": money(rng.choice([None, -4, 9.5])),
    }
    for _ in range(rng.choices([1, 3], [95, 5])[0]):
        shop.sale(**sale)


def _make_dirty_record(rng: random.Random) -> dict:
    event_time = datetime(2024, 11, 30, 21, tzinfo=timezone.utc) + timedelta(
        minutes=10 * rng.randrange(40)
    )
    tz = timezone(timedelta(minutes=rng.choice([0, -480, 330])))
    invalid_timestamp = rng.choice(
        [None, "soon", "2024-02-30T10:00:00Z", "2024-12-01", "2024-12-01T10:00:00"]
    )
    order_number = _random_skewed_key(rng, 120)
    return make_order_record(
        None if order_number is None else f"o{order_number}",
        (
            invalid_timestamp
            if rng.random() < 0.1
            else event_time.astimezone(tz).isoformat()
        ),
        customer_email=rng.choice(
            [
                None,
                "",
                " Hot@Example.com",
                "hot@example.com",
                f"u{_random_skewed_key(rng, 30)}@example.com",
            ]
        ),
        customer_name=rng.choice(
            [None, "Ann Lee", "Ann Le", "zoë  okafor", "Zoe Okafro"]
        ),
        customer_city=rng.choice([None, "salem", "Springfield"]),
        customer_state=rng.choice([None, "TX", "or"]),
        item_category=rng.choice([None, "Home", "home"]),
        item_name=rng.choice([None, 'a "b"\t😀', "Z", "a"]),
        quantity=rng.choice([None, -2, 1, 1, 2, 3, 5]),
        unit_price=rng.choice([None, -4.5, 0.0, 19.99, 7.25, 120.1, 300.0]),
    )


def _add_landing_lines(shop: ShopDataBuilder, rng: random.Random) -> None:
    for line_no in range(1, 201):
        record = _make_dirty_record(rng) | rng.choice(
            [{}, {"gift_wrap": True, "shipping_fee": 4}, {"coupon_code": "X"}]
        )
        line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        wrong_type_line = json.dumps(
            record
            | rng.choice([{"quantity": "two"}, {"quantity": 1.5}, {"unit_price": "9"}])
        )
        (text,) = rng.choices(
            [line, wrong_type_line, line[:40], "  ", "gateway timeout", "[1]"],
            [80, 8, 4, 3, 3, 2],
        )
        file = (
            f"orders_2024122{rng.choice([0, 4, 6, 6])}T000000.json"
            if line_no < 195
            else "_orders.json"
        )
        shop.add("order_landing", source_file=file, line_no=line_no, line_text=text)
