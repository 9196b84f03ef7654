"""Values of the price, demand and request reports on small tables. All rows are made up for the tests."""

import hashlib
import uuid
from datetime import datetime, timezone

import pytest

from quarry.operators import requests as rq
from quarry.plans import price_reports, trip_reports
from quarry.schemas import PRICE_FACT


def at(day, hour=0):
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


# "Mouse" is sold under two ids, k2 and k3 have one event time, C has no name, and k5 has no price
FACTS = [
    ("k1", "A", "Mouse", 10.0, "CLP", 2, 20.0, "card", "ann", at(1, 8)),
    ("k2", "B", "Mouse", 12.0, "USD", None, None, "cash", "bob", at(1, 9)),
    ("k3", "A", "Mouse", 13.0, "CLP", 1, None, None, "ann", at(1, 9)),
    ("k4", "C", None, 5.0, None, 4, 2.5, "card", None, at(2)),
    ("k5", "D", "Lamp", None, "CLP", None, None, None, "cy", at(3)),
]


def fact_table(spark):
    return spark.createDataFrame([(*row, row[-1], row[-1]) for row in FACTS], PRICE_FACT)


@pytest.fixture(scope="module")
def facts(spark):
    return fact_table(spark)


def values(report):
    """Rows as a set of tuples, with times as UTC instants."""
    def plain(v):
        return v.astimezone(timezone.utc) if isinstance(v, datetime) else tuple(v) if isinstance(v, list) else v

    return {tuple(map(plain, row)) for row in report.collect()}


def test_sales_reports(facts):
    assert values(price_reports.price_event_count(facts)) == {(5,)}
    assert values(price_reports.revenue_by_product(facts)) == {(1, "Mouse", 20.0), (2, "C", 2.5), (3, "Lamp", 0.0)}
    assert values(price_reports.units_by_product(facts)) == {(1, "C", 4), (2, "Mouse", 3), (3, "Lamp", 0)}
    assert values(price_reports.payment_distribution(facts)) == {("card", 2, 2 / 3), ("cash", 1, 1 / 3)}
    assert values(price_reports.revenue_by_product_currency(facts)) == {
        ("Mouse", "CLP", 2, 20.0), ("Mouse", "USD", 1, 0.0), ("C", None, 1, 2.5), ("Lamp", "CLP", 1, 0.0)
    }
    assert values(price_reports.customer_purchases(facts)) == {("ann", 2, 3, 20.0, 1), ("bob", 1, 0, 0.0, 1), ("cy", 1, 0, 0.0, 1)}


def test_sales_reports_without_sales(facts):
    assert values(price_reports.optional_field_presence(facts)) == {(True, True, True)}
    bare = facts.where("event_key IN ('k2', 'k5')")  # no amount and no quantity
    assert values(price_reports.optional_field_presence(bare)) == {(False, False, True)}
    assert values(price_reports.revenue_by_product(bare)) == set() == values(price_reports.units_by_product(bare))


def test_price_reports(facts):
    assert values(price_reports.latest_price_by_product(facts)) == {
        ("Mouse", 13.0, "CLP", at(1, 9)), ("C", 5.0, None, at(2)), ("Lamp", None, "CLP", at(3))
    }
    series = price_reports.price_series(facts).select("seq", "event_key", "label", "price", "event_timestamp")
    assert values(series) == {
        (1, "k1", "Mouse", 10.0, at(1, 8)), (2, "k2", "Mouse", 12.0, at(1, 9)), (3, "k3", "Mouse", 13.0, at(1, 9)),
        (4, "k4", "C", 5.0, at(2)), (5, "k5", "Lamp", None, at(3)),
    }
    assert values(price_reports.price_changes(facts)) == {
        ("k2", "Mouse", at(1, 9), 10.0, 12.0, 2.0), ("k3", "Mouse", at(1, 9), 12.0, 13.0, 1.0)
    }
    days = price_reports.daily_price_summary(facts).where("label = 'Mouse'")
    assert values(days) == {("Mouse", at(1).date(), 3, 10.0, 13.0, 35 / 3, 13.0)}
    assert values(price_reports.label_collisions(facts)) == {("Mouse", 2, ("A", "B"), 3)}


def test_heatmap_shows_the_busiest_zones_with_all_hours(spark):
    hours = [(5, 8), (5, 8), (5, 9), (9, 1), (9, 1), (7, 0), (7, 23), (3, 4)]  # zones 7 and 9 are equally busy
    found = trip_reports.zone_hour_heatmap(spark.createDataFrame(hours, "pu_location_id int, pickup_hour int"), k=2).collect()
    got = {(r["rank"], r.pu_location_id, r.trips): {h: n for h, n in enumerate(r[3:]) if n} for r in found}
    assert got == {(1, 5, 3): {8: 2, 9: 1}, (2, 7, 2): {0: 1, 23: 1}}
    assert all(len(r) == 27 and None not in r for r in found)


# bodies as senders might post them, the broken ones included
BODIES = {
    1: ('{"id":1}', at(1, 8)), 2: ('[{"a":7.0},[{"b":2}],3]', at(1, 9)), 3: ('"text"', at(1, 9)), 4: ('{"id":', at(1, 10)),
    5: ("[]", at(1, 7)), 6: ('{"id":1} x', at(1, 10)),
}


def event_id(request, pos):
    return str(uuid.UUID(hashlib.md5(f"{request}:{pos}".encode()).hexdigest()))


def test_requests(spark):
    rq.allow_repeated_keys(spark)
    rows = [(n, received, body) for n, (body, received) in BODIES.items()]
    parsed = rq.with_parsed_body(spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string"))
    assert values(rq.landed_events(parsed).select("event_id", "request_id", "pos", "payload", "dt", "hour")) == {
        (event_id(1, 0), 1, 0, '{"id":1}', "2024-01-01", "08"),
        (event_id(2, 0), 2, 0, '{"a":7.0}', "2024-01-01", "09"),
        (event_id(2, 1), 2, 1, '{"b":2}', "2024-01-01", "09"),
    }
    assert values(rq.request_rejects(parsed).select("request_id", "reason")) == {
        (3, "unsupported_type"), (4, "invalid_json"), (6, "invalid_json")
    }
    assert values(rq.request_receipts(parsed)) == {
        (1, "ok", 1, (event_id(1, 0),)), (2, "ok", 2, (event_id(2, 0), event_id(2, 1))), (3, "error", 0, ()),
        (4, "error", 0, ()), (5, "ok", 0, ()), (6, "error", 0, ()),
    }
    assert values(rq.recent_requests(parsed, k=2)) == {(1, 3, at(1, 9), '"text"', 4), (2, 2, at(1, 9), BODIES[2][0], 4)}
