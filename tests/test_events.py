"""Price event cleaning: field rules on hand-made payloads and a brute-force check on the tables."""

from datetime import datetime, timezone
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quarry.operators.events import clean_events, event_outcomes, resolve_events, with_event_fields
from quarry.sources.tables import bronze_events

ARRIVAL = "2026-07-11T10:00:02+00:00"


def resolve(spark, *payloads):
    df = spark.createDataFrame(
        [(f"e{i:03d}", ARRIVAL, p) for i, p in enumerate(payloads)], "event_id string, received_text string, payload string"
    ).withColumn("received_at", F.to_timestamp("received_text"))
    return with_event_fields(df).orderBy("event_id").collect()


def test_a_further_batch_builds_no_field_rules(spark):
    payload = '{"id": "A", "price": 2}'
    first = resolve(spark, payload)
    with patch("quarry.operators.events.kind", side_effect=AssertionError("built again")):
        assert resolve(spark, payload) == first


def test_winning_fields_are_found_by_compiled_rules(spark):
    """No function over an array of values, which Spark interprets for each value."""
    landed = spark.createDataFrame([(ARRIVAL, "{}")], "received_text string, payload string").withColumn("received_at", F.to_timestamp("received_text"))
    plan = with_event_fields(landed)._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(" not in plan
    rows = resolve(
        spark,
        '{"id_producto": "", "component_id": null, "id": 0, "sku": "B", "precio": "", "price": false, "fecreg": 0, "fecha": "2024-01-02"}',
        '{"id_producto": [], "sku": "B", "price": 2, "producto": {}, "nombre": [], "name": [0], "forma_pago": 0, "payment_method": ""}',
    )
    assert [(r.component_id, r.price, r.time_text) for r in rows] == [("0", 0.0, "2024-01-02"), ("[]", 2.0, ARRIVAL)]
    assert (rows[1].component_name, rows[1].payment_method) == ("[0]", "")


def test_documented_payload(spark):
    r = resolve(spark, '{"component_id":"CPU-1","component_name":"CPU","price":350.5,"timestamp":"2026-07-11T10:00:00Z"}')[0]
    assert (r.currency, r.event_key, r.reason) == ("CLP", "122c63b94916dda310f0622107ed977f", None)


def test_producer_payload(spark):
    r = resolve(spark, '{"id_producto":7,"precio":12500000,"fecreg":"2026-07-11 10:00:00"}')[0]
    assert (r.component_id, r.component_name, r.event_key) == ("7", "7", "efc8aceeb4bc0e8c950811ed9d8bf299")


# Payloads below are made up for the test, including the deliberately broken ones.
PAYLOAD_CASES = [
        ('{"id":0,"price":0}', {"component_id": "0", "price": 0.0, "reason": None, "time_text": ARRIVAL}),
        ('{"id":"","sku":"A","precio":null,"price":" 12 "}', {"component_id": "A", "price": 12.0}),
        ('{"sku":"A","name":"B","price":1}', {"component_id": "B"}),
        ('{"id":"A","precio":"n/a","price":5}', {"reason": "price_not_numeric"}),
        ('{"id":"A"}', {"reason": "missing_field"}),
        ('{"price":1}', {"reason": "missing_field"}),
        ('{"ID":"A","price":1}', {"reason": "missing_field"}),
        ('{"id":"A","price":-1}', {"reason": "price_negative"}),
        ('{"id":"A","monto":30}', {"price": 30.0, "amount": 30.0}),
        ('{"id":"A","amount":30}', {"price": 30.0, "amount": None}),
        ('{"id":"A","price":true}', {"price": 1.0}),
        ('{"id":"A","price":"1_000"}', {"price": 1000.0}),
        ('{"id":"A","price":"1d"}', {"reason": "price_not_numeric"}),
        ('{"id":"A","price":1,"currency":null,"moneda":"USD"}', {"currency": None}),
        ('{"id":"A","price":1,"moneda":"USD"}', {"currency": "USD"}),
        ('{"id":"A","price":1,"cantidad":3.9}', {"quantity": 3}),
        ('{"id":"A","price":1,"cantidad":"3.9"}', {"quantity": None}),
        ('{"id":"A","price":1,"cantidad":"3"}', {"quantity": 3}),
        ('{"id":"A","price":1,"cantidad":4294967296}', {"reason": "invalid_value"}),
        ('{"id":"A","price":1,"producto":0,"nombre":"N"}', {"component_name": "N"}),
        ('{"id":"A","price":1,"fecha":"ayer"}', {"reason": "bad_time"}),
        ('{"id":"A","price":NaN}', {"reason": None, "price": None}),
        ('{"id":"A","price":Infinity}', {"reason": None, "price": float("inf")}),
        ('{"id":"A","price":1,"forma_pago":"","payment_method":"EFECTIVO"}', {"payment_method": "EFECTIVO"}),
        ('{"id":"A","price":1,"cliente":"C1","customer":"C2"}', {"customer": "C1"}),
        ('{"id":"A","price":1,"id":"B"}', {"component_id": "B"}),
        ('{"id":"A","price":1', {"reason": "corrupt"}),
        ('[{"id":"A","price":1}]', {"reason": "corrupt"}),
        ('{"id":"A","price":1} x', {"reason": "corrupt"}),
        ('{"component_id":"' + "X" * 61 + '","price":1}', {"reason": "invalid_value"}),
    ]


@pytest.fixture(scope="module")
def resolved_cases(spark):
    return resolve(spark, *[p for p, _ in PAYLOAD_CASES])


@pytest.mark.parametrize("index", range(len(PAYLOAD_CASES)))
def test_payload_rules(resolved_cases, index):
    payload, expect = PAYLOAD_CASES[index]
    r = resolved_cases[index].asDict()
    for k, v in expect.items():
        assert r[k] == v, (payload, k, r[k], v)


def test_same_key_first_wins(spark):
    # two sales made up for the test: same id, time and price, different customers
    a = '{"id":"A","price":1,"timestamp":"2026-07-11T10:00:00Z","customer":"X"}'
    b = '{"id":"A","price":1,"timestamp":"2026-07-11T10:00:00Z","customer":"Y"}'
    df = spark.createDataFrame(
        [("e2", "2026-07-11T10:00:05+00:00", b), ("e1", "2026-07-11T10:00:01+00:00", a)],
        "event_id string, received_text string, payload string",
    ).withColumn("received_at", F.to_timestamp("received_text"))
    outcomes = event_outcomes(resolve_events(df), ["received_at", "event_id"])
    out = {r.event_id: r.outcome for r in outcomes.collect()}
    assert out == {"e1": "kept", "e2": "duplicate"}
    kept = clean_events(outcomes).collect()
    assert [r.customer for r in kept] == ["X"]
