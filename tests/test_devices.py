"""Device message decoding, quarantine reasons, exact statistics and the
two-decimal encoding."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest

from quarry.operators import devices

SCHEMA = ("topic string, partition int, offset long, timestamp timestamp, "
          "timestamp_type int, key binary, value binary")
BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def records(spark, payloads, seconds=None):
    rows = []
    for i, p in enumerate(payloads):
        at = BASE + dt.timedelta(seconds=(seconds[i] if seconds else i))
        rows.append(("device-status", 0, i, at, 0, None,
                     None if p is None else bytearray(p.encode("utf-8"))))
    return spark.createDataFrame(rows, SCHEMA)


def test_reasons(spark):
    payloads = [
        '{"timestamp":1,"device":"d1","value":1.5}',
        '{ "value" : "2.25", "device": "d2" }',
        None,
        '{"timestamp":1,"device":"d1","value":',
        '{"timestamp":1,"device":"d1","value":NaN}',
        'null',
        '{"timestamp":1,"device":"d1","value":1.0,"unit":"C"}',
        '{"timestamp":1,"device":"d1"}',
        '{"timestamp":1,"device":"d1","value":null}',
        '{"timestamp":1,"device":"d1","value":"n/a"}',
        '{"timestamp":1,"device":"d1","value":"NaN"}',
        '{"timestamp":1,"device":"d1","value":true}',
        '{"timestamp":1,"device":"d1","value":1.5} trailing',
    ]
    df = records(spark, payloads)
    reasons = {r.offset: r.reason for r in devices.quarantine(df).collect()}
    assert reasons == {2: "no_payload", 3: "bad_json", 4: "bad_json", 5: "bad_json",
                       6: "unknown_field", 7: "no_value", 8: "no_value", 9: "bad_value",
                       10: "bad_value", 11: "bad_value", 12: "bad_json"}
    good = {r.offset: (r.value, r.device, r.event_time) for r in
            devices.decode_readings(df).collect()}
    assert good[0][0] == 1.5 and good[1] == (2.25, "d2", dt.datetime(1970, 1, 1))
    summary = {r.reason: (r.records, r.first_offset) for r in
               devices.validation_summary(df).collect()}
    assert summary["ok"] == (2, 0) and summary["bad_json"] == (4, 3)
    assert sum(v[0] for v in summary.values()) == len(payloads)


def test_encoding_rounds_half_up(spark):
    payloads = [f'{{"timestamp":5,"device":"d","value":{v}}}' for v in ("1.005", "-1.005", "1.5")]
    payloads.append('{"value":2}')
    msgs = [r.message for r in devices.encode_messages(
        devices.decode_readings(records(spark, payloads))).orderBy("offset").collect()]
    assert msgs == ['{"timestamp":5,"device":"d","value":1.01}',
                    '{"timestamp":5,"device":"d","value":-1.01}',
                    '{"timestamp":5,"device":"d","value":1.50}',
                    '{"timestamp":0,"device":null,"value":2.00}']


def test_minute_stats_exact_mean_and_boundaries(spark):
    values = ["1.005", "2.11", "-0.335", "7", "3.3333"]
    seconds = [0, 10, 59, 60, 61]
    payloads = [f'{{"value":{v}}}' for v in values]
    stats = devices.minute_stats(devices.decode_readings(records(spark, payloads, seconds)))
    rows = {r.window_start: r for r in stats.collect()}
    assert sorted(rows) == [BASE, BASE + dt.timedelta(minutes=1)]
    first = rows[BASE]
    exact = (Decimal("1.005") + Decimal("2.11") + Decimal("-0.335")) / 3
    expected_avg = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert first.readings == 3
    assert first.payload == f'{{"min":-0.34,"max":2.11,"avg":{expected_avg}}}'
    assert abs(first.avg_value - float(exact)) < 1e-12
    second = rows[BASE + dt.timedelta(minutes=1)]
    assert second.payload == '{"min":3.33,"max":7.00,"avg":5.17}'


def test_overall_and_late(spark):
    payloads = ['{"timestamp":%d,"device":"d","value":1}' % ms
                for ms in (int(BASE.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - 90_000,
                           int(BASE.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))]
    readings = devices.decode_readings(records(spark, payloads, [30, 31]))
    late = devices.late_readings_by_minute(readings).collect()
    assert len(late) == 1 and late[0].late_readings == 1 and late[0].max_delay_ms == 120_000
    overall = devices.stats_overall(readings).collect()[0]
    assert overall.readings == 2 and overall.payload == '{"min":1.00,"max":1.00,"avg":1.00}'


def test_strict_decoding_fails_on_bad_records(spark):
    df = records(spark, ['{"value":1}', '{"value":"n/a"}'])
    assert devices.decode_readings(df, on_error="fail").limit(0).collect() == []
    with pytest.raises(Exception, match="undecodable device record: bad_value"):
        devices.decode_readings(df, on_error="fail").collect()
    with pytest.raises(Exception, match="invalid device records"):
        devices.validation_summary(df, strict=True).collect()


def test_payload_is_exactly_one_object(spark):
    texts = ['{"value":1}{"value":2}', '{"value":1} x}', "{'value':1.5}", '{"value":1', '{"value":1.5} ']
    rows = [("t", 0, i, dt.datetime(2026, 3, 2), 0, None, bytearray(t.encode())) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                     "timestamp_type int, key binary, value binary")
    assert {r["offset"]: r["reason"] for r in devices.quarantine(df).collect()} == dict.fromkeys(range(4), "bad_json")


def test_large_readings_count(spark):
    rows = [(0, i, f'{{"value":{v}}}') for i, v in enumerate(["1e30", "1.5", "-0.001"])]
    df = spark.createDataFrame(rows, "partition int, offset long, value string").selectExpr(
        "partition", "offset", "timestamp'2026-03-02 00:00:10' as timestamp", "cast(value as binary) as value")
    readings = devices.decode_readings(df)
    stats = devices.stats_overall(readings).first()
    assert (stats.readings, stats.min_value, stats.max_value) == (3, -0.001, 1e30)
    assert stats.avg_value == pytest.approx(1e30 / 3)
    assert stats.payload.startswith('{"min":0.00,"max":1000000000000000000000000000000.00,"avg":3333333333333')
    messages = [r.message for r in devices.encode_messages(readings).orderBy("offset").collect()]
    assert messages[0] == '{"timestamp":0,"device":null,"value":1000000000000000000000000000000.00}'
    assert messages[2] == '{"timestamp":0,"device":null,"value":0.00}'
    assert devices.stats_overall(readings.where("false")).first().readings == 0


def test_means_are_exact_for_all_doubles(spark):
    draw = random.Random(5)
    groups = {
        "tiny": [4e-11], "cancelling": [1e300, 1.0, -1e300, 0.5], "negative": [-1e-300, -2.5e17, 3.0],
        "below half": [0.005, -1e-200], "half": [0.125, -0.125, 0.015], "large": [1e30, 1.5, -0.001],
        "thirds": [123456789.123, 0.1, 0.2], "zero": [0.0, -0.0], "opposite": [1e20, -1e20], "least": [5e-324],
        "digits": [0.0012345678901234567, 1234567.1234567891, 9007199254740993.0, 99999999.99999999]}
    for i in range(60):
        groups[f"any {i}"] = [draw.choice([-1, 1]) * draw.uniform(1, 10) * 10.0 ** draw.randint(-300, 299)
                              for _ in range(draw.randint(1, 9))]
        groups[f"near {i}"] = [draw.uniform(-1, 1) * 10.0 ** draw.randint(-12, 18) for _ in range(draw.randint(1, 40))]
    rows = [(name, value) for name, values in groups.items() for value in values]
    texts = dict(spark.createDataFrame(rows, "device string, value double")
                 .selectExpr("value", "cast(value as string)").collect())
    found = []
    for _ in range(2):
        draw.shuffle(rows)
        df = spark.createDataFrame(rows, "device string, value double").selectExpr(
            "*", "timestamp'2026-03-02 00:00:10' as arrival")
        stats = devices.finish_stats(devices.window_stats(df, "arrival", "device"), "device")
        found.append({r.device: (r.avg_value, r.payload.split('"avg":')[1][:-1]) for r in stats.collect()})
    assert found[0] == found[1]
    for name, values in groups.items():
        mean = sum(Fraction(texts[v]) for v in values) / len(values)
        cents = int(abs(mean) * 100 + Fraction(1, 2))
        with localcontext(prec=400):
            text = f"{Decimal(cents).scaleb(-2) * (-1 if mean < 0 and cents else 1):.2f}"
        assert found[0][name] == (float(mean), text), name
