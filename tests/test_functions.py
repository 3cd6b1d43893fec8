"""Column functions: topics, ids, ABI words, exact decimals, time ranges."""

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from vaultflow.functions.decimal_math import (exact_management_fee,
                                              exact_performance_fee,
                                              exact_share_price)
from vaultflow.functions.ids import ID_NAMESPACE, uuid5_col
from vaultflow.functions.keccak import event_topic, keccak256
from vaultflow.functions.timecols import iso_text, range_start
from vaultflow.functions.words import word_overflows, word_to_address, word_to_decimal


def test_keccak_matches_known_digests():
    assert keccak256(b"").hex() == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    # the ERC-20 Transfer topic is public and well known
    assert event_topic("Transfer(address,address,uint256)") == (
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef")


def test_uuid5_matches_python(spark):
    names = ["00000000-0000-0000-0000-000000000001:100:0", "7707:0xabc", "ü:1"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(
        "n", uuid5_col(F.col("n")).alias("u")).collect()
    for r in rows:
        assert r.u == str(uuid.uuid5(uuid.UUID(ID_NAMESPACE), r.n))
    first = [r.u for r in rows if r.n.endswith(":100:0")][0]
    assert first == "bf880b2c-d1db-5f0c-b950-d5f3b2284c6e"


def test_words_decode_exactly_below_1e38(spark):
    values = [0, 1, 2**64, 2**64 + 5, 10**38 - 1, 10**38, 2**255, 2**256 - 1]
    df = spark.createDataFrame([(format(v, "064x"),) for v in values], "w string")
    rows = df.select(word_overflows(F.col("w")).alias("o"), word_to_decimal(F.col("w")).alias("d")).collect()
    for v, r in zip(values, rows):
        assert r.o == (v >= 10**38)
        if v < 10**38:
            assert int(r.d) == v
    addr = spark.createDataFrame([("000000000000000000000000ABCdef0123456789abcdef0123456789ABCDEF01",)],
                                 "w string").select(word_to_address(F.col("w"))).first()[0]
    assert addr == "0xabcdef0123456789abcdef0123456789abcdef01"


def test_exact_price_and_fees():
    assert exact_share_price(10**6, 10**18) == Decimal("0.000000000001000000")
    assert exact_share_price(5, 0) == Decimal(0)
    assert exact_share_price(2, 3) == Decimal("0.666666666666666667")
    # hour-12 row of the hand-made snapshot case: 1.001 price, 200 / 2000 bps
    assert exact_management_fee(1_001_000_000, 200, 12 * 3600) == Decimal("27424.657534")
    assert exact_performance_fee(Decimal("1.001"), Decimal(0), 10**9, 2000) == Decimal("200200000.000000")
    assert exact_performance_fee(Decimal("1.0015"), Decimal("1.002"), 10**9, 2000) is None
    assert exact_management_fee(0, 200, 3600) == Decimal("0.000000")


def test_range_start_clamps_month_end(spark):
    as_of = dt.datetime(2024, 3, 31)
    row = spark.range(1).select(range_start(as_of, "1m").alias("m"), range_start(as_of, "24h").alias("h"),
                                range_start(as_of, "1y").alias("y")).first()
    assert row.m == dt.datetime(2024, 2, 29)
    assert row.h == dt.datetime(2024, 3, 30)
    assert row.y == dt.datetime(2023, 3, 31)
    assert range_start(as_of, "all") is None and range_start(as_of, "bogus") is None


def test_iso_text(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 3, 4, 5),), (dt.datetime(2025, 1, 2, 3, 4, 5, 120000),),
                                (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_text(F.col("t"))).collect()] == [
        "2025-01-02T03:04:05", "2025-01-02T03:04:05.12", None]
