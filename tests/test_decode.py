"""Log decoding: hand-written logs and an independent integer decoder."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vaultflow.operators.events import SPEC_BY_NAME, TRACKED_TOPICS, with_decoded_args
from vaultflow.sources.schemas import RAW_LOGS
from vaultflow.sources.tables import InputTables

# Hand-written logs: every word below is typed out, not produced by an encoder.
DEPOSIT_REQUEST_TOPIC = "0xbb58420bb8ce44e11b84e214cc0de10ce5e7c24d0355b2815c3d758b514cae72"
CONTROLLER = "000000000000000000000000" + "11" * 20
OWNER = "000000000000000000000000" + "22" * 20
REQUEST_7 = "00" * 31 + "07"
SENDER = "000000000000000000000000" + "33" * 20
ASSETS_1E18 = "0000000000000000000000000000000000000000000000000de0b6b3a7640000"
MAX_OK = "000000000000000000000000000000004b3b4ca85a86c47a098a223fffffffff"   # 10^38 - 1
TOO_BIG = "000000000000000000000000000000004b3b4ca85a86c47a098a224000000000"  # 10^38
STATE_TOPIC = "0x23ad33ab6a13a00aa7d06cd167b2abd03dec86af3cf3cc91759dcd3ae8411887"


def _log(idx, topics, data):
    t = list(topics) + [None] * (4 - len(topics))
    return (1, "0xVault", 10, idx, "0xtx", t[0], t[1], t[2], t[3], data)


def test_hand_written_logs(spark):
    rows = [
        _log(0, [DEPOSIT_REQUEST_TOPIC, CONTROLLER, OWNER, REQUEST_7], "0x" + SENDER + ASSETS_1E18),
        _log(1, [DEPOSIT_REQUEST_TOPIC, CONTROLLER, OWNER, REQUEST_7], "0x" + SENDER + MAX_OK),
        _log(2, [DEPOSIT_REQUEST_TOPIC, CONTROLLER, OWNER, REQUEST_7], "0x" + SENDER + TOO_BIG),
        _log(3, [DEPOSIT_REQUEST_TOPIC, CONTROLLER, OWNER], "0x" + SENDER + ASSETS_1E18),
        _log(4, [DEPOSIT_REQUEST_TOPIC, CONTROLLER, OWNER, REQUEST_7], "0x" + SENDER + ASSETS_1E18[:-2]),
        _log(5, [STATE_TOPIC], "0x" + "00" * 31 + "02"),
        _log(6, [STATE_TOPIC], "0x" + "00" * 31 + "03"),
    ]
    out = {r.log_index: r for r in with_decoded_args(spark.createDataFrame(rows, RAW_LOGS)).collect()}
    assert out[0].status == "ok" and out[0].event_type == "deposit_request"
    assert out[0].owner == "0x" + "22" * 20 and out[0].controller == "0x" + "11" * 20
    assert out[0].sender == "0x" + "33" * 20
    assert int(out[0].request_id) == 7 and int(out[0].assets) == 10**18
    assert out[0].shares is None and out[0].state is None
    assert out[1].status == "ok" and int(out[1].assets) == 10**38 - 1
    assert out[2].status == "amount_overflow" and out[2].assets is None
    assert out[3].status == "bad_topics"
    assert out[4].status == "bad_data"
    assert out[5].status == "ok" and out[5].state == 2
    assert out[6].status == "bad_state"


def _brute_decode(row):
    """Decode one raw log with Python integers, straight from the event layout."""
    spec = next(s for s in SPEC_BY_NAME.values() if s.topic0 == row.topic0)
    topics = [row.topic1, row.topic2, row.topic3]
    n_topics = sum(t is not None for t in [row.topic0, *topics])
    if n_topics != 1 + len(spec.indexed):
        return "bad_topics", {}
    data = row.data
    body = data[2:]
    if not (data.startswith("0x") and len(body) == 64 * len(spec.data)
            and all(c in "0123456789abcdefABCDEF" for c in body)):
        return "bad_data", {}
    words = [(a, (t[2:] if t.startswith("0x") else t)) for a, t in zip(spec.indexed, topics)]
    words += [(a, body[64 * i:64 * i + 64]) for i, a in enumerate(spec.data)]
    values = {}
    for arg, w in words:
        v = int(w, 16)
        if arg.abi == "uint256" and v >= 10**38:
            return "amount_overflow", {}
        values[arg.column] = ("0x" + w[-40:].lower()) if arg.abi == "address" else v
    if spec.name == "StateUpdated" and values["state"] > 2:
        return "bad_state", {}
    return "ok", values


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decoder_matches_integer_decoding(spark, scale):
    raw = InputTables(spark, data_dir(scale)).raw_logs.filter(F.col("topic0").isin(list(TRACKED_TOPICS)))
    decoded = with_decoded_args(raw).collect()
    assert decoded
    for r in decoded:
        status, values = _brute_decode(r)
        assert r.status == status, (r.chain_id, r.block_number, r.log_index)
        for col, v in values.items():
            got = getattr(r, col)
            assert (int(got) if col not in ("owner", "controller", "sender", "receiver", "referral",
                                            "from_address", "to_address", "account") else got) == v, col
