"""Event layouts of the vault contracts and the log decoder.

Each tracked event is described once: its signature (whose Keccak-256 is
topic 0), its indexed arguments (read from topics 1..3) and its data
arguments (consecutive 32-byte words of ``data``). The decoder turns the
specs into plain Spark column expressions, so decoding runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.keccak import event_topic
from vaultflow.functions.words import (data_word, topic_word, word_overflows,
                                       word_to_address, word_to_decimal,
                                       word_to_small_int)
from vaultflow.sources.schemas import AMOUNT


@dataclass(frozen=True)
class Arg:
    column: str      # output column the argument fills
    abi: str         # address, uint256, uint40, uint16 or uint8


@dataclass(frozen=True)
class EventSpec:
    name: str
    event_type: str
    signature: str
    indexed: tuple[Arg, ...]
    data: tuple[Arg, ...]

    @property
    def topic0(self) -> str:
        return event_topic(self.signature)


def _a(column: str, abi: str = "address") -> Arg:
    return Arg(column, abi)


# The 14 tracked vault events, in the order of the vault ABI's argument lists.
EVENT_SPECS: tuple[EventSpec, ...] = (
    EventSpec("DepositRequest", "deposit_request",
              "DepositRequest(address,address,uint256,address,uint256)",
              (_a("controller"), _a("owner"), _a("request_id", "uint256")),
              (_a("sender"), _a("assets", "uint256"))),
    EventSpec("RedeemRequest", "redeem_request",
              "RedeemRequest(address,address,uint256,address,uint256)",
              (_a("controller"), _a("owner"), _a("request_id", "uint256")),
              (_a("sender"), _a("shares", "uint256"))),
    EventSpec("SettleDeposit", "settle_deposit",
              "SettleDeposit(uint40,uint40,uint256,uint256,uint256,uint256)",
              (_a("epoch_id", "uint40"), _a("settled_id", "uint40")),
              (_a("total_assets", "uint256"), _a("total_supply", "uint256"),
               _a("assets", "uint256"), _a("shares", "uint256"))),
    EventSpec("SettleRedeem", "settle_redeem",
              "SettleRedeem(uint40,uint40,uint256,uint256,uint256,uint256)",
              (_a("epoch_id", "uint40"), _a("settled_id", "uint40")),
              (_a("total_assets", "uint256"), _a("total_supply", "uint256"),
               _a("assets", "uint256"), _a("shares", "uint256"))),
    EventSpec("Deposit", "deposit",
              "Deposit(address,address,uint256,uint256)",
              (_a("sender"), _a("owner")),
              (_a("assets", "uint256"), _a("shares", "uint256"))),
    EventSpec("Withdraw", "withdraw",
              "Withdraw(address,address,address,uint256,uint256)",
              (_a("sender"), _a("receiver"), _a("owner")),
              (_a("assets", "uint256"), _a("shares", "uint256"))),
    EventSpec("DepositRequestCanceled", "deposit_canceled",
              "DepositRequestCanceled(uint256,address)",
              (_a("request_id", "uint256"), _a("controller")), ()),
    EventSpec("Transfer", "transfer",
              "Transfer(address,address,uint256)",
              (_a("from_address"), _a("to_address")),
              (_a("value", "uint256"),)),
    EventSpec("NewTotalAssetsUpdated", "total_assets_updated",
              "NewTotalAssetsUpdated(uint256)",
              (), (_a("total_assets", "uint256"),)),
    EventSpec("RatesUpdated", "rates_updated",
              "RatesUpdated((uint16,uint16),(uint16,uint16),uint256)",
              (),
              (_a("rate_old_management", "uint16"), _a("rate_old_performance", "uint16"),
               _a("rate_new_management", "uint16"), _a("rate_new_performance", "uint16"),
               _a("rates_timestamp", "uint256"))),
    EventSpec("Referral", "referral",
              "Referral(address,address,uint256,uint256)",
              (_a("referral"), _a("owner"), _a("request_id", "uint256")),
              (_a("assets", "uint256"),)),
    EventSpec("StateUpdated", "state_updated", "StateUpdated(uint8)",
              (), (_a("state", "uint8"),)),
    EventSpec("Paused", "paused", "Paused(address)", (), (_a("account"),)),
    EventSpec("Unpaused", "unpaused", "Unpaused(address)", (), (_a("account"),)),
)

SPEC_BY_NAME = {spec.name: spec for spec in EVENT_SPECS}
TOPIC_TO_SPEC = {spec.topic0: spec for spec in EVENT_SPECS}
TRACKED_TOPICS: tuple[str, ...] = tuple(TOPIC_TO_SPEC)
EVENT_TYPES = frozenset(spec.event_type for spec in EVENT_SPECS)


def topics_of(event_types: Iterable[str]) -> tuple[str, ...]:
    """The first topics of logs of these event types."""
    return tuple(spec.topic0 for spec in EVENT_SPECS if spec.event_type in event_types)


# Decoded argument columns and their Spark types.
ARG_COLUMNS: tuple[tuple[str, str], ...] = (
    ("owner", "string"), ("controller", "string"), ("sender", "string"),
    ("receiver", "string"), ("referral", "string"), ("from_address", "string"),
    ("to_address", "string"), ("account", "string"),
    ("request_id", "decimal(38,0)"), ("epoch_id", "bigint"), ("settled_id", "bigint"),
    ("assets", "decimal(38,0)"), ("shares", "decimal(38,0)"), ("value", "decimal(38,0)"),
    ("total_assets", "decimal(38,0)"), ("total_supply", "decimal(38,0)"),
    ("rate_old_management", "int"), ("rate_old_performance", "int"),
    ("rate_new_management", "int"), ("rate_new_performance", "int"),
    ("rates_timestamp", "decimal(38,0)"), ("state", "int"),
)

STATUS_OK = "ok"
_SMALL = {"uint40": (10, "bigint"), "uint16": (4, "int"), "uint8": (2, "int")}


_MAX_DATA_WORDS = max(len(spec.data) for spec in EVENT_SPECS)


def _word_slots(spec: EventSpec) -> list[tuple[Arg, str]]:
    """(argument, word slot) pairs: slots t1..t3 are topics, d0.. data words."""
    slots = [(arg, f"t{i + 1}") for i, arg in enumerate(spec.indexed)]
    slots += [(arg, f"d{i}") for i, arg in enumerate(spec.data)]
    return slots


def _slot_words() -> dict[str, Column]:
    words = {f"t{i}": topic_word(F.col(f"topic{i}")) for i in (1, 2, 3)}
    words.update({f"d{i}": data_word(F.col("data"), i) for i in range(_MAX_DATA_WORDS)})
    return words


def _decode_slot(arg: Arg, slot: str) -> Column:
    if arg.abi == "address":
        return F.col(f"__{slot}_addr")
    if arg.abi == "uint256":
        return F.col(f"__{slot}_dec")
    digits, dtype = _SMALL[arg.abi]
    return word_to_small_int(F.col(f"__{slot}"), digits, dtype)


def _switch(cases: list[tuple[str, Column]], name_col: Column) -> Column | None:
    """CASE event_name WHEN ... built from (event name, value) pairs."""
    if not cases:
        return None
    expr = F.when(name_col == cases[0][0], cases[0][1])
    for name, value in cases[1:]:
        expr = expr.when(name_col == name, value)
    return expr


def _status_for(spec: EventSpec) -> Column:
    n_topics = reduce(lambda a, b: a + b,
                      [F.col(f"topic{i}").isNotNull().cast("int") for i in range(4)])
    data_ok = (F.length("data") == 2 + 64 * len(spec.data)) & F.col("data").rlike("^0x[0-9a-fA-F]*$")
    big = [F.col(f"__{slot}_ovf") for arg, slot in _word_slots(spec) if arg.abi == "uint256"]
    overflow = reduce(lambda a, b: a | b, big) if big else F.lit(False)
    status = (F.when(n_topics != 1 + len(spec.indexed), F.lit("bad_topics"))
              .when(~data_ok, F.lit("bad_data"))
              .when(overflow, F.lit("amount_overflow")))
    if spec.name == "StateUpdated":
        too_big = F.col("__d0_ovf") | (F.col("__d0_dec") > F.lit(2))
        status = status.when(too_big, F.lit("bad_state"))
    return status.otherwise(F.lit(STATUS_OK))


def with_decoded_args(logs: DataFrame) -> DataFrame:
    """Add event_name, event_type, status and the decoded argument columns.

    Rows whose topic 0 is not a tracked event get a null event_name. Arguments
    are filled only for rows with status 'ok' and only those the event has.
    Each topic and data word is decoded once into helper columns, which the
    per-event expressions then pick from; this keeps generated code small.
    """
    topic = F.lower(F.col("topic0"))
    name_col = F.col("event_name")
    original = logs.columns
    out = logs.withColumn(
        "event_name", _switch([(s.topic0, F.lit(s.name)) for s in EVENT_SPECS], topic))
    words = _slot_words()
    out = out.select("*", *[w.alias(f"__{slot}") for slot, w in words.items()])
    helpers = []
    for slot in words:
        w = F.col(f"__{slot}")
        # convert a slot only for the events that hold that type in it
        as_uint = [sp.name for sp in EVENT_SPECS
                   for arg, sl in _word_slots(sp) if sl == slot and arg.abi == "uint256"]
        as_uint += ["StateUpdated"] if slot == "d0" else []
        as_addr = [sp.name for sp in EVENT_SPECS
                   for arg, sl in _word_slots(sp) if sl == slot and arg.abi == "address"]
        uses_uint = name_col.isin(*as_uint) if as_uint else F.lit(False)
        uses_addr = name_col.isin(*as_addr) if as_addr else F.lit(False)
        helpers += [F.when(uses_uint, word_overflows(w)).alias(f"__{slot}_ovf"),
                    F.when(uses_uint, word_to_decimal(w)).alias(f"__{slot}_dec"),
                    F.when(uses_addr, word_to_address(w)).alias(f"__{slot}_addr")]
    out = out.select("*", *helpers)
    out = out.withColumn(
        "event_type", _switch([(s.name, F.lit(s.event_type)) for s in EVENT_SPECS], name_col))
    out = out.withColumn(
        "status", _switch([(s.name, _status_for(s)) for s in EVENT_SPECS], name_col))
    ok = F.col("status") == STATUS_OK
    arg_exprs = []
    for column, dtype in ARG_COLUMNS:
        cases = [(spec.name, _decode_slot(arg, slot))
                 for spec in EVENT_SPECS for arg, slot in _word_slots(spec) if arg.column == column]
        expr = _switch(cases, name_col)
        value = F.when(ok, expr) if expr is not None else F.lit(None)
        arg_exprs.append(value.cast(dtype).alias(column))
    return out.select(*original, "event_name", "event_type", "status", *arg_exprs)


DECODED_COLUMNS = ("chain_id", "address", "block_number", "log_index", "event_name",
                   "status") + tuple(c for c, _ in ARG_COLUMNS)


def request_id_as_long(col: Column) -> Column:
    """Request ids as long; null when the uint256 exceeds the long range."""
    return F.when(col <= F.lit("9223372036854775807").cast(AMOUNT), col.cast("bigint"))
