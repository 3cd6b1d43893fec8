"""Request lifecycles replayed in chain order, over all vaults at once.

'Later' and 'earlier' always mean (block_number, log_index) order within a
vault; timestamps never order events, since all logs of a block share one.
For a request R: S is the first later settlement of its side, K the owner's
first claim after S, C1 / CL the first / last later cancel sharing R's
request id (deposits only). Each of these is an ``ordered_scan`` over a
union of the requests with the rows they look for, so no step is quadratic
and no hot vault or wallet lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.operators.asof import Scan, block_bucket, ordered_scan
from vaultflow.operators.events import request_id_as_long
from vaultflow.operators.ingest import accepted

VAULT = ["chain_id", "vault_address"]
POS = ["block_number", "log_index"]
KEY = ["chain_id", "block_number", "log_index"]


def request_rows(decoded: DataFrame) -> DataFrame:
    """Positive-amount requests of both sides, with owner and transaction."""
    r = accepted(decoded).filter(F.col("event_type").isin("deposit_request", "redeem_request"))
    side = F.when(F.col("event_type") == "deposit_request", F.lit("deposit")).otherwise(F.lit("redeem"))
    amount = F.when(F.col("event_type") == "deposit_request", F.col("assets")).otherwise(F.col("shares"))
    return (r.select(*VAULT, *POS, "event_timestamp", "transaction_hash", side.alias("side"),
                     request_id_as_long(F.col("request_id")).alias("request_id"),
                     F.col("owner").alias("owner_address"),
                     F.col("controller").alias("controller_address"),
                     F.col("sender").alias("sender_address"), amount.alias("amount"))
            .filter(F.col("amount") > 0))


def _pos_time(time_col: str = "event_timestamp") -> Column:
    return F.struct(F.col("block_number").alias("b"), F.col("log_index").alias("l"),
                    F.col(time_col).alias("t"))


def settle_requests(requests: DataFrame, settlements: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Forward as-of: each request's first later settlement of its side."""
    bucket = block_bucket(bucket_width) if bucket_width else block_bucket()
    reqs = requests.select(*VAULT, "side", *POS, F.lit(True).alias("is_request"),
                           F.lit(None).cast("struct<b:bigint,l:int,t:timestamp_ntz>").alias("hit"))
    sets = settlements.select(*VAULT, F.col("settlement_type").alias("side"), *POS,
                              F.lit(False).alias("is_request"), _pos_time().alias("hit"))
    scanned = ordered_scan(reqs.unionByName(sets), [*VAULT, "side"], POS,
                           [Scan("s", F.col("hit"), "last")], bucket, descending=True)
    return (scanned.filter("is_request")
            .select("chain_id", "block_number", "log_index", "side", "vault_address",
                    F.col("s.b").alias("settle_block_number"),
                    F.col("s.l").alias("settle_log_index"),
                    F.col("s.t").alias("settled_at")))


def cancel_requests(deposit_requests: DataFrame, signals: DataFrame,
                    bucket_width: int | None = None, match_controller: bool = False) -> DataFrame:
    """Later cancels sharing each deposit request's id in its vault.

    By default controller and status are ignored, so one cancel hits every
    earlier request with that id (the contracts' own behaviour);
    ``match_controller=True`` also requires the cancel's controller to be
    the request's. Requests without an id match nothing.
    """
    bucket = block_bucket(bucket_width) if bucket_width else block_bucket()
    group = [*VAULT, "request_id"] + (["controller_address"] if match_controller else [])
    keyed = deposit_requests.filter(F.col("request_id").isNotNull())
    none = F.lit(None).cast("struct<b:bigint,l:int,t:timestamp_ntz>")
    reqs = keyed.select(*group, *POS, F.lit(True).alias("is_request"), none.alias("hit"))
    cancels = (signals.filter((F.col("signal_type") == "cancel") & F.col("request_id").isNotNull())
               .select(*group, *POS, F.lit(False).alias("is_request"), _pos_time().alias("hit")))
    hit = F.col("hit")
    scanned = ordered_scan(
        reqs.unionByName(cancels), group, POS,
        [Scan("c1", hit, "last"), Scan("cl", hit, "max"),
         Scan("n", F.when(hit.isNotNull(), F.lit(1)).cast("bigint"), "sum")],
        bucket, descending=True)
    matched = scanned.filter("is_request").select("chain_id", "block_number", "log_index", "c1", "cl", "n")
    return (deposit_requests.select("chain_id", "block_number", "log_index", "vault_address")
            .join(matched, KEY, "left")
            .select("chain_id", "block_number", "log_index", "vault_address",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("cancel_count"),
                    F.col("c1.t").alias("first_cancel_at"), F.col("cl.t").alias("last_cancel_at"),
                    F.col("c1.b").alias("first_cancel_block"), F.col("c1.l").alias("first_cancel_log")))


def complete_requests(requests: DataFrame, settled: DataFrame, claims: DataFrame,
                      bucket_width: int | None = None) -> DataFrame:
    """The owner's first claim of the request's side after its settlement.

    Deposit requests complete with a Deposit log, redeem requests with a
    Withdraw log, of any amount. Claims between the request and S do not
    count. One claim completes every earlier-settled request of its owner.
    """
    bucket = block_bucket(bucket_width) if bucket_width else block_bucket()
    probes = (requests.select(*KEY, "side", "vault_address", "owner_address")
              .join(settled.filter(F.col("settle_block_number").isNotNull())
                    .select(*KEY, "settle_block_number", "settle_log_index"), KEY)
              .select("chain_id", "vault_address", "owner_address", "side",
                      F.col("settle_block_number").alias("block_number"),
                      F.col("settle_log_index").alias("log_index"),
                      F.col("block_number").alias("req_block"), F.col("log_index").alias("req_log"),
                      F.lit(None).cast("struct<b:bigint,l:int,t:timestamp_ntz>").alias("hit")))
    found = (claims.filter(F.col("owner_address").isNotNull())
             .select("chain_id", "vault_address", "owner_address",
                     F.when(F.col("return_type") == "deposit", F.lit("deposit"))
                     .otherwise(F.lit("redeem")).alias("side"), *POS,
                     F.lit(None).cast("bigint").alias("req_block"),
                     F.lit(None).cast("int").alias("req_log"), _pos_time().alias("hit")))
    scanned = ordered_scan(probes.unionByName(found), [*VAULT, "owner_address", "side"], POS,
                           [Scan("k", F.col("hit"), "last")], bucket, descending=True)
    return (scanned.filter(F.col("req_block").isNotNull())
            .select("chain_id", F.col("req_block").alias("block_number"),
                    F.col("req_log").alias("log_index"), "side", "vault_address",
                    F.col("k.b").alias("claim_block_number"), F.col("k.l").alias("claim_log_index"),
                    F.col("k.t").alias("completed_at")))


def with_outcomes(requests: DataFrame, settled: DataFrame, claims: DataFrame) -> DataFrame:
    """Requests of any side with their settlement and the claim that completed them.

    ``settled`` comes from ``settle_requests`` and is read twice.
    """
    done = complete_requests(requests, settled, claims)
    return (requests.join(settled.drop("side", "vault_address"), KEY, "left")
            .join(done.drop("side", "vault_address"), KEY, "left"))


def attribute_referrals(deposit_requests: DataFrame, signals: DataFrame,
                        match_request_id: bool = False) -> DataFrame:
    """Referrer of the owner's last later referral in the vault.

    By default any request id matches, so a referral rewrites all earlier
    requests of its owner (the contracts' own behaviour);
    ``match_request_id=True`` restricts it to requests with its id. The last
    referral of a group is the last candidate for every earlier request of
    the group, so a grouped maximum (partially aggregated before the
    shuffle) replaces a scan.
    """
    group = [*VAULT, "owner_address"] + (["request_id"] if match_request_id else [])
    last = (signals.filter((F.col("signal_type") == "referral") & F.col("owner_address").isNotNull())
            .groupBy(*group)
            .agg(F.max(F.struct(F.col("block_number").alias("b"), F.col("log_index").alias("l"),
                                F.col("referral_address").alias("r"),
                                F.col("event_timestamp").alias("t"))).alias("ref")))
    joined = deposit_requests.select(*KEY, *[c for c in group if c != "chain_id"]).join(
        last, group, "left")
    later = F.col("ref").isNotNull() & (
        F.struct(F.col("ref.b"), F.col("ref.l")) > F.struct(F.col("block_number"), F.col("log_index")))
    return joined.select("chain_id", "block_number", "log_index", "vault_address",
                         F.when(later, F.col("ref.r")).alias("referral_address"),
                         F.when(later, F.col("ref.t")).alias("referred_at"))


DEPOSIT_REQUEST_COLUMNS = ("chain_id", "vault_address", "block_number", "log_index", "event_timestamp",
                           "request_id", "owner_address", "controller_address", "sender_address",
                           "referral_address", "assets", "status", "settled_at", "updated_at")
REDEEM_REQUEST_COLUMNS = ("chain_id", "vault_address", "block_number", "log_index", "event_timestamp",
                          "request_id", "owner_address", "controller_address", "sender_address",
                          "shares", "status", "settled_at", "updated_at")


def build_deposit_requests(requests: DataFrame, settlements: DataFrame, signals: DataFrame,
                           claims: DataFrame, extra: tuple[str, ...] = (),
                           match_controller: bool = False, match_request_id: bool = False) -> DataFrame:
    """Final deposit requests: status, settlement time, last update, referrer.

    ``match_controller`` and ``match_request_id`` narrow which cancels and
    referrals rewrite a request (see ``cancel_requests`` and
    ``attribute_referrals``); both are off by default.
    """
    dep = requests.filter(F.col("side") == "deposit")
    return deposit_lifecycles(with_outcomes(dep, settle_requests(dep, settlements), claims), signals, extra,
                              match_controller, match_request_id)


def deposit_lifecycles(outcomes: DataFrame, signals: DataFrame, extra: tuple[str, ...] = (),
                       match_controller: bool = False, match_request_id: bool = False) -> DataFrame:
    """The deposit requests among rows of ``with_outcomes``, with cancels and referrals applied."""
    dep = outcomes.filter(F.col("side") == "deposit")
    cancels = cancel_requests(dep, signals, match_controller=match_controller)
    refs = attribute_referrals(dep, signals, match_request_id=match_request_id)
    r = (dep.join(cancels.drop("vault_address"), KEY, "left")
         .join(refs.drop("vault_address"), KEY, "left"))
    has_s = F.col("settle_block_number").isNotNull()
    # a struct of nulls sorts first, so test for a cancel before comparing
    c1_before_s = (F.col("first_cancel_block").isNotNull()
                   & (F.struct("first_cancel_block", "first_cancel_log")
                      < F.struct("settle_block_number", "settle_log_index")))
    status = (F.when(F.col("cancel_count") > 0, F.lit("canceled"))
              .when(F.col("claim_block_number").isNotNull(), F.lit("completed"))
              .when(has_s, F.lit("settled")).otherwise(F.lit("pending")))
    settled_at = F.when(has_s & ~(F.coalesce(c1_before_s, F.lit(False))), F.col("settled_at"))
    return r.select(*[c for c in DEPOSIT_REQUEST_COLUMNS if c not in ("assets", "status", "settled_at",
                                                                       "updated_at", "referral_address")],
                    "referral_address", F.col("amount").alias("assets"), status.alias("status"),
                    settled_at.alias("settled_at"),
                    F.coalesce("last_cancel_at", "completed_at", "settled_at", "event_timestamp")
                    .alias("updated_at"), *extra).select(*DEPOSIT_REQUEST_COLUMNS, *extra)


def build_redeem_requests(requests: DataFrame, settlements: DataFrame, claims: DataFrame,
                          extra: tuple[str, ...] = ()) -> DataFrame:
    """Final redeem requests: status, settlement time and last update."""
    red = requests.filter(F.col("side") == "redeem")
    return redeem_lifecycles(with_outcomes(red, settle_requests(red, settlements), claims), extra)


def redeem_lifecycles(outcomes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The redeem requests among rows of ``with_outcomes``."""
    r = outcomes.filter(F.col("side") == "redeem")
    status = (F.when(F.col("claim_block_number").isNotNull(), F.lit("completed"))
              .when(F.col("settle_block_number").isNotNull(), F.lit("settled"))
              .otherwise(F.lit("pending")))
    return r.select(*VAULT, *POS, "event_timestamp", "request_id", "owner_address",
                    "controller_address", "sender_address", F.col("amount").alias("shares"),
                    status.alias("status"), "settled_at",
                    F.coalesce("completed_at", "settled_at", "event_timestamp").alias("updated_at"),
                    *extra).select(*REDEEM_REQUEST_COLUMNS, *extra)


def transition_parties(requests: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per settlement: distinct owners and request transactions it settled.

    A request canceled before its settlement still counts.
    """
    s = settle_requests(requests, settlements)
    settled = (requests.select(*KEY, "owner_address", "transaction_hash")
               .join(s.filter(F.col("settle_block_number").isNotNull()), KEY)
               .groupBy(F.col("chain_id"), F.col("settle_block_number").alias("block_number"),
                        F.col("settle_log_index").alias("log_index"))
               .agg(F.sort_array(F.collect_set("owner_address")).alias("wallets"),
                    F.sort_array(F.collect_set("transaction_hash")).alias("tx_hashes"),
                    F.count(F.lit(1)).alias("request_count")))
    return (settlements.select(*KEY, "vault_address", "settlement_type")
            .join(settled, KEY, "left")
            .select("chain_id", "vault_address", "block_number", "log_index", "settlement_type",
                    F.coalesce("wallets", F.array().cast("array<string>")).alias("wallets"),
                    F.coalesce("tx_hashes", F.array().cast("array<string>")).alias("tx_hashes"),
                    F.coalesce("request_count", F.lit(0)).cast("bigint").alias("request_count")))
