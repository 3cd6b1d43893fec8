"""Reports served to users: positions, activity feed, history, metadata.

Reports join per-vault facts to the vault dimension. The dimension has one
row per registered vault (it grows with the vault count, not the log
count), so Spark broadcasts it while its measured size is under the
broadcast threshold and switches to a shuffle join beyond it; adaptive
execution re-checks the size at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vaultflow.functions.timecols import epoch, iso_text
from vaultflow.operators.asof import Scan, ordered_scan
from vaultflow.operators.positions import peer_transfers
from vaultflow.operators.snapshots import DEFAULT_AS_OF, snapshot_as_of, time_range_filter
from vaultflow.plans.context import VaultData
from vaultflow.sources.schemas import AMOUNT, FEE, PRICE

VAULT = ["chain_id", "vault_address"]


def _on_chain(df: DataFrame, chain_id: int | None) -> DataFrame:
    return df if chain_id is None else df.filter(F.col("chain_id") == chain_id)


def _zero_numbers(df: DataFrame, keep: tuple[str, ...] = ("chain_id",)) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType) and f.name not in keep:
            cols.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


INTEGRATED_COLUMNS = (
    "chain_id", "user_address", "vault_id", "vault_address", "vault_symbol", "vault_decimals",
    "token_address", "token_symbol", "token_decimals", "fee_receiver_address", "vault_status",
    "vault_name", "latest_tvl", "tvl_12h_ago", "latest_apy", "apy_12h_ago", "share_price",
    "deposit_value", "withdrawal_value", "position_value", "user_total_shares", "total_shares",
    "completed_deposits", "settled_redeems", "completed_redeems", "performance_fee",
    "management_fee", "management_rate", "performance_rate", "entrance_rate", "exit_rate")


def integrated_position(data: VaultData, chain_id: int | None = None,
                        as_of: dt.datetime = DEFAULT_AS_OF, address: str | None = None) -> DataFrame:
    """Every vault with TVL and APY now and 12 h earlier, fees, rates and flows.

    With ``address``: one row per vault of the chain, zero-filled even for an
    unknown user. Without: one row per (vault, owner) with claims or
    requests. Aggregates are computed before any join.
    """
    dim = _on_chain(data.vault_dim, chain_id)
    flows = _on_chain(data.user_flows, chain_id)
    totals = _on_chain(data.request_totals, chain_id).select(*VAULT, "owner_address", "settled_redeems")
    if address is not None:
        who = address.lower()
        pairs = dim.select(*VAULT).withColumn("user_address", F.lit(who))
        flows = flows.filter(F.col("owner_address") == who)
        totals = totals.filter(F.col("owner_address") == who)
    else:
        pairs = (flows.select(*VAULT, "owner_address").unionByName(totals.select(*VAULT, "owner_address"))
                 .distinct().withColumnRenamed("owner_address", "user_address"))
    latest = data.latest.select(*VAULT, F.col("total_assets").alias("latest_tvl"),
                                F.col("apy").alias("latest_apy"), "share_price", "total_shares",
                                "performance_fee", "management_fee", "entrance_rate", "exit_rate")
    earlier = snapshot_as_of(data.snapshots, as_of).select(
        *VAULT, F.col("total_assets").alias("tvl_12h_ago"), F.col("apy").alias("apy_12h_ago"))
    state = data.vault_state.select(*VAULT, F.col("status").alias("vault_status"),
                                    "management_rate", "performance_rate")
    dims = dim.select(*VAULT, "vault_id", "vault_symbol", "vault_decimals", "token_address",
                      "token_symbol", "token_decimals", "fee_receiver_address", "vault_name")
    user = ["chain_id", "vault_address", "user_address"]
    out = (pairs.join(dims, VAULT, "left").join(latest, VAULT, "left").join(earlier, VAULT, "left")
           .join(state, VAULT, "left")
           .join(flows.withColumnRenamed("owner_address", "user_address"), user, "left")
           .join(totals.withColumnRenamed("owner_address", "user_address"), user, "left"))
    zero = F.lit(0).cast(AMOUNT)
    dep_v = F.coalesce("deposited_assets", zero)
    wd_v = F.coalesce("withdrawn_assets", zero)
    out = out.select(
        "*", dep_v.alias("deposit_value"), wd_v.alias("withdrawal_value"),
        (dep_v - wd_v).cast(AMOUNT).alias("position_value"),
        F.coalesce("net_shares", zero).alias("user_total_shares"),
        dep_v.alias("completed_deposits"), wd_v.alias("completed_redeems"))
    out = out.select(*INTEGRATED_COLUMNS)
    return _zero_numbers(out).orderBy("vault_name", "vault_id", "user_address")


USER_POSITION_COLUMNS = (
    "chain_id", "user_address", "user_id", "vault_id", "vault_address", "vault_name",
    "vault_token_symbol", "deposit_token_symbol", "vault_token_address", "deposit_token_address",
    "total_assets", "total_shares", "share_price", "apy", "management_fee", "performance_fee",
    "pending_deposits", "settled_deposits", "completed_deposits", "pending_redeems",
    "settled_redeems", "completed_redeems", "user_total_shares", "position_value")


def user_position(data: VaultData, chain_id: int | None = None, address: str | None = None) -> DataFrame:
    """Per user and vault: latest snapshot, six status totals, implied value."""
    dim = _on_chain(data.vault_dim, chain_id)
    totals = _on_chain(data.request_totals, chain_id)
    users = _on_chain(data.users, chain_id)
    if address is not None:
        who = address.lower()
        known = users.filter(F.col("address") == who).select("chain_id")
        pairs = dim.select(*VAULT).join(known, "chain_id").withColumn("user_address", F.lit(who))
        totals = totals.filter(F.col("owner_address") == who)
    else:
        pairs = totals.select(*VAULT, F.col("owner_address").alias("user_address"))
    latest = data.latest.select(*VAULT, "total_assets", "total_shares", "share_price", "apy",
                                "management_fee", "performance_fee")
    user = ["chain_id", "vault_address", "user_address"]
    ids = users.select("chain_id", F.col("address").alias("user_address"), "user_id")
    out = (pairs.join(dim.select(*VAULT, "vault_id", "vault_name",
                                 F.col("vault_symbol").alias("vault_token_symbol"),
                                 F.col("token_symbol").alias("deposit_token_symbol"),
                                 F.col("token_address").alias("deposit_token_address")), VAULT, "left")
           .join(latest, VAULT, "left")
           .join(totals.withColumnRenamed("owner_address", "user_address"), user, "left")
           .join(ids, ["chain_id", "user_address"], "left"))
    zero = F.lit(0).cast(AMOUNT)
    sums = ["pending_deposits", "settled_deposits", "completed_deposits",
            "pending_redeems", "settled_redeems", "completed_redeems"]
    out = out.select(*[c for c in out.columns if c not in sums],
                     *[F.coalesce(F.col(c), zero).alias(c) for c in sums])
    price = F.col("share_price").cast("double")
    first = F.when(price.isNull() | (price == 0), F.lit(0.0)).otherwise(
        F.try_divide(F.col("completed_deposits").cast("double"), price))
    shares = first - F.col("completed_redeems").cast("double")
    out = (out.withColumn("vault_token_address", F.col("vault_address"))
           .withColumn("user_total_shares", shares)
           .withColumn("position_value", F.coalesce(shares * price, F.lit(0.0))))
    return (out.select(*USER_POSITION_COLUMNS)
            .orderBy(F.col("position_value").desc(), "vault_id", "user_address"))


ACTIVITY_COLUMNS = ("user_address", "source_table", "chain_id", "vault_address", "vault_name",
                    "vault_symbol", "token_symbol", "block_number", "log_index", "tx_hash",
                    "event_timestamp", "kind", "assets", "shares", "referral_address")


def activity_rows(data: VaultData, chain_id: int | None = None, address: str | None = None) -> DataFrame:
    """Requests, claims and peer transfers of users, unioned; ``with_names`` adds their vaults' names."""
    none_s = F.lit(None).cast("string")
    none_a = F.lit(None).cast(AMOUNT)
    dep = data.deposit_requests_tx.select(
        F.col("owner_address").alias("user_address"), F.lit("deposit_requests").alias("source_table"),
        *VAULT, "block_number", "log_index", F.col("transaction_hash").alias("tx_hash"),
        "event_timestamp", F.col("status").alias("kind"), "assets", none_a.alias("shares"),
        "referral_address")
    red = data.redeem_requests_tx.select(
        F.col("owner_address").alias("user_address"), F.lit("redeem_requests").alias("source_table"),
        *VAULT, "block_number", "log_index", F.col("transaction_hash").alias("tx_hash"),
        "event_timestamp", F.col("status").alias("kind"), none_a.alias("assets"), "shares",
        none_s.alias("referral_address"))
    ret = data.returns_tx.select(
        F.col("owner_address").alias("user_address"), F.lit("vault_returns").alias("source_table"),
        *VAULT, "block_number", "log_index", F.col("transaction_hash").alias("tx_hash"),
        "event_timestamp", F.col("return_type").alias("kind"), "assets", "shares",
        none_s.alias("referral_address"))
    peers = peer_transfers(data.transfers_tx, data.deployments, extra=("transaction_hash",)).select(
        F.col("party_address").alias("user_address"), F.lit("transfers").alias("source_table"),
        *VAULT, "block_number", "log_index", F.col("transaction_hash").alias("tx_hash"),
        "event_timestamp", F.col("direction").alias("kind"), none_a.alias("assets"),
        F.col("amount").alias("shares"), none_s.alias("referral_address"))
    rows = dep.unionByName(red).unionByName(ret).unionByName(peers)
    rows = _on_chain(rows, chain_id)
    if address is not None:
        rows = rows.filter(F.col("user_address") == address.lower())
    return rows


def with_names(data: VaultData, rows: DataFrame, *extra: str) -> DataFrame:
    """Activity rows with the names of their vaults and tokens."""
    names = data.vault_dim.select(*VAULT, "vault_name", "vault_symbol", "token_symbol")
    return rows.join(names, VAULT, "left").select(*ACTIVITY_COLUMNS, *extra)


def feed_order():
    return [F.col("event_timestamp").desc(), F.col("chain_id").asc(),
            F.col("block_number").desc(), F.col("log_index").desc()]


def user_activity(data: VaultData, chain_id: int | None = None, address: str | None = None) -> DataFrame:
    """Activity feed, newest first within each user's feed."""
    return with_names(data, activity_rows(data, chain_id, address)).orderBy(F.col("user_address"), *feed_order())


def _check_page(offset: int, limit: int) -> None:
    if not isinstance(offset, int) or offset < 0:
        raise ValueError(f"offset must be an integer >= 0, got {offset!r}")
    if not isinstance(limit, int) or not 1 <= limit <= 100:
        raise ValueError(f"limit must be an integer in 1..100, got {limit!r}")


def feed_positions(activity: DataFrame) -> DataFrame:
    """1-based position of each row in its user's newest-first feed.

    A running count over (user) in feed order, computed by ``ordered_scan``
    with day buckets so that a very active wallet is numbered by many tasks.
    """
    keyed = (activity.withColumn("__ts", F.timestamp_diff("MICROSECOND", epoch(),
                                                          F.col("event_timestamp")))
             .withColumn("__neg_chain", -F.col("chain_id")))
    day = F.floor(F.col("__ts") / F.lit(86_400_000_000)).cast("bigint")
    scanned = ordered_scan(keyed, ["user_address"], ["__ts", "__neg_chain", "block_number", "log_index"],
                           [Scan("row_number", F.lit(1).cast("bigint"), "sum", inclusive=True)],
                           day, descending=True)
    return scanned.drop("__ts", "__neg_chain")


def paginate_activity(data: VaultData, address: str | None = None, offset: int = 0,
                      limit: int = 20) -> DataFrame:
    """One page per user: rows with offset < row_number <= offset + limit.

    Only the rows of the page get names, so numbering moves no more than it needs.
    """
    _check_page(offset, limit)
    numbered = feed_positions(activity_rows(data, None, address)).withColumn("row_number", F.col("row_number").cast("bigint"))
    page = numbered.filter((F.col("row_number") > offset) & (F.col("row_number") <= offset + limit))
    return with_names(data, page, "row_number").orderBy("user_address", "row_number")


def result_totals(data: VaultData, address: str | None = None, offset: int = 0,
                  limit: int = 20) -> DataFrame:
    """Feed length per user and the next page's offset (null on the last page)."""
    _check_page(offset, limit)
    counts = activity_rows(data, None, address).groupBy("user_address").agg(F.count(F.lit(1)).alias("total"))
    if address is not None:
        spark = data.spark
        asked = spark.createDataFrame([(address.lower(),)], "user_address string")
        counts = asked.join(counts, "user_address", "left").select(
            "user_address", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
    nxt = F.lit(offset + limit).cast("bigint")
    return counts.select("user_address", F.col("total").cast("bigint"),
                         F.when(nxt < F.col("total"), nxt).alias("next_offset"))


def paginate_positions(data: VaultData, address: str | None = None, chain_id: int | None = None, offset: int = 0,
                       limit: int = 20) -> DataFrame:
    """One page of both position reports for each user and chain, with the total and the next page's offset.

    A user has at most one row per vault of the chain, so numbering them takes a
    window of bounded size.
    """
    _check_page(offset, limit)
    columns = ["chain_id", "user_address", "vault_address", "vault_id", "vault_name", "share_price"]
    page = []
    for report, rows, order in (
            ("integrated_position", integrated_position(data, chain_id, address=address), [F.asc_nulls_last("vault_name")]),
            ("user_position", user_position(data, chain_id, address), [F.desc_nulls_last("position_value")])):
        user = Window.partitionBy("chain_id", "user_address")
        number = F.row_number().over(user.orderBy(*order, F.asc_nulls_last("vault_id"), "vault_address"))
        page.append(rows.select(F.lit(report).alias("report"), *columns, F.col("position_value").cast("double").alias("position_value"),
                                number.cast("bigint").alias("row_number"), F.count("*").over(user).alias("total")))
    following = F.lit(offset + limit).cast("bigint")
    return (page[0].unionByName(page[1]).filter((F.col("row_number") > offset) & (F.col("row_number") <= offset + limit))
            .withColumn("next_offset", F.when(following < F.col("total"), following)))


HISTORY_COLUMNS = ("chain_id", "vault_address", "block_number", "log_index", "event_timestamp",
                   "vault_name", "vault_symbol", "token_symbol", "token_decimals", "total_assets",
                   "total_shares", "share_price", "apy", "management_fee", "performance_fee",
                   "entrance_rate", "exit_rate")


def snapshot_history(data: VaultData, chain_id: int | None = None, range_key: str = "all",
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Snapshots of a chain's vaults over a named range, newest first."""
    snaps = _on_chain(time_range_filter(data.snapshots, range_key, as_of), chain_id)
    names = data.vault_dim.select(*VAULT, "vault_name", "vault_symbol", "token_symbol", "token_decimals")
    zero = F.lit(0).cast(FEE)
    out = (snaps.join(names, VAULT, "left")
           .withColumn("management_fee", F.coalesce("management_fee", zero))
           .withColumn("performance_fee", F.coalesce("performance_fee", zero)))
    return (out.select(*HISTORY_COLUMNS)
            .orderBy(F.col("event_timestamp").desc(), F.col("block_number").desc(),
                     F.col("log_index").desc()))


def vault_metadata_report(data: VaultData, vault: tuple[int, str] | None = None) -> DataFrame:
    """Vault address and chain with its JSON metadata, parsed when valid."""
    vaults = data.vaults.filter(F.col("vault_token_id").isNotNull()).select("vault_id", *VAULT)
    if vault is not None:
        vaults = vaults.filter((F.col("chain_id") == vault[0]) & (F.col("vault_address") == vault[1].lower()))
    meta = (data.vault_metadata.withColumn("vault_address", F.lower("vault_address"))
            .groupBy(*VAULT)
            .agg(F.max(F.struct("updated_at", "created_at", "metadata")).alias("m"))
            .select(*VAULT, "m.*"))
    out = vaults.join(meta, VAULT, "left")
    text = F.when(is_json(F.col("metadata")), F.col("metadata"))
    structure = F.from_json(text, "structure struct<mother: string, children: array<string>>").getField("structure")
    parsed = F.try_parse_json(text)
    return out.select(
        "vault_id", *VAULT, F.coalesce(F.to_json(parsed), text).alias("metadata"),
        F.coalesce(F.try_variant_get(parsed, "$.structure.mother", "string"), structure.getField("mother")).alias("mother"),
        F.coalesce(F.try_variant_get(parsed, "$.structure.children", "array<string>"), structure.getField("children")).alias("children"),
        iso_text(F.col("created_at")).alias("created_at"),
        iso_text(F.col("updated_at")).alias("updated_at"))


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value other than null; objects may repeat a key.

    Counting the values between brackets reads the whole text, so nothing may follow
    the value. That reader also allows single quotes, and parsing into a variant
    refuses repeated keys: a text that the latter refuses counts if, with its strings
    emptied, it has no other quotes. Strings are matched without going back (``*+``),
    which takes no stack however long they are.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    outline = F.regexp_replace(text, r'"(?:[^"\\\x00-\x1F]|\\.)*+"', '""')
    only_double_quotes = ~F.regexp_replace(outline, '""', "").rlike("[\"']")
    filled = (F.trim(text) != "") & (F.trim(text) != "null")
    return F.coalesce(filled & one_value & (only_double_quotes | F.try_parse_json(F.when(filled, text)).isNotNull()), F.lit(False))


__all__ = ["integrated_position", "user_position", "user_activity", "paginate_activity",
           "result_totals", "snapshot_history", "vault_metadata_report", "PRICE"]
