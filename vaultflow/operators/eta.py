"""When a pending request will probably be settled, learned from past and open requests.

The chance of being settled per hour of waiting is estimated for ranges of ages, for
each side over all vaults: settlements in the range, divided by the hours that
requests spent in it. Requests that are still open add hours but no settlement, so
they count for as long as they have been seen to wait. Each vault then has a factor:
its settlements against those that the common rates would give it, drawn towards 1
while there are few. A vault that has never settled so gets a longer, but finite,
time. From a request's present age on, the rates add up to ln 2 where half of such
requests are settled, and to ln 10 where nine in ten are.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.session import WorkFolder

VAULT_SIDE = ["chain_id", "vault_address", "side"]
AGES = (0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 36, 48, 72, 96, 168, 336)  # hours at which the ranges begin; the last has no end
PRIOR_HOURS = 24.0  # until anything is settled, one settlement in a day is assumed
VAULT_WEIGHT = 10.0  # settlements that a vault's own rate must outweigh
RANGE_WEIGHT = 5.0  # settlements that a range's own rate must outweigh
TURNS = 8
SIDES = ("deposit", "redeem")
LONGEST_HOURS = 87_600.0  # no prediction lies further ahead than ten years
ETA_COLUMNS = ("side", "chain_id", "vault_address", "block_number", "log_index", "owner_address", "requested_at", "amount", "likely_by", "latest_by")


def all_requests(deposits: DataFrame, redeems: DataFrame) -> DataFrame:
    """Requests of both sides with when they stopped waiting: ``settled_at``, or ``left_at`` if canceled before."""
    def side(df: DataFrame, name: str, amount: str) -> DataFrame:
        canceled = (F.col("status") == "canceled") & F.col("settled_at").isNull()
        return df.select(F.lit(name).alias("side"), "chain_id", "vault_address", "block_number", "log_index", "owner_address",
                         F.col("event_timestamp").alias("requested_at"), F.col(amount).alias("amount"), "status", "settled_at",
                         F.when(canceled, F.col("updated_at")).alias("left_at"))
    return side(deposits, "deposit", "assets").unionByName(side(redeems, "redeem", "shares"))


def _hours(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end) / 3600.0


def _by_side(rates: dict[str, list[float]]) -> Column:
    """Each row's side's numbers, one for each age range."""
    first, *others = rates
    found = F.when(F.col("side") == first, F.array(*map(F.lit, rates[first])))
    for side in others:
        found = found.when(F.col("side") == side, F.array(*map(F.lit, rates[side])))
    return found


def _total(column: Column) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda a, x: a + x)


def learn_waits(requests: DataFrame, until: dt.datetime) -> tuple[dict[str, list[float]], DataFrame]:
    """Settlements an hour per side and age range, and (chain_id, vault_address, side, factor), from what was known at ``until``.

    Rates and factors depend on each other: without the factors, slow vaults, which
    are most of those that still wait at high ages, would make rates fall with age for
    all. So both are computed in turn, a few times, from one row per vault and side.
    """
    end = F.lit(until).cast("timestamp_ntz")
    settled = F.coalesce(F.col("settled_at") <= end, F.lit(False))
    seen = _hours(F.col("requested_at"), F.when(settled, F.col("settled_at")).otherwise(F.least("left_at", end)))
    waits = (requests.filter(F.col("requested_at") < end)
             .select(*VAULT_SIDE, settled.alias("settled"), F.greatest(seen, F.lit(0.0)).alias("age")))
    ranges = list(zip(AGES, [*AGES[1:], math.inf]))
    spent = [F.sum(F.greatest(F.least("age", F.lit(float(high))) - low, F.lit(0.0))) for low, high in ranges]
    ended = [F.sum(F.when(F.col("settled") & (F.col("age") >= low) & (F.col("age") < high), 1.0).otherwise(0.0)) for low, high in ranges]
    vaults = WorkFolder(requests.sparkSession, "waits").keep(
        waits.groupBy(*VAULT_SIDE).agg(F.array(*spent).alias("spent"), F.array(*ended).alias("ended")), "vaults")
    factor, rates = F.lit(1.0), {side: [1 / PRIOR_HOURS] * len(AGES) for side in SIDES}
    for _ in range(TURNS):
        sums = vaults.withColumn("factor", factor).groupBy("side").agg(
            F.array(*[F.sum(F.col("ended")[k]) for k in range(len(AGES))]).alias("ended"),
            F.array(*[F.sum(F.col("spent")[k] * F.col("factor")) for k in range(len(AGES))]).alias("spent"))
        for row in sums.collect():  # one row for each side
            usual = (sum(row["ended"]) + 1) / (sum(row["spent"]) + PRIOR_HOURS)
            rates[row["side"]] = [(n + RANGE_WEIGHT) / (hours + RANGE_WEIGHT / usual) for n, hours in zip(row["ended"], row["spent"])]
        expected = _total(F.zip_with("spent", _by_side(rates), lambda hours, rate: hours * rate))
        factor = (_total(F.col("ended")) + VAULT_WEIGHT) / (expected + VAULT_WEIGHT)
    return rates, vaults.select(*VAULT_SIDE, factor.alias("factor"))


def predict_settlement(requests: DataFrame, rates: dict[str, list[float]], factors: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Requests with ``likely_by`` and ``latest_by``, given that they wait at ``as_of`` (or when made, if later)."""
    start = F.greatest(F.lit(as_of).cast("timestamp_ntz"), F.col("requested_at"))
    widths = [high - low for low, high in zip(AGES, AGES[1:])]
    sums = {side: [sum(w * r for w, r in zip(widths[:k], own)) for k in range(len(AGES))] for side, own in rates.items()}  # until each range begins
    known = (requests.join(factors, VAULT_SIDE, "left")
             .withColumn("factor", F.coalesce("factor", F.lit(1.0))).withColumn("age", _hours(F.col("requested_at"), start))
             .withColumn("ranges", F.arrays_zip(F.array(*[F.lit(float(age)) for age in AGES]).alias("low"), _by_side(sums).alias("sum"), _by_side(rates).alias("rate"))))
    here = F.element_at(F.filter("ranges", lambda r: r["low"] <= F.col("age")), -1)
    known = known.withColumn("used", here["sum"] + (F.col("age") - here["low"]) * here["rate"])

    def by(sum_of_rates: float) -> Column:
        target = F.col("used") + sum_of_rates / F.col("factor")
        last = F.element_at(F.filter("ranges", lambda r: r["sum"] <= target), -1)
        hours = last["low"] + (target - last["sum"]) / last["rate"] - F.col("age")
        seconds = F.ceil(F.least(F.greatest(hours, F.lit(0.0)), F.lit(LONGEST_HOURS)) * 3600) + 1
        return start + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))

    return known.withColumn("likely_by", by(math.log(2))).withColumn("latest_by", by(math.log(10))).select(*requests.columns, "likely_by", "latest_by")


def _last_seen(requests: DataFrame, as_of: dt.datetime) -> dt.datetime:
    """Until when the requests' fate is known: the last event before ``as_of``."""
    events = F.greatest("requested_at", "settled_at", "left_at")
    return requests.filter(events < F.lit(as_of).cast("timestamp_ntz")).agg(F.max(events)).first()[0] or as_of


def settlement_eta(requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every pending request with the times by which it is settled with 50 % and 90 % probability."""
    return predict_settlement(requests.filter("status = 'pending'"), *learn_waits(requests, _last_seen(requests, as_of)), as_of).select(*ETA_COLUMNS)


def check_eta(requests: DataFrame, as_of: dt.datetime, kept_out: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """(side, requests, settled_by_likely, settled_by_latest): how predictions made ``kept_out`` ago have come true.

    Nothing after that moment is learned from. Judged are all requests that waited then
    or were made since, unless their ``latest_by`` is still to come.
    """
    end = _last_seen(requests, as_of)
    moment = end - kept_out
    waiting = requests.filter(F.coalesce(F.least("settled_at", "left_at") > F.lit(moment).cast("timestamp_ntz"), F.lit(True)) & F.col("left_at").isNull())
    judged = predict_settlement(waiting, *learn_waits(requests, moment), moment).filter(F.col("latest_by") <= F.lit(end).cast("timestamp_ntz"))
    return judged.groupBy("side").agg(F.count("*").alias("requests"), *[
        F.count(F.when(F.col("settled_at") <= F.col(by), 1)).alias(f"settled_by_{by[:-3]}") for by in ("likely_by", "latest_by")])
