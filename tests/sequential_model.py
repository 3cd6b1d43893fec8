"""A deliberately naive, row-by-row model of the request and snapshot rules.

It reads the rules literally (for every request, scan every later event;
for every settlement, scan every earlier one) so it is quadratic and only
fit for small inputs, but it shares no code or technique with the Spark
implementation it checks.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

CTX = Context(prec=120)


def _pos(e):
    return (e["block_number"], e["log_index"])


def by_vault(events):
    out = {}
    for e in events:
        out.setdefault((e["chain_id"], e["vault_address"]), []).append(e)
    for v in out.values():
        v.sort(key=_pos)
    return out


def deposit_lifecycle(events):
    """events: accepted decoded vault logs as dicts. Returns {key: row}."""
    result = {}
    for _, evs in by_vault(events).items():
        for i, r in enumerate(evs):
            if r["event_type"] != "deposit_request" or not (r["assets"] or 0) > 0:
                continue
            later = evs[i + 1:]
            s = next((e for e in later if e["event_type"] == "settle_deposit"), None)
            k = None
            if s is not None:
                k = next((e for e in later if e["event_type"] == "deposit" and e["owner"] == r["owner"]
                          and _pos(e) > _pos(s)), None)
            rid = r["request_id"]
            cancels = [e for e in later if e["event_type"] == "deposit_canceled" and rid is not None
                       and e["request_id"] == rid]
            c1 = cancels[0] if cancels else None
            cl = cancels[-1] if cancels else None
            refs = [e for e in later if e["event_type"] == "referral" and e["owner"] == r["owner"]]
            status = ("canceled" if c1 else "completed" if k else "settled" if s else "pending")
            settled_at = s["event_timestamp"] if s and not (c1 and _pos(c1) < _pos(s)) else None
            updated = next(x for x in [cl and cl["event_timestamp"], k and k["event_timestamp"],
                                       s and s["event_timestamp"], r["event_timestamp"]] if x is not None)
            result[(r["chain_id"], r["block_number"], r["log_index"])] = {
                "status": status, "settled_at": settled_at, "updated_at": updated,
                "referral_address": refs[-1]["referral"] if refs else None}
    return result


def redeem_lifecycle(events):
    result = {}
    for _, evs in by_vault(events).items():
        for i, r in enumerate(evs):
            if r["event_type"] != "redeem_request" or not (r["shares"] or 0) > 0:
                continue
            later = evs[i + 1:]
            s = next((e for e in later if e["event_type"] == "settle_redeem"), None)
            k = None
            if s is not None:
                k = next((e for e in later if e["event_type"] == "withdraw" and e["owner"] == r["owner"]
                          and _pos(e) > _pos(s)), None)
            status = "completed" if k else "settled" if s else "pending"
            updated = next(x for x in [k and k["event_timestamp"], s and s["event_timestamp"],
                                       r["event_timestamp"]] if x is not None)
            result[(r["chain_id"], r["block_number"], r["log_index"])] = {
                "status": status, "settled_at": s["event_timestamp"] if s else None, "updated_at": updated}
    return result


def price(assets, shares):
    if shares == 0:
        return Decimal(0).quantize(Decimal(10) ** -18)
    return CTX.divide(Decimal(assets), Decimal(shares)).quantize(Decimal(10) ** -18, rounding=ROUND_HALF_UP)


def snapshots(events, registered_rates, deployment_rates, lag=dt.timedelta(hours=12)):
    """registered_rates: {(chain, vault): (m, f)}; deployment_rates: {(chain, vault): (entrance, exit)}."""
    out = {}
    for vkey, evs in by_vault(events).items():
        sets = [e for e in evs if e["event_type"] in ("settle_deposit", "settle_redeem")]
        mark = Decimal(0)
        for j, x in enumerate(sets):
            t = x["event_timestamp"]
            p = price(x["total_assets"], x["total_supply"])
            earlier = sets[:j]
            target = t - lag
            b = None
            for c in earlier:
                if c["event_timestamp"] <= target:
                    b = c
            f = next((c for c in earlier if c["event_timestamp"] > target), None)
            if b is not None and f is not None:
                anchor = b if (target - b["event_timestamp"]) <= (f["event_timestamp"] - target) else f
            else:
                anchor = b or f
            pa = price(anchor["total_assets"], anchor["total_supply"]) if anchor else None
            eligible = anchor is not None and pa > 0 and t > anchor["event_timestamp"]
            changes = [e for e in evs if e["event_type"] == "rates_updated" and _pos(e) < _pos(x)]
            if changes:
                m, fr = changes[-1]["rate_new_management"], changes[-1]["rate_new_performance"]
            else:
                m, fr = registered_rates.get(vkey, (0, 0))
            row = {"share_price": p, "eligible": eligible, "mark_before": mark,
                   "management_rate": m, "performance_rate": fr,
                   "anchor": (anchor["block_number"], anchor["log_index"]) if anchor else None}
            if eligible:
                secs = (t - anchor["event_timestamp"]).total_seconds()
                hours = secs / 3600.0
                if x["total_supply"] == 0:
                    apy = math.nan  # assets / 0 shares is not a finite ratio
                else:
                    r = float(x["total_assets"]) / float(x["total_supply"])
                    ra = float(anchor["total_assets"]) / float(anchor["total_supply"])
                    try:
                        apy = ((r / ra) ** (8760.0 / hours) - 1.0) * 100.0
                    except OverflowError:
                        apy = math.inf
                row["apy"] = round(apy, 6) if math.isfinite(apy) and apy < 10000 else None
                row["delta_hours"] = round(hours, 6)
                a = Decimal(x["total_assets"])
                if a > 0 and m > 0:
                    fee = CTX.divide(a * m * Decimal(int(secs)), Decimal(10000 * 31536000))
                    row["management_fee"] = fee.quantize(Decimal(10) ** -6, rounding=ROUND_HALF_EVEN)
                else:
                    row["management_fee"] = Decimal(0).quantize(Decimal(10) ** -6)
                if p > mark:
                    fee = CTX.divide((p - mark) * Decimal(x["total_supply"]) * fr, Decimal(10000))
                    row["performance_fee"] = fee.quantize(Decimal(10) ** -6, rounding=ROUND_HALF_EVEN)
                else:
                    row["performance_fee"] = None
                ent, ex = deployment_rates.get(vkey, (None, None))
                row["entrance_rate"], row["exit_rate"] = ent, ex
                mark = max(mark, p)
            else:
                for k in ("apy", "delta_hours", "management_fee", "performance_fee", "entrance_rate",
                          "exit_rate"):
                    row[k] = None
            row["high_water_mark"] = mark
            out[(x["chain_id"], x["block_number"], x["log_index"])] = row
    return out
