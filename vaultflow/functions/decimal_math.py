"""Exact decimal arithmetic for snapshot metrics, as Arrow-batched UDFs.

Spark decimals stop at 38 digits and its division keeps only 6 fraction
digits for 38-digit operands, so a price of 1e-12 (6-decimal assets over
18-decimal shares) would become 0 and fee products such as
``price × total_shares × rate`` overflow. These helpers compute the few
per-settlement values exactly with Python's ``decimal`` module, one Arrow
batch at a time, and run only on settlement rows, a small fraction of all
logs.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from vaultflow.sources.schemas import FEE, PRICE

# Ship this module's code with the UDFs so that Python workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CTX = Context(prec=120)
_Q18 = Decimal(10) ** -18
_Q6 = Decimal(10) ** -6
_PRICE_LIMIT = Decimal(10) ** 20
_FEE_LIMIT = Decimal(10) ** 32
SECONDS_PER_YEAR = 31536000


def _is_null(v) -> bool:
    return v is None or (isinstance(v, float) and v != v)


def exact_share_price(total_assets, total_shares):
    """assets / shares rounded half away from zero to 18 places; 0 without shares."""
    if _is_null(total_assets) or _is_null(total_shares):
        return None
    a, s = Decimal(total_assets), Decimal(total_shares)
    if s == 0:
        return Decimal(0).quantize(_Q18)
    q = _CTX.divide(a, s).quantize(_Q18, rounding=ROUND_HALF_UP, context=_CTX)
    return q if abs(q) < _PRICE_LIMIT else None


def exact_management_fee(total_assets, rate, seconds):
    """assets × rate / 10000 × seconds / 31536000, half-even to 6 places."""
    if _is_null(total_assets) or _is_null(rate) or _is_null(seconds):
        return None
    a, m = Decimal(total_assets), Decimal(int(rate))
    if a <= 0 or m <= 0:
        return Decimal(0).quantize(_Q6)
    fee = _CTX.divide(_CTX.multiply(_CTX.multiply(a, m), Decimal(int(seconds))),
                      Decimal(10000 * SECONDS_PER_YEAR))
    fee = fee.quantize(_Q6, rounding=ROUND_HALF_EVEN, context=_CTX)
    return fee if fee < _FEE_LIMIT else None


def exact_performance_fee(price, mark, total_shares, rate):
    """(price − mark) × shares × rate / 10000 when price > mark, else null."""
    if _is_null(price) or _is_null(mark) or _is_null(total_shares) or _is_null(rate):
        return None
    p, hw = Decimal(price), Decimal(mark)
    if p <= hw:
        return None
    fee = _CTX.divide(_CTX.multiply(_CTX.multiply(p - hw, Decimal(total_shares)), Decimal(int(rate))),
                      Decimal(10000))
    fee = fee.quantize(_Q6, rounding=ROUND_HALF_EVEN, context=_CTX)
    return fee if abs(fee) < _FEE_LIMIT else None


@F.pandas_udf(PRICE)
def share_price_udf(total_assets: pd.Series, total_shares: pd.Series) -> pd.Series:
    return pd.Series([exact_share_price(a, s) for a, s in zip(total_assets, total_shares)], dtype=object)


@F.pandas_udf(FEE)
def management_fee_udf(total_assets: pd.Series, rate: pd.Series, seconds: pd.Series) -> pd.Series:
    return pd.Series([exact_management_fee(a, m, s) for a, m, s in zip(total_assets, rate, seconds)],
                     dtype=object)


@F.pandas_udf(FEE)
def performance_fee_udf(price: pd.Series, mark: pd.Series, total_shares: pd.Series,
                        rate: pd.Series) -> pd.Series:
    return pd.Series([exact_performance_fee(p, m, s, f)
                      for p, m, s, f in zip(price, mark, total_shares, rate)], dtype=object)
