"""Price, amount and proration expressions. Null inputs give null results; factors never default to 1."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from wattsettle.functions.columns import Expr, as_column
from wattsettle.functions.decimals import product, wide_price
from wattsettle.schemas import MONEY, PRICE, QUANTITY

MWH_PER_KWH = "0.001"

_MILLION, _MILLIONTH = "1000000", "0.000001"


def line_amount(quantity: Expr, price: Expr) -> Column:
    """Multiply the quantity by the unit price and return the result as ``MONEY``."""
    return product(quantity, price, MONEY)


def _to_micropesos(usd: Expr, fx: Expr) -> Column:
    """Convert USD to millionths of a peso. Scaling the exchange rate to an integer keeps the product exact."""
    return as_column(usd) * product(fx, _MILLION, "decimal(18,0)")


def convert_price(
    usd: Expr, fx: Expr, *, per_mwh: bool = False, factor: Expr | None = None
) -> Column:
    """Convert a USD price to pesos, and to a per-kWh price if ``per_mwh``. ``factor`` is applied before rounding."""
    unit_scale = as_column(f"{_MILLIONTH} * {MWH_PER_KWH}" if per_mwh else _MILLIONTH)
    return wide_price(
        _to_micropesos(usd, fx),
        unit_scale if factor is None else as_column(factor) * unit_scale,
    )


def implied_price(usd_amount: Expr, fx: Expr, quantity: Expr) -> Column:
    """Return the unit price in pesos implied by a USD amount, or 0 unless the quantity is positive."""
    price = try_divide(
        _to_micropesos(usd_amount, fx), as_column(quantity) * as_column(_MILLION)
    )
    return when(as_column(quantity) > 0, price).otherwise(0).try_cast(PRICE)


def prorated_withdrawal(reading: Expr, share: Expr) -> Column:
    """Return a contract's share of a meter reading, negated because meters record withdrawals as negative."""
    return product(-as_column(reading), share, QUANTITY)
