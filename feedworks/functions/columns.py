"""Column-level business rules of the supply-chain feeds.

Every function maps Columns to a Column built only from Spark's built-in
expressions, so the cleaners stay inside whole-stage code generation and
give the same answer with ANSI mode on or off (casts that may fail use
``try_cast``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels written by the cleaners.
OUT_OF_STOCK = "Out Of Stock"
LOW_QUANTITY = "Low Quantity"
HEALTHY = "Healthy"
DELAYED_YES = "Y"
DELAYED_NO = "N"
DELAYED_UNKNOWN = "Unknown"
NO_DELIVERY = "No Delivery"
FULLY_DELIVERED = "Fully Delivered"
PARTIAL_DELIVERY = "Partial Delivery"

# A plain decimal number with optional sign, padded only by U+0020 spaces.
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def active_flag(col: Column | str) -> Column:
    """True exactly when the value equals 1; 0, 2, NULL and text give False."""
    return _c(col).try_cast("double").eqNullSafe(F.lit(1.0))


def stock_status(calculated: Column | str, reorder_point: Column | str) -> Column:
    """Stock label from the calculated availability; NULL inputs fall through to Healthy."""
    calc, rop = _c(calculated), _c(reorder_point)
    return (
        F.when(calc <= 0, F.lit(OUT_OF_STOCK))
        .when(calc <= rop, F.lit(LOW_QUANTITY))
        .otherwise(F.lit(HEALTHY))
    )


def below_reorder(final: Column | str, reorder_point: Column | str) -> Column:
    """Final availability at or below the reorder point; NULL gives False."""
    return F.coalesce(_c(final) <= _c(reorder_point), F.lit(False))


def delay_flag(expected: Column | str, actual: Column | str) -> Column:
    """'N' on time, 'Y' late, 'Unknown' for early deliveries or a missing date."""
    exp, act = _c(expected), _c(actual)
    return (
        F.when(act == exp, F.lit(DELAYED_NO))
        .when(act > exp, F.lit(DELAYED_YES))
        .otherwise(F.lit(DELAYED_UNKNOWN))
    )


def delivery_status(ordered: Column | str, delivered: Column | str) -> Column:
    """No Delivery / Fully Delivered / Partial Delivery (zero and over-delivery are partial)."""
    ordd, dlv = _c(ordered), _c(delivered)
    return (
        F.when(dlv.isNull(), F.lit(NO_DELIVERY))
        .when(dlv == ordd, F.lit(FULLY_DELIVERED))
        .otherwise(F.lit(PARTIAL_DELIVERY))
    )


def normalize_phone(col: Column | str) -> Column:
    """Keep ASCII digits and '+' in order; text with neither becomes ''."""
    return F.regexp_replace(_c(col), "[^0-9+]", "")


def payment_days(terms: Column | str) -> Column:
    """All ASCII digits of the terms joined as an int; NULL if none or out of int range."""
    digits = F.regexp_replace(_c(terms), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def digit_count(col: Column | str) -> Column:
    """Number of ASCII digits in a string (NULL stays NULL)."""
    return F.length(F.regexp_replace(_c(col), "[^0-9]", ""))


def batch_id(file_name: Column | str, run_date: _dt.date) -> Column:
    """Last '_' token of the name with every '.csv' removed when it is all digits, else yyyyMMdd."""
    token = F.substring_index(F.replace(_c(file_name), F.lit(".csv"), F.lit("")), "_", -1)
    return F.when(token.rlike("^[0-9]+$"), token).otherwise(F.lit(run_date.strftime("%Y%m%d")))


def calculated_available(on_hand: Column | str, reserved: Column | str) -> Column:
    return _c(on_hand) - _c(reserved)


def final_available(reported: Column | str, on_hand: Column | str, reserved: Column | str) -> Column:
    """Reported availability when present (even 0), else on hand minus reserved."""
    return F.coalesce(_c(reported), calculated_available(on_hand, reserved))


def inventory_value(on_hand: Column | str, unit_cost: Column | str) -> Column:
    """On-hand quantity times unit cost, rounded half-up to two places."""
    return F.round(_c(on_hand) * _c(unit_cost), 2)


def parse_decimal(col: Column | str) -> Column:
    """Text read as a plain decimal number (surrounding spaces ignored); anything else NULL."""
    text = _c(col).cast("string")
    return F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))


def to_double(col: Column | str) -> Column:
    return _c(col).try_cast("double")


def delivered_value(delivered: Column | str, unit_price: Column | str) -> Column:
    """Delivered quantity times unit price, rounded half-up to two places; NULL if either is."""
    return F.round(_c(delivered) * _c(unit_price), 2)


def lost_in_transit(shipped: Column | str, delivered: Column | str) -> Column:
    return _c(shipped) - _c(delivered)


def is_blank(col: Column | str) -> Column:
    """Empty or only U+0020 spaces."""
    return F.trim(_c(col)) == ""


def label_key(col: Column | str) -> Column:
    """Case- and space-insensitive key for free-text labels (Unicode white space, lower case)."""
    return F.lower(F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", ""))


def code_key(col: Column | str) -> Column:
    """Trimmed, upper-cased code such as a currency or an order status."""
    return F.upper(F.trim(_c(col)))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    return F.datediff(_c(later), _c(earlier))


def url_decoded_name(col: Column | str) -> Column:
    """Real file name from the URL-encoded name Spark reports in ``_metadata``."""
    return F.url_decode(F.replace(_c(col), F.lit("+"), F.lit("%2B")))
