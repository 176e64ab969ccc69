"""Sender roles.

A message's role comes from its ``senderAppType`` text: it is a courier
message when the text contains ``Courier`` and a customer message when it
contains ``Customer``. Both tests are case-sensitive substring tests, so a
sender can have both roles or neither, and a null sender has neither.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COURIER = "Courier"
CUSTOMER = "Customer"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_courier(sender="senderAppType") -> Column:
    """True when the sender text contains 'Courier'; null for a null sender."""
    return _col(sender).contains(COURIER)


def is_customer(sender="senderAppType") -> Column:
    """True when the sender text contains 'Customer'; null for a null sender."""
    return _col(sender).contains(CUSTOMER)


def has_role(sender="senderAppType") -> Column:
    """True when the sender has at least one role (null-safe: false for null)."""
    return F.coalesce(is_courier(sender) | is_customer(sender), F.lit(False))


def single_role(sender="senderAppType") -> Column:
    """True when the sender has exactly one of the two roles."""
    c = F.coalesce(is_courier(sender), F.lit(False))
    u = F.coalesce(is_customer(sender), F.lit(False))
    return c != u


def side(sender="senderAppType") -> Column:
    """'Courier', 'Customer', 'Both' or 'None' (null sender included)."""
    c = F.coalesce(is_courier(sender), F.lit(False))
    u = F.coalesce(is_customer(sender), F.lit(False))
    return (
        F.when(c & u, F.lit("Both"))
        .when(c, F.lit(COURIER))
        .when(u, F.lit(CUSTOMER))
        .otherwise(F.lit("None"))
    )


def starter_label(sender: Column) -> Column:
    """Label a starting sender: 'Customer' if it contains that word, else
    'Courier'; 'Unknown' when there is no starting sender at all."""
    return (
        F.when(sender.isNull(), F.lit("Unknown"))
        .when(sender.contains(CUSTOMER), F.lit(CUSTOMER))
        .otherwise(F.lit(COURIER))
    )
