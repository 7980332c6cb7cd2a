"""Row scoping: settled postings of chosen types and per-posting labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.codes import (
    CARD_NOT_PRESENT_CLASSES, EXCLUDED_CLASS, SALE_TYPES, SETTLED_STATUSES,
)
from cardlake.functions.text import strip_ws
from cardlake.tables import distinct_postings

DEFAULT_SCOPE_TYPES = ("Sale", "Sale with Cashback", "Refund")


def is_settled(status: Column | str = "transactionstatus") -> Column:
    """True when the status is paid, reserved or commissioned, ignoring case.

    A NULL status is not settled (the expression is false, never NULL).
    """
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(F.lower(col).isin(*SETTLED_STATUSES), F.lit(False))


def is_type(types: Iterable[str], col: str = "transactiontype", ignore_case: bool = True) -> Column:
    types = list(types)
    if ignore_case:
        return F.coalesce(F.lower(F.col(col)).isin(*[t.lower() for t in types]), F.lit(False))
    return F.coalesce(F.col(col).isin(*types), F.lit(False))


def settled_scope(postings: DataFrame, types: Iterable[str] = DEFAULT_SCOPE_TYPES) -> DataFrame:
    """Settled postings whose type is one of ``types`` (both compared ignoring case).

    Rows pass unchanged and repeated rows stay repeated; the filter is a plain
    predicate so it is pushed into the Parquet scan where possible.
    """
    return postings.filter(is_type(types) & is_settled())


def settled_sales(postings: DataFrame) -> DataFrame:
    return postings.filter(is_type(SALE_TYPES, ignore_case=False) & is_settled())


def card_presence(col: str = "transactionclass") -> Column:
    return F.when(F.col(col).isin(*CARD_NOT_PRESENT_CLASSES), "CNP").otherwise("CP")


def secure_flag(col: str = "threedsecureprotocol") -> Column:
    return F.when(F.col(col).isNotNull() & (F.trim(F.col(col)) != ""), "SEC").otherwise("NONSEC")


def card_presence_classes(postings: DataFrame) -> DataFrame:
    """Card present / not present, 3-D Secure use and the excluded class per posting."""
    return distinct_postings(
        postings.select("datalakeid", "transactionclass", "threedsecureprotocol")
    ).select(
        "datalakeid",
        card_presence().alias("card_presence"),
        secure_flag().alias("security"),
        F.coalesce(F.col("transactionclass") == EXCLUDED_CLASS, F.lit(False)).alias("excluded_class"),
    )


def strip_text(col: str) -> Column:
    return strip_ws(F.col(col))


# Reference SQL (DuckDB) for the row scoping above, used to test it.
SETTLED_SCOPE_SQL = """
SELECT * FROM txn_postings
WHERE lower(transactiontype) IN ('sale', 'sale with cashback', 'refund')
  AND lower(transactionstatus) IN ('paid', 'reserved', 'commissioned')
"""

CARD_PRESENCE_CLASSES_SQL = """
SELECT DISTINCT datalakeid,
       CASE WHEN transactionclass IN (1, 2, 3) THEN 'CNP' ELSE 'CP' END AS card_presence,
       CASE WHEN threedsecureprotocol IS NOT NULL AND trim(threedsecureprotocol) <> '' THEN 'SEC'
            ELSE 'NONSEC' END AS security,
       coalesce(transactionclass = 6, false) AS excluded_class
FROM txn_postings
"""
