"""Quarterly network returns: volume summaries, the Mastercard form and Visa acceptance counts.

Which countries and card products belong where comes from the table of card
codes, and the form's lines from a template table, so users report by their own
lists. The quarter is a half-open range pushed into the posting scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import codes, geography
from cardlake.functions.dates import in_period, previous_quarter
from cardlake.operators.joins import sized_broadcast
from cardlake.operators.scope import card_presence, is_settled, is_type
from cardlake.tables import distinct_postings

# Mastercard product ids of Maestro and Cirrus cards.
MAESTRO_PRODUCTS = ("CIR", "MOC", "MSB", "MSG", "MSI", "MSJ", "MSM", "MSO", "MSW", "OLB", "OLS")

# Visa product ids by family.
VISA_FAMILIES = {
    "Consumer": ("A", "B", "C", "D", "F", "F2", "I", "I1", "I2", "J3", "L", "N", "N1", "N2", "P", "U", "V"),
    "Commercial": ("K", "K1", "S", "S1", "S2", "S3", "S4", "S5", "X", "X1"),
    "Business": ("G", "G1", "G3", "G4", "G5", "S6"),
    "Private Label": ("Q", "Q2", "Q3", "Q4", "Q5", "Q6"),
}

MASTERCARD_TYPES = ("Sale", "Sale with Cashback", "Representment", "Refund")
VISA_TYPES = ("Sale", "Sale with Cashback", "Representment")
POSTING_COLUMNS = (
    "datalakeid", "postingtime", "businessid", "arn", "scheme", "transactiontype", "transactionstatus", "transactionclass",
    "product", "cardproduct", "mcc", "relationship", "regionality", "threedsecureprotocol", "merchantcountrycode",
    "cardissuecountrycode", "transactioncurrency", "transactionamount", "transactionamountgbp",
)


def daily_rates(rates: DataFrame, to_currency: str) -> DataFrame:
    """One rate per day and source currency: of restated ones the highest, so that no posting counts twice."""
    return rates.filter(F.col("to_currency") == to_currency).groupBy("rate_date", "from_currency").agg(F.max("rate").alias("rate"))


def _volumes(postings: DataFrame, rates: DataFrame, businesses: DataFrame, scheme: str, types, as_of, quarter, rate_join: str) -> DataFrame:
    """A scheme's settled postings of a quarter with EUR amounts and the keys that both summaries have."""
    start, end = quarter or previous_quarter(as_of)
    rows = distinct_postings(postings.select(*POSTING_COLUMNS).filter(
        in_period(F.col("postingtime"), start, end) & (F.lower("scheme") == scheme) & is_type(types) & is_settled()))
    eur = daily_rates(rates, "EUR").withColumnRenamed("from_currency", "transactioncurrency")
    rows = rows.withColumn("rate_date", F.to_date("postingtime")).join(sized_broadcast(eur), ["rate_date", "transactioncurrency"], rate_join)
    entities = businesses.select(F.col("bid").alias("businessid"), "legal_entity")
    return rows.join(sized_broadcast(entities), "businessid", "left").withColumns({
        "year": F.year("postingtime"), "quarter": F.quarter("postingtime"), "month": F.month("postingtime"),
        "acquirer_bin": F.substring("arn", 2, 6),
        "merchant_country": F.upper("merchantcountrycode"), "card_country": F.upper("cardissuecountrycode"),
        "card_presence": card_presence(),
        "secure": F.coalesce(F.trim("threedsecureprotocol") != "", F.lit(False)),
    })


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    cashback = F.when(is_type(["Sale with Cashback"]), F.col("transactionamountgbp"))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transactionamountgbp").alias("amount_gbp"),
        F.sum((F.col("transactionamount") * F.col("rate")).cast("decimal(28,4)")).alias("amount_eur"),
        F.coalesce(F.sum(cashback), F.lit(0)).cast("decimal(28,4)").alias("cashback_gbp"))


def mastercard_quarterly_summary(postings: DataFrame, rates: DataFrame, card_codes: DataFrame, businesses: DataFrame,
                                 as_of=dt.date(2025, 1, 1), quarter=None) -> DataFrame:
    """Mastercard volumes of a quarter by 26 keys: count, GBP, EUR and cashback.

    Settled sales, cashback sales, representments and refunds of a class other than 6
    on a day with a EUR rate. ``card_codes`` says which countries are in the return's region
    (``mc``; both the merchant's and the card's must be) and in the payments area
    (``sepa``), and which products are debit cards; a product that it lacks is credit.
    ``region`` is domestic for one country, within for two of the payments area, else outside.
    """
    rows = _volumes(postings, rates, businesses, "mastercard", MASTERCARD_TYPES, as_of, quarter, "inner").filter(F.col("transactionclass") != codes.EXCLUDED_CLASS)
    countries = card_codes.filter("kind = 'country' and mc").select(F.upper("code").alias("code"), F.coalesce("sepa", F.lit(False)).alias("sepa"))
    for side in ("merchant", "card"):
        rows = rows.join(sized_broadcast(countries.toDF(f"{side}_country", f"{side}_sepa")), f"{side}_country")
    products = card_codes.filter("kind = 'product'").select(F.upper("code").alias("product_id"), "card_category", "debit_or_credit")
    rows = rows.withColumn("product_id", F.upper("product")).join(sized_broadcast(products), "product_id", "left")
    same, merchant, card = F.col("merchant_country") == F.col("card_country"), F.col("merchant_sepa"), F.col("card_sepa")
    rows = rows.withColumns({
        "region": F.when(same, "domestic").when(merchant & card, "within").otherwise("outside"),
        "jurisdiction": F.when(same, "DOMESTIC").when(merchant & card, "INTRA_SEPA").when(merchant | card, "INTER_EUROPEAN").otherwise("INTRA_NON_SEPA"),
        "debit_credit": F.when(F.upper("debit_or_credit") == "DEBIT", "DEBIT").otherwise("CREDIT"),
        "consumer_commercial": F.when(F.col("card_category").startswith("COM"), "COMMERCIAL").otherwise("CONSUMER"),
        "is_maestro": F.coalesce(F.col("product_id").isin(*MAESTRO_PRODUCTS), F.lit(False)),
        "flow": F.when(is_type(["Refund"]), "refund").otherwise("sale"),
    })
    return _summed(rows, [
        "year", "quarter", "month", "acquirer_bin", "legal_entity", "scheme", "merchant_country", "card_country", "transactiontype",
        "transactionstatus", "flow", "product_id", "cardproduct", "card_category", "mcc", "relationship", "transactionclass", "card_presence",
        "secure", "transactioncurrency", "jurisdiction", "region", "regionality", "consumer_commercial", "debit_credit", "is_maestro"])


def _acceptance(postings: DataFrame, stores: DataFrame, merchants: DataFrame, terminals: DataFrame, start: dt.date,
                end: dt.date, acquirers, legal_entities) -> DataFrame:
    """Merchants, locations and terminals of a quarter as rows of figure and count.

    A trading location is a live store with a posting in the quarter. A merchant is gained
    (lost) when all its stores went live (closed) in the quarter; gained and lost locations need a
    terminal. Terminals are live ones at a point of sale of the acquirers.
    """
    merchants = merchants.select("merchant_id", "merchant_type", "legal_entity_id")
    if legal_entities is not None:
        merchants = merchants.filter(F.col("legal_entity_id").isin(*legal_entities))
    posted = postings.filter(in_period(F.col("postingtime"), start, end)).select(F.col("mid").alias("store_id"), F.lit(True).alias("posted")).distinct()
    served = terminals.filter("store_id is not null").select("store_id", F.lit(True).alias("served")).distinct()
    live, closed = F.col("status") == codes.STORE_LIVE, F.col("status") == codes.STORE_CLOSED
    gained = F.coalesce(live & (F.col("golive_date") >= F.lit(start)) & (F.col("golive_date") < F.lit(end)), F.lit(False))
    lost = F.coalesce(closed & in_period(F.col("closed_suspended_dt"), start, end), F.lit(False))
    state = stores.join(merchants, "merchant_id").join(posted, "store_id", "left").join(served, "store_id", "left").select(
        "store_id", "merchant_id", "merchant_type", live.alias("live"), gained.alias("gained"), lost.alias("lost"),
        (live & F.col("posted").isNotNull()).alias("trading"), F.col("served").isNotNull().alias("served"))
    per_merchant = state.groupBy("merchant_id").agg(
        F.bool_or("trading").alias("trading"), F.bool_and("gained").alias("gained"), F.bool_and("lost").alias("lost"),
        F.count_if("trading").alias("locations"), F.count_if(F.col("gained") & F.col("served")).alias("locations_new"),
        F.count_if(F.col("lost") & F.col("served")).alias("locations_lost"))
    totals = {"merchants": F.count_if("trading"), "merchants_new": F.count_if("gained"), "merchants_lost": F.count_if("lost")}
    totals |= {name: F.coalesce(F.sum(name), F.lit(0)) for name in ("locations", "locations_new", "locations_lost")}
    at_sale = terminals.filter((F.col("terminal_status") == codes.TERMINAL_LIVE) & (F.col("trans_class_id") == codes.TERMINAL_CLASS_POINT_OF_SALE)
                               & F.col("acquirer_id").isin(*acquirers)).select("store_id", "terminal_id")
    at_sale = at_sale.join(state.filter(F.col("live") & (F.col("merchant_type") == codes.MERCHANT_TYPE_WITH_TERMINALS)), "store_id")
    at_sale_totals = {"terminals": F.count_distinct("terminal_id"), "terminal_locations": F.count_distinct("store_id")}

    def figures(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
        one = df.agg(*[c.cast("long").alias(name) for name, c in counts.items()])
        return one.unpivot([], list(counts), "figure", "count")

    return figures(per_merchant, totals).unionByName(figures(at_sale, at_sale_totals))


def mastercard_quarterly_form(template: DataFrame, summary: DataFrame, postings: DataFrame, stores: DataFrame, merchants: DataFrame,
                              terminals: DataFrame, as_of=dt.date(2025, 1, 1), quarter=None, acquirers=(10,),
                              legal_entities=None) -> DataFrame:
    """The quarterly return: a template's lines with their figures filled in.

    template: n, cells c1 to c7 as text, and what a line reports: ``figure`` names a count of
    acceptance, or ``debit_credit``, ``flow`` and ``region`` a volume in the summary. In
    the cells {year}, {quarter}, {count} and {value} (GBP) stand for the figures. A volume
    line without transactions has NULL there. Without ``legal_entities`` all are counted.
    """
    start, end = quarter or previous_quarter(as_of)
    volume = ["debit_credit", "flow", "region"]
    volumes = summary.groupBy(*volume).agg(F.sum("transaction_count").alias("n_sold"), F.sum("amount_gbp").cast("decimal(28,2)").alias("value"))
    counts = _acceptance(postings, stores, merchants, terminals, start, end, acquirers, legal_entities)
    lines = template.join(F.broadcast(counts), "figure", "left").join(F.broadcast(volumes), volume, "left")
    marks = {"{year}": F.lit(str(start.year)), "{quarter}": F.lit(str((start.month + 2) // 3)),
             "{count}": F.coalesce("count", "n_sold").cast("string"), "{value}": F.col("value").cast("string")}

    def filled(cell: str) -> Column:
        return reduce(lambda text, mark: F.when(F.contains(text, F.lit(mark)), F.replace(text, F.lit(mark), marks[mark])).otherwise(text), marks, F.col(cell))

    return lines.select(F.col("n").cast("int").alias("line_number"), *[filled(f"c{k}").alias(f"c{k}") for k in range(1, 8)]).orderBy("line_number")


def visa_quarterly_summary(postings: DataFrame, rates: DataFrame, businesses: DataFrame, as_of=dt.date(2025, 1, 1), quarter=None) -> DataFrame:
    """Visa volumes of a quarter by 22 keys: count, GBP, EUR and cashback.

    Settled sales, cashback sales and representments. A day without a EUR rate adds nothing
    to the EUR sum. The jurisdiction looks at the merchant's and the card's country: Domestic within one
    country or within the United Kingdom's home market, Europe_EEA within the EEA,
    Europe_Non_EEA between other European countries, else International.
    """
    rows = _volumes(postings, rates, businesses, "visa", VISA_TYPES, as_of, quarter, "left")

    def both(countries) -> Column:
        return F.coalesce(F.col("merchant_country").isin(*countries) & F.col("card_country").isin(*countries), F.lit(False))

    europe = geography.UK_AND_DEPENDENCIES + geography.EEA + geography.EUROPE_OTHER
    family = F.lit(None).cast("string")
    for name, products in VISA_FAMILIES.items():
        family = F.when(F.upper("product").isin(*products), name).otherwise(family)
    rows = rows.withColumns({
        "jurisdiction": F.when((F.col("merchant_country") == F.col("card_country")) | both(geography.UK_AND_DEPENDENCIES), "Domestic")
                         .when(both(geography.EEA), "Europe_EEA").when(both(europe), "Europe_Non_EEA").otherwise("International"),
        "is_micro_state": F.coalesce(F.col("merchant_country").isin(*geography.MICRO_STATES), F.lit(False)),
        "is_everyday_spend": F.coalesce(F.col("mcc").isin(*geography.EVERYDAY_SPEND_MCCS), F.lit(False)),
        "funding_source": F.lower(F.regexp_extract("cardproduct", r"(?i)(prepaid|debit|credit)", 1)),
        "product_family": family,
    })
    return _summed(rows, [
        "year", "quarter", "month", "acquirer_bin", "legal_entity", "scheme", "merchant_country", "card_country", "transactiontype", "product",
        "product_family", "cardproduct", "funding_source", "mcc", "card_presence", "secure", "relationship", "regionality",
        "transactioncurrency", "jurisdiction", "is_micro_state", "is_everyday_spend"])


def visa_acceptance_counts(stores: DataFrame, merchants: DataFrame, terminals: DataFrame, acquirers=(10, 11, 12)) -> DataFrame:
    """What accepts Visa at live stores: one row per figure, one column per legal entity found.

    Merchants, outlets and terminals are those with live terminals of the acquirers, at merchants that have terminals of their
    own. The card-reading methods (chip, contactless, PIN, magnetic stripe) count terminals at a
    point of sale, which support all four. Facilitators count with their outlets, terminal or not live.
    """
    live = stores.filter(F.col("status") == codes.STORE_LIVE).select("store_id", "merchant_id")
    rows = live.join(merchants.select("merchant_id", "merchant_type", "legal_entity_id"), "merchant_id").join(
        terminals.filter(F.col("acquirer_id").isin(*acquirers)).select("store_id", "terminal_id", "terminal_status", "trans_class_id"), "store_id")
    accepting = (F.col("merchant_type") == codes.MERCHANT_TYPE_WITH_TERMINALS) & (F.col("terminal_status") == codes.TERMINAL_LIVE)
    at_sale = accepting & (F.col("trans_class_id") == codes.TERMINAL_CLASS_POINT_OF_SALE)
    facilitated = F.col("merchant_type") == codes.MERCHANT_TYPE_PAYMENT_FACILITATOR
    figures = {"merchants": (accepting, "merchant_id"), "outlets": (accepting, "store_id"), "terminals": (accepting, "terminal_id")}
    figures |= {f"{method}_terminals": (at_sale, "terminal_id") for method in ("chip", "contactless", "pin", "magnetic_stripe")}
    figures |= {"payment_facilitators": (facilitated, "merchant_id"), "facilitated_outlets": (facilitated, "store_id")}
    counts = rows.groupBy("legal_entity_id").agg(*[F.count_distinct(F.when(of, F.col(what))).alias(name) for name, (of, what) in figures.items()])
    order = F.array_position(F.array(*map(F.lit, figures)), F.col("figure")).cast("int")
    long = counts.unpivot(["legal_entity_id"], list(figures), "figure", "n").withColumn("entity", F.concat(F.lit("legal_entity_"), F.col("legal_entity_id")))
    return long.groupBy(order.alias("line_number"), "figure").pivot("entity").agg(F.sum("n")).na.fill(0).orderBy("line_number")
