"""Scheme fee invoice analysis for Mastercard and Visa invoices.

Invoice lines are joined to small reference maps (ICA, BIN and billing-line
maps, broadcast behind the size check) and converted to GBP at the rate of
the billing or invoice day. The two networks differ on a missing rate:
Mastercard lines then count 0, Visa lines stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import sized_broadcast
from cardlake.plans.returns import daily_rates


def _gbp_rates(rates: DataFrame) -> DataFrame:
    return daily_rates(rates, "GBP")


def mastercard_invoice_analysis(invoices: DataFrame, ica_map: DataFrame, billing_map: DataFrame,
                                rates: DataFrame, acquirer: str = "Acquirer") -> DataFrame:
    """Charge, VAT and total in GBP on the billing date (0 without a rate), with labels.

    The reporting label joins product, collection method and processor. The settlement label
    tells invoices settled through the network's clearing (GCMS) from those that
    ``acquirer`` pays by hand, and whether it processes the product itself.

    ``invoices``: billing_cycle_date, activity_ica, event_id, currency, total_charge, vat_charge,
    collection_method, filename. ``ica_map``: ica, product, processor, program,
    payment_or_collection. ``billing_map``: line_id_event_id, billing_cycle, recovery,
    comment_or_actions.
    """
    gbp = _gbp_rates(rates)
    inv = invoices.join(sized_broadcast(ica_map), F.trim(invoices["activity_ica"]) == F.trim(ica_map["ica"]), "left")
    inv = inv.join(sized_broadcast(billing_map), F.upper(F.trim(inv["event_id"])) ==
                   F.upper(F.trim(billing_map["line_id_event_id"])), "left")
    inv = inv.join(sized_broadcast(gbp), (inv["billing_cycle_date"] == gbp["rate_date"])
                   & (F.upper(inv["currency"]) == gbp["from_currency"]), "left")
    rate = F.coalesce(F.col("rate"), F.lit(0))

    def in_gbp(c: str):
        return F.round(F.col(c) * rate, 4).cast("decimal(18,4)")

    total = F.coalesce(F.col("total_charge"), F.lit(0)) + F.coalesce(F.col("vat_charge"), F.lit(0))
    return inv.select(
        "billing_cycle_date", "activity_ica", "event_id", "currency", "total_charge", "vat_charge",
        total.alias("total_amount"), F.col("rate").alias("gbp_rate"),
        in_gbp("total_charge").alias("total_charge_gbp"), in_gbp("vat_charge").alias("vat_charge_gbp"),
        F.round(total * rate, 4).cast("decimal(18,4)").alias("total_amount_gbp"),
        F.coalesce("product", F.lit("Unknown")).alias("product"),
        F.coalesce("processor", F.lit("Unknown")).alias("processor"),
        F.coalesce("recovery", F.lit("Not mapped")).alias("recovery_position"),
        F.concat_ws(" - ", "product", "collection_method", "processor").alias("reporting_label"),
        F.concat(F.when(F.lower("collection_method") == "gcms", "Settlement to ").otherwise(f"Manual payment by {acquirer} for "),
                 F.when(F.lower("processor") == acquirer.lower(), acquirer).otherwise("Others")).alias("settlement_label"),
        "comment_or_actions", "filename",
    )


def visa_invoice_analysis(invoices: DataFrame, bin_map: DataFrame, billing_ids: DataFrame,
                          rates: DataFrame, account_defaults: dict[str, str] | None = None) -> DataFrame:
    """Cost and VAT in GBP on the invoice date (NULL without a rate), BIN and status.

    The BIN comes from the map by invoice account and ``coalesce(mapping,
    entity_id)``, falling back to the account's default BIN, then to the entity id. Invoices mark a
    line as 'previously collected' or 'current billing'; the status says so
    with the settlement entity, and is 'Check' for any other mark.
    """
    gbp = _gbp_rates(rates)
    key = F.coalesce(F.col("mapping"), F.col("entity_id"))
    inv = invoices.withColumn("_bin_key", key)
    bm = bin_map.select(F.col("invoice_account").alias("_acct"), F.col("bin").alias("_bin_key_map"),
                        "settlement_entity", "product_actual", "processor_actual")
    inv = inv.join(sized_broadcast(bm), (inv["invoice_account"] == bm["_acct"])
                   & (inv["_bin_key"] == bm["_bin_key_map"]), "left")
    defaults = account_defaults or {}
    default_bin = F.try_element_at(F.create_map(*[x for k, v in defaults.items() for x in (F.lit(k), F.lit(v))]),
                                   F.col("invoice_account")) if defaults else F.lit(None).cast("string")
    inv = inv.join(sized_broadcast(billing_ids.select("billing_line", "recovery", "new_fee_guide_type")),
                   "billing_line", "left")
    inv = inv.join(sized_broadcast(gbp), (inv["invoice_date"] == gbp["rate_date"])
                   & (F.upper(inv["billing_currency"]) == gbp["from_currency"]), "left")
    flag = F.lower(F.trim("current_or_previous"))
    status = (F.when(flag == "previously collected", F.concat_ws(" from ", F.lit("Previous Collected"), "settlement_entity"))
              .when(flag == "current billing", F.concat_ws(" from ", F.lit("To be collected"), "settlement_entity"))
              .otherwise("Check"))
    return inv.select(
        "invoice_date", "invoice_account", "entity_id", "mapping", "billing_line", "billing_currency",
        "total", "tax",
        F.coalesce(F.col("_bin_key_map"), default_bin, F.col("entity_id")).alias("bin"),
        "settlement_entity", "product_actual", "processor_actual", "recovery", "new_fee_guide_type",
        F.col("rate").alias("gbp_rate"),
        F.round(F.col("total") * F.col("rate"), 4).cast("decimal(18,4)").alias("cost_gbp"),
        F.round(F.col("tax") * F.col("rate"), 4).cast("decimal(18,4)").alias("vat_gbp"),
        status.alias("status"), "filename",
    )
