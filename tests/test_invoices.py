"""Labels of scheme fee invoices, on lines made up for the test."""

import datetime as dt

from cardlake.plans import invoices

DAY = dt.date(2024, 1, 31)


def _rates(spark):
    return spark.createDataFrame([(DAY, "EUR", "GBP", 0.5)], "rate_date date, from_currency string, to_currency string, rate double")


def test_visa_status_follows_the_invoice_wording(spark):
    lines = [(DAY, "A", "E", None, "L", "EUR", 10.0, 2.0, mark, "f") for mark in ("Previously Collected", "current billing", "other", None)]
    inv = spark.createDataFrame(lines, "invoice_date date, invoice_account string, entity_id string, mapping string, billing_line string, "
                                       "billing_currency string, total double, tax double, current_or_previous string, filename string")
    bins = spark.createDataFrame([("A", "E", "Entity", "p", "q")], "invoice_account string, bin string, settlement_entity string, "
                                                                  "product_actual string, processor_actual string")
    ids = spark.createDataFrame([("L", "r", "t")], "billing_line string, recovery string, new_fee_guide_type string")
    out = invoices.visa_invoice_analysis(inv, bins, ids, _rates(spark)).collect()
    assert sorted(r.status for r in out) == ["Check", "Check", "Previous Collected from Entity", "To be collected from Entity"]
    assert {float(r.cost_gbp) for r in out} == {5.0}


def test_mastercard_labels_follow_collection_and_processor(spark):
    lines = [(DAY, i, "X", c, 10.0, 2.0, m, "f") for i, c, m in (("1", "EUR", "GCMS"), ("2", "USD", "Manual"))]
    inv = spark.createDataFrame(lines, "billing_cycle_date date, activity_ica string, event_id string, currency string, "
                                       "total_charge double, vat_charge double, collection_method string, filename string")
    ica = spark.createDataFrame([("1", "Debit", "Ours", "g", "c"), ("2", "Credit", "Theirs", "g", "c")],
                                "ica string, product string, processor string, program string, payment_or_collection string")
    billing = spark.createDataFrame([("x", "m", "r", "c")], "line_id_event_id string, billing_cycle string, recovery string, comment_or_actions string")
    out = {r.activity_ica: r for r in invoices.mastercard_invoice_analysis(inv, ica, billing, _rates(spark), acquirer="Ours").collect()}
    assert (out["1"].reporting_label, out["1"].settlement_label) == ("Debit - GCMS - Ours", "Settlement to Ours")
    assert out["2"].settlement_label == "Manual payment by Ours for Others"
    assert (float(out["1"].total_amount_gbp), float(out["2"].total_amount_gbp)) == (6.0, 0.0)
