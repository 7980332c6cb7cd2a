"""Quarterly returns on rows made for each rule: a Turkish card and a fourth legal entity among them."""

import datetime as dt
from decimal import Decimal

import pytest

from cardlake.plans import returns

COLUMNS = ("datalakeid long, postingtime timestamp_ntz, businessid long, mid long, arn string, scheme string, transactiontype string, transactionstatus string, "
           "transactionclass int, product string, cardproduct string, mcc string, relationship string, regionality string, threedsecureprotocol string, "
           "merchantcountrycode string, cardissuecountrycode string, transactioncurrency string, transactionamount decimal(18,4), transactionamountgbp decimal(18,4)")


@pytest.fixture(scope="module")
def tables(spark):
    day = dt.datetime(2024, 12, 31, 23)

    def posting(k, **own):
        row = {"postingtime": day, "businessid": 4, "mid": 40, "arn": "71234567", "scheme": "MasterCard", "transactiontype": "Sale", "transactionstatus": "PAID", "transactionclass": 4,
               "product": "MCS", "cardproduct": None, "mcc": "4900", "relationship": None, "regionality": None, "threedsecureprotocol": None, "merchantcountrycode": "GB",
               "cardissuecountrycode": "GB", "transactioncurrency": "GBP", "transactionamount": Decimal(10), "transactionamountgbp": Decimal(8), **own}
        return (k, *row.values())

    cases = [{}, {}, {"cardissuecountrycode": "FR", "product": "mcc"}, {"cardissuecountrycode": "TR"}, {"cardissuecountrycode": "TR", "merchantcountrycode": "TR", "product": "CIR"},
             {"cardissuecountrycode": "US"}, {"transactionclass": 6}, {"transactiontype": "refund"}, {"transactiontype": "Representment"}, {"transactioncurrency": "XXX"},
             {"postingtime": dt.datetime(2025, 1, 1)}, {"scheme": "visa", "product": "q"}, {"scheme": "visa", "merchantcountrycode": "MC", "cardissuecountrycode": "GI", "mcc": "5812"},
             {"scheme": "visa", "merchantcountrycode": "JE", "cardissuecountrycode": "IM"}, {"scheme": "visa", "cardissuecountrycode": "BR", "transactioncurrency": "XXX"}]
    rows = [posting(k, **c) for k, c in enumerate(cases)]
    quarter_day = dt.date(2024, 11, 1)
    make = spark.createDataFrame
    return {
        "postings": make(rows + rows[:1], COLUMNS),
        "rates": make([(day.date(), "GBP", "EUR", Decimal(k)) for k in (1, 2)], "rate_date date, from_currency string, to_currency string, rate decimal(18,8)"),
        "card_codes": make([("GB", "country", None, None, True, True), ("FR", "country", None, None, True, True), ("TR", "country", None, None, False, True), ("US", "country", None, None, False, False),
                            ("MCC", "product", "COMDEB", "DEBIT", None, None)], "code string, kind string, card_category string, debit_or_credit string, sepa boolean, mc boolean"),
        "businesses": make([(4, "FOUR")], "bid long, legal_entity string"),
        "stores": make([(40, 4, 2, quarter_day, None), (41, 4, 2, dt.date(2024, 9, 30), None), (50, 5, 0, None, dt.datetime(2024, 12, 31, 9)), (60, 6, 2, quarter_day, None)],
                       "store_id long, merchant_id long, status int, golive_date date, closed_suspended_dt timestamp_ntz"),
        "merchants": make([(4, 6, 4), (5, 6, 1), (6, 15, 4)], "merchant_id long, merchant_type int, legal_entity_id int"),
        "terminals": make([("a", 40, 10, 1, -2), ("b", 40, 10, 1, 1), ("c", 41, 10, 1, -2), ("d", 40, 20, 1, -2), ("e", 40, 10, 0, -2), ("f", 60, 10, 0, 1)],
                          "terminal_id string, store_id long, acquirer_id int, terminal_status int, trans_class_id int"),
    }


def summary(t):
    return returns.mastercard_quarterly_summary(t["postings"], t["rates"], t["card_codes"], t["businesses"])


def test_mastercard_volumes(tables):
    got = [(r.region, r.jurisdiction, r.debit_credit, r.flow, r.is_maestro, r.transaction_count, r.amount_eur) for r in summary(tables).collect()]
    assert sorted(got) == [
        ("domestic", "DOMESTIC", "CREDIT", "refund", False, 1, 20), ("domestic", "DOMESTIC", "CREDIT", "sale", False, 1, 20), ("domestic", "DOMESTIC", "CREDIT", "sale", False, 2, 40),
        ("domestic", "DOMESTIC", "CREDIT", "sale", True, 1, 20), ("outside", "INTER_EUROPEAN", "CREDIT", "sale", False, 1, 20), ("within", "INTRA_SEPA", "DEBIT", "sale", False, 1, 20)]
    assert {r.legal_entity for r in summary(tables).collect()} == {"FOUR"}


def test_form_fills_its_template(spark, tables):
    lines = [("Year {year}/{quarter}", "", None, None, None, None), ("merchants", "{count}", "merchants", None, None, None), ("new", "{count}", "merchants_new", None, None, None),
             ("lost", "{count}", "merchants_lost", None, None, None), ("locations", "{count}", "locations", None, None, None), ("new", "{count}", "locations_new", None, None, None),
             ("terminals", "{count}", "terminals", None, None, None), ("at", "{count}", "terminal_locations", None, None, None), ("home", "{count} for {value}", None, "CREDIT", "sale", "domestic"),
             ("abroad", "{value}", None, "CREDIT", "sale", "outside"), ("none", "{count}", None, "DEBIT", "refund", "outside")]
    template = spark.createDataFrame([(k, a, b, *[""] * 5, *rest) for k, (a, b, *rest) in enumerate(lines, 1)],
                                     "n long, c1 string, c2 string, c3 string, c4 string, c5 string, c6 string, c7 string, figure string, debit_credit string, flow string, region string")
    t = tables
    form = returns.mastercard_quarterly_form(template, summary(t), t["postings"], t["stores"], t["merchants"], t["terminals"])
    assert [(r.c1, r.c2) for r in form.collect()] == [
        ("Year 2024/4", ""), ("merchants", "1"), ("new", "1"), ("lost", "1"), ("locations", "1"), ("new", "2"), ("terminals", "2"), ("at", "2"),
        ("home", "4 for 32.00"), ("abroad", "8.00"), ("none", None)]


def test_visa_volumes(tables):
    rows = returns.visa_quarterly_summary(tables["postings"], tables["rates"], tables["businesses"]).collect()
    assert sorted((r.jurisdiction, r.is_micro_state, r.is_everyday_spend, r.product_family or "", r.amount_eur) for r in rows if r.jurisdiction != "International") == [
        ("Domestic", False, True, "", 20), ("Domestic", False, True, "Private Label", 20), ("Europe_Non_EEA", True, False, "", 20)]
    assert [r.amount_eur for r in rows if r.jurisdiction == "International"] == [None]


def test_visa_acceptance(tables):
    found = returns.visa_acceptance_counts(tables["stores"], tables["merchants"], tables["terminals"], acquirers=(10,))
    assert {r.figure: r.legal_entity_4 for r in found.collect()} == {
        "merchants": 1, "outlets": 2, "terminals": 3, "chip_terminals": 2, "contactless_terminals": 2, "pin_terminals": 2, "magnetic_stripe_terminals": 2,
        "payment_facilitators": 1, "facilitated_outlets": 1}
