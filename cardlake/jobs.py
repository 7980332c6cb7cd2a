"""Report jobs over a folder of lake tables.

Each function takes a Spark session and the folder holding the tables
(``<root>/<table>.parquet``), reads what it needs and returns the report as a
DataFrame with the documented default parameters. The DataFrame is lazy: the
caller decides whether to write, count or show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import aggregates, history, quality, scope, windows
from cardlake.plans import disputes, finance, managers, merchants, partners, reconciliation, relations, returns
from cardlake.session import new_work_dir
from cardlake.sources import loaders, network_files, rejects, replication, report_loads, settlement
from cardlake.tables import read


# Disputes ---------------------------------------------------------------

def chargeback_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger sale with its chargeback, reversal, representment and second chargeback."""
    return disputes.chargeback_timeline(read(spark, root, "ledger_events"),
                                        read(spark, root, "auth_details"))


def chargeback_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Day gaps and Won/Lost/Pending status of one store's chargebacks as of 2025-01-01."""
    return disputes.chargeback_outcomes(chargeback_timeline(spark, root))


def dispute_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Disputed sales (non-fraud reasons) with response, pre-arbitration, reversal, email and reason."""
    return disputes.dispute_timeline(read(spark, root, "ledger_events"),
                                     read(spark, root, "auth_details"),
                                     read(spark, root, "dispute_reasons"))


def allocation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One store's non-fraud disputes on the 60-day clock."""
    return disputes.allocation_outcomes(dispute_timeline(spark, root))


def collaboration_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One store's non-fraud disputes on the 30-day response, pre-arbitration and age clocks."""
    return disputes.collaboration_outcomes(dispute_timeline(spark, root))


def three_ds_authorisations(spark: SparkSession, root: str) -> DataFrame:
    """December 2024 authorisations with a 3-D Secure version for one merchant, counted by attributes."""
    return disputes.three_ds_authorisations(read(spark, root, "auth_details"))


# Scoping, relations, windows and aggregates -------------------------------

def settled_scope(spark: SparkSession, root: str) -> DataFrame:
    """Settled sales, cashback sales and refunds, rows unchanged."""
    return scope.settled_scope(read(spark, root, "txn_postings"))


def card_presence_classes(spark: SparkSession, root: str) -> DataFrame:
    """Card present or not, 3-D Secure use and the excluded class for every posting."""
    return scope.card_presence_classes(read(spark, root, "txn_postings"))


def posting_merchant_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every posting with its merchant's and store's attributes (NULL when unknown)."""
    return relations.posting_merchant_enrich(read(spark, root, "txn_postings"),
                                             read(spark, root, "merchants"),
                                             read(spark, root, "stores"))


def fx_convert_postings(spark: SparkSession, root: str) -> DataFrame:
    """Posting amounts in EUR at the same day's published rate."""
    return relations.fx_convert(read(spark, root, "txn_postings"), read(spark, root, "fx_rates"))


def terminal_either_key_match(spark: SparkSession, root: str) -> DataFrame:
    """Terminals paired with the stores they serve, by store id or merchant id."""
    return relations.terminal_either_key_match(read(spark, root, "terminals"),
                                               read(spark, root, "stores"))


def stores_with_activity(spark: SparkSession, root: str) -> DataFrame:
    """Stores that have a terminal or a posting."""
    return relations.stores_with_activity(read(spark, root, "stores"),
                                          read(spark, root, "terminals"),
                                          read(spark, root, "txn_postings"))


def refund_to_sale(spark: SparkSession, root: str) -> DataFrame:
    """Each refund with the latest sale sharing its first reference."""
    return relations.refund_to_sale(read(spark, root, "txn_postings"))


def settlement_currency(spark: SparkSession, root: str) -> DataFrame:
    """Settlement currency of ledger entries booked on account groups."""
    return relations.settlement_currency(read(spark, root, "ledger_events"),
                                         read(spark, root, "account_groups"))


def merchant_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned company address and partner-feed address lines per merchant."""
    return relations.merchant_addresses(read(spark, root, "merchants"))


def latest_posting_per_transaction(spark: SparkSession, root: str) -> DataFrame:
    """The latest posting of every transaction."""
    return windows.latest_per_key(read(spark, root, "txn_postings"), ["transactionid"],
                                  ["postingtime", "datalakeid"])


def latest_adjustment_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest upload of every adjustment period."""
    return windows.latest_batch(read(spark, root, "manual_adjustments"))


def manager_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each business's primary and secondary managers."""
    return history.manager_history(read(spark, root, "manager_snapshots"))


def manager_as_of_posting(spark: SparkSession, root: str) -> DataFrame:
    """The managers in force for each posting's business on its posting date."""
    return history.manager_as_of_posting(read(spark, root, "txn_postings"),
                                         manager_history(spark, root))


def daily_merchant_measures(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts, turnover and fees per business, scheme and currency."""
    return aggregates.daily_merchant_measures(read(spark, root, "txn_postings"))


def monthly_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly settled GBP value per business split into sales, refunds, chargebacks and other."""
    return aggregates.monthly_type_pivot(read(spark, root, "txn_postings"))


def first_trading_dates(spark: SparkSession, root: str) -> DataFrame:
    """First day of positive settled sales turnover per business, and its month."""
    return aggregates.first_trading_dates(read(spark, root, "txn_postings"))


def store_last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Last posting day and posting count per store since 2024-01-01."""
    return aggregates.store_last_activity(read(spark, root, "txn_postings"))


def quarterly_merchant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live, new and lost merchants and live stores per legal entity for Q4 2024."""
    return aggregates.quarterly_merchant_counts(read(spark, root, "merchants"),
                                                read(spark, root, "stores"))


def approx_ticket_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile sale value per merchant category and month."""
    return aggregates.approx_ticket_percentiles(read(spark, root, "txn_postings"))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customer emails per merchant and month."""
    return aggregates.approx_distinct_customers(read(spark, root, "auth_details"))


# Network files --------------------------------------------------------------

def select_network_files(spark: SparkSession, root: str) -> DataFrame:
    """Received network files by kind with line and blank-line counts."""
    return network_files.select_network_files(read(spark, root, "network_file_lines"))


def clearing_records(spark: SparkSession, root: str) -> DataFrame:
    """Decoded clearing records of accepted files (no write)."""
    return network_files.clearing_records(read(spark, root, "network_file_lines"))


def clearing_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Clearing files decoded and written to a new clearing table, malformed files quarantined."""
    work = new_work_dir(spark, "clearing_file_load")
    return network_files.load_clearing_files(read(spark, root, "network_file_lines"),
                                             f"{work}/clearing_records", f"{work}/quarantine")


def clearing_file_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Settlement-date range and record count per accepted clearing file, newest first."""
    return network_files.clearing_file_coverage(clearing_records(spark, root))


def _settlement_tagged(spark: SparkSession, root: str) -> DataFrame:
    return settlement.line_tags(settlement.segments(read(spark, root, "network_file_lines")))


def settlement_report_segments(spark: SparkSession, root: str) -> DataFrame:
    """Lines of complete settlement reports with report id and sequence."""
    return settlement.segments(read(spark, root, "network_file_lines"))


def settlement_line_tags(spark: SparkSession, root: str) -> DataFrame:
    """The tag of every settlement report line."""
    return _settlement_tagged(spark, root).select("filename", "line_number", "report_id", "tag")


def settlement_report_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header fields of every settlement report, the latest value of a key winning."""
    return settlement.headers(_settlement_tagged(spark, root)) \
        .select("filename", "report_seq", "report_id", "key", "value")


def settlement_section_paths(spark: SparkSession, root: str) -> DataFrame:
    """Enclosing section titles of every settlement record, outermost first."""
    return settlement.section_paths(_settlement_tagged(spark, root))


def vss_110_settlement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Settlement summary records with headers and section path."""
    return settlement.parse_settlement(read(spark, root, "network_file_lines"), ["VSS-110"])["VSS-110"]


def vss_120_interchange_value(spark: SparkSession, root: str) -> DataFrame:
    """Interchange value records with headers, clearing currency and section path."""
    return settlement.parse_settlement(read(spark, root, "network_file_lines"), ["VSS-120"])["VSS-120"]


def vss_130_reimbursement_fees(spark: SparkSession, root: str) -> DataFrame:
    """Reimbursement fee records with headers and section path."""
    return settlement.parse_settlement(read(spark, root, "network_file_lines"), ["VSS-130"])["VSS-130"]


def vss_140_network_charges(spark: SparkSession, root: str) -> DataFrame:
    """Network charge records with headers and section path."""
    return settlement.parse_settlement(read(spark, root, "network_file_lines"), ["VSS-140"])["VSS-140"]


def settlement_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Settlement files loaded once into the four record tables; rows written per file and type."""
    return report_loads.ingest_settlement_reports(
        spark, read(spark, root, "network_file_lines"), new_work_dir(spark, "settlement_reports"))


def reject_report_pages(spark: SparkSession, root: str) -> DataFrame:
    """One header row per reject report page."""
    return rejects.pages(rejects.page_lines(read(spark, root, "network_file_lines")))


def reject_errors(spark: SparkSession, root: str) -> DataFrame:
    """One row per reject error with its full description."""
    return rejects.errors(rejects.page_lines(read(spark, root, "network_file_lines")))


def reject_details(spark: SparkSession, root: str) -> DataFrame:
    """Key/value rows of the message-details sections."""
    return rejects.details(rejects.page_lines(read(spark, root, "network_file_lines")))


def reject_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Reject files loaded once into page, error and detail tables; rows written per file."""
    return report_loads.ingest_reject_reports(
        spark, read(spark, root, "network_file_lines"), new_work_dir(spark, "reject_reports"))


# Data quality ------------------------------------------------------------------

def _quality_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    tables = {name: read(spark, root, name) for name in
              ("txn_postings", "ledger_events", "auth_details", "merchants", "fx_rates")}
    tables["clearing_records"] = clearing_records(spark, root)
    return tables


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the declared not-null columns."""
    return quality.check_not_null(_quality_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the declared unique keys."""
    return quality.check_unique(_quality_tables(spark, root))


def check_rule(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the accepted-value, range and expression rules."""
    return quality.check_rule(_quality_tables(spark, root))


def check_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Days without postings in the week before 2025-01-01."""
    return quality.check_missing_days(read(spark, root, "txn_postings"))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail per data-quality check and for the whole run."""
    return quality.quality_summary(_quality_tables(spark, root))


# Replication -------------------------------------------------------------------

def extract_table(spark: SparkSession, root: str) -> DataFrame:
    """The ledger extracted with normalised names and types into a new lake table."""
    work = new_work_dir(spark, "extract_table")
    source = read(spark, root, "ledger_events")
    if replication.extract_to(source, f"{work}/ledger_events"):
        return spark.read.parquet(f"{work}/ledger_events")
    return replication.extract_table(source)


def range_backfill_export(spark: SparkSession, root: str) -> DataFrame:
    """The postings exported as numbered id-range chunks, one CSV per chunk."""
    work = new_work_dir(spark, "range_backfill")
    return replication.range_backfill(read(spark, root, "txn_postings"), f"{work}/chunks",
                                      id_column="datalakeid")


# Finance -----------------------------------------------------------------------

def transaction_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Latest posting per transaction with charge and card attributes."""
    return finance.transaction_attributes(read(spark, root, "txn_postings"))


def early_settlement_charges(spark: SparkSession, root: str) -> DataFrame:
    """Sales charged for early settlement with their markup and income without it."""
    return finance.early_settlement_charges(read(spark, root, "txn_postings"), read(spark, root, "transaction_charges"))


def daily_financial_mart(spark: SparkSession, root: str) -> DataFrame:
    """Daily turnover, fees, revenue and margins by merchant and card attributes."""
    return finance.daily_financial_mart(read(spark, root, "txn_postings"),
                                        read(spark, root, "manager_snapshots"),
                                        read(spark, root, "merchants"), read(spark, root, "transaction_charges"))


def monthly_acquiring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Monthly acquiring revenue lines per business from the daily mart."""
    return finance.monthly_acquiring_lines(daily_financial_mart(spark, root))


def non_sale_fee_lines(spark: SparkSession, root: str) -> DataFrame:
    """Monthly non-sale scheme fee lines per business."""
    return finance.non_sale_fee_lines(finance.non_sale_fee_table(read(spark, root, "txn_postings")))


def manual_adjustment_lines(spark: SparkSession, root: str) -> DataFrame:
    """Newest adjustment uploads routed to monthly revenue and cost lines."""
    return finance.manual_adjustment_lines(read(spark, root, "manual_adjustments"))


def revenue_details(spark: SparkSession, root: str) -> DataFrame:
    """All revenue lines with merchant, partner, managers and the profit waterfall."""
    postings = read(spark, root, "txn_postings")
    acquiring = finance.monthly_acquiring_lines_from_postings(postings, read(spark, root, "transaction_charges"), non_sale_fees=False)
    lines = finance.union_lines(acquiring, non_sale_fee_lines(spark, root),
                                finance.adjustment_lines(manual_adjustment_lines(spark, root)))
    snapshots = read(spark, root, "manager_snapshots").withColumn("bid", F.trim("bid"))
    return finance.revenue_details(lines, read(spark, root, "merchants"), finance.business_channels(postings),
                                   finance.first_trading(postings), history.manager_history(snapshots),
                                   read(spark, root, "business_list"))


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profit and loss per business."""
    return finance.revenue_report(revenue_details(spark, root))


def revenue_report_ytd(spark: SparkSession, root: str) -> DataFrame:
    """The profit and loss report from 1 January 2024."""
    return finance.revenue_report_ytd(revenue_report(spark, root))


def pricing_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Monthly margin per merchant and price point."""
    return finance.pricing_profitability(read(spark, root, "txn_postings"), read(spark, root, "fx_rates"))


# Reconciliation ---------------------------------------------------------------

def _recon_matches(spark: SparkSession, root: str) -> DataFrame:
    postings = read(spark, root, "txn_postings")
    return reconciliation.recon_matches(postings, clearing_records(spark, root),
                                        relations.refund_to_sale(postings))


def interchange_recon_details(spark: SparkSession, root: str) -> DataFrame:
    """Settled Mastercard sales and refunds matched to clearing records, with the reason for any gap."""
    postings = read(spark, root, "txn_postings")
    return reconciliation.interchange_recon_details(postings, clearing_records(spark, root),
                                                    relations.refund_to_sale(postings))


def unmatched_clearing_records(spark: SparkSession, root: str) -> DataFrame:
    """Clearing records that no settled posting explains: money that moved but is missing from the books."""
    postings = read(spark, root, "txn_postings")
    return reconciliation.unmatched_clearing_records(postings, clearing_records(spark, root),
                                                     relations.refund_to_sale(postings))


def interchange_recon_summary(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation summed by 23 keys with deltas and variances."""
    return reconciliation.interchange_recon_summary(_recon_matches(spark, root))


def interchange_recon_periods(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date and last-90-day views of the reconciliation summary."""
    return reconciliation.interchange_recon_periods(interchange_recon_summary(spark, root))


# Quarterly network returns --------------------------------------------------------

def mastercard_quarterly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mastercard volumes of Q4 2024 by 26 keys."""
    return returns.mastercard_quarterly_summary(*[read(spark, root, t) for t in ("txn_postings", "fx_rates", "card_codes", "business_list")])


def mastercard_quarterly_form(spark: SparkSession, root: str) -> DataFrame:
    """The Mastercard return of Q4 2024, filled into the form's template."""
    return returns.mastercard_quarterly_form(
        read(spark, root, "return_form_lines"), mastercard_quarterly_summary(spark, root),
        *[read(spark, root, t) for t in ("txn_postings", "stores", "merchants", "terminals")])


def visa_quarterly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Visa volumes of Q4 2024 by 22 keys."""
    return returns.visa_quarterly_summary(*[read(spark, root, t) for t in ("txn_postings", "fx_rates", "business_list")])


def visa_acceptance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Merchants, outlets, terminals and payment facilitators per legal entity."""
    return returns.visa_acceptance_counts(*[read(spark, root, t) for t in ("stores", "merchants", "terminals")])


# Partner feeds and dispute packs -----------------------------------------------------

def partner_daily_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Daily settled direct GB card-not-present activity for the partner feed."""
    return partners.partner_daily_transactions(
        read(spark, root, "txn_postings"), read(spark, root, "merchants"), read(spark, root, "terminals"),
        read(spark, root, "ledger_events"), read(spark, root, "account_groups"))


def partner_merchant_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of active direct GB merchants for the partner feed."""
    return partners.partner_merchant_profiles(read(spark, root, "txn_postings"), read(spark, root, "merchants"),
                                              read(spark, root, "ledger_events"), read(spark, root, "account_groups"))


def daily_partner_export(spark: SparkSession, root: str) -> DataFrame:
    """The partner feed of 2024-12-31 written as one dated CSV."""
    feed = partner_daily_transactions(spark, root)
    return partners.export_partner_day(feed, "2024-12-31", new_work_dir(spark, "partner_export"))


def staging_views(spark: SparkSession, root: str) -> DataFrame:
    """The postings through their staging view."""
    loaders.register_staging_views(spark, root)
    return spark.table("stg_postings")


# Merchants by month -------------------------------------------------------

def chargeback_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Monthly chargebacks per merchant and scheme against a limit of 3 and 1 % of the sales."""
    return merchants.chargeback_monitoring(read(spark, root, "txn_postings"))


def merchant_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Merchants of each starting month that still trade, and their turnover, month by month."""
    return merchants.merchant_cohort_retention(read(spark, root, "txn_postings"))


def closed_month_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per merchant that changed after the books closed on the 5th day of the next month."""
    return merchants.closed_month_restatements(read(spark, root, "txn_postings"))


def merchant_statements(spark: SparkSession, root: str) -> DataFrame:
    """Write every merchant's statement of December 2024 to a file of its own and return all lines."""
    folder = new_work_dir(spark, "merchant_statements")
    statements = merchants.merchant_statements(read(spark, root, "txn_postings"))
    merchants.write_statements(statements, folder)
    return spark.read.csv(folder, header=True, schema=statements.schema).select(*statements.columns)


def sales_returned_twice(spark: SparkSession, root: str) -> DataFrame:
    """Sales refunded and charged back beyond their amount, for the merchant to contest."""
    return merchants.sales_returned_twice(read(spark, root, "txn_postings"))


def monthly_account_managers(spark: SparkSession, root: str) -> DataFrame:
    """Merchant and partner account manager of each business per month, to the end of 2024."""
    return managers.monthly_account_managers(read(spark, root, "manager_snapshots"), read(spark, root, "business_list"))
