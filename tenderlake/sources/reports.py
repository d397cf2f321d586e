"""Exported purchasing reports: headed CSV whose headers hold spaces, dots, ``#``, ``$`` and
``/``, bound under safe column names and declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schema of every purchasing report, in report column order.
REPORT_SCHEMAS = {
    "projects": (
        "req_nbr string, language string, bid_number string, bid_number_scheme string, short_desc string, "
        "req_header_col5 string, po_in_progress_date string, current_header_status string, "
        "bid_header_col11 string, bid_header_col12 string, bid_header_col13 string, bid_header_col3 string, "
        "po_type_code string, req_header_col12 string, type_code string, bid_in_progress_date string, "
        "bid_opened_date string, procurement_method string, vendor_id string, vendor_name string, "
        "req_header_col1 string, alternate_id_1 string, po_header_col17 string, po_status string, "
        "po_number_with_release string, department string, req_in_progress_date string, "
        "purchaser_user_id string, currency string"),
    "contracts": (
        "purchasing_document string, item string, validity_per_start string, validity_period_end string, "
        "supplier string, vendor_name string, project_manager string, original_con_amt string, "
        "full_contract_amount decimal(18,2), original_con_amt_currency string, contract_status string, "
        "contract_balance decimal(18,2), milestone_id string, milestone_type string, milestone_status string, "
        "releases_to_dte string, your_reference string, bureau string, description string, "
        "original_expiration_date string, total_amount_of_amendment decimal(18,2), wbs_element string, "
        "short_text string"),
    "po_lines": (
        "purchasing_document string, item string, outline_agreement string, created_on date, delivery_date date, "
        "contract_item_id string, unit_amount decimal(18,2), short_text string, material_group string, "
        "order_quantity decimal(18,3), order_unit string, gross_order_value decimal(18,2), "
        "total_invoiced decimal(18,2), milestone_id string, milestone_type string, invoicing_status string, "
        "vendor string, vendor_name string, buyer_id string, business_area string, procurement_method string, "
        "currency string"),
    "payments": (
        "observation_id string, contract_number string, project_number string, contract_description string, "
        "prime_contractor string, contract_type string, vendor_type string, subcontractor_tag string, "
        "business_name string, business_name_sub string, business_name_prime string, "
        "compliance_identifier string, primary_certification_type string, date_paid string, "
        "amount_paid decimal(18,2), observation_amount decimal(18,2), ethnicity string, gender string, "
        "goal_type string, subcontract_percent string, original_subcontract_value decimal(18,2), "
        "amended_subcontract_value decimal(18,2), currency string"),
    "task_orders": (
        "to_number string, contract_number string, to_name string, prime_sub string, subcontractor_tag string, "
        "subcontractor_id string, contractor_name string, milestone_id string, milestone_type string, "
        "implementation_metrics_id string, certified_amount decimal(18,2), amount decimal(18,2), "
        "currency string, start_date string, end_date string, contract_type string, dpo_number string"),
    "quotes": (
        "quote_number string, requisition_number string, tenderer_id string, entry_date date, "
        "estimate_amount decimal(18,2), estimate_amount_currency string, vendor_nbr string, "
        "vendor_name string, bid_submission_type string, vendor_tag string"),
}

# Report headers that do not follow the rule of :func:`report_header`.
HEADER_EXCEPTIONS = {
    "alternate_id_1": "Alternate Id.1",
    "to_number": "TO #",
    "certified_amount": "Certified $",
    "prime_sub": "Prime/Sub",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Only an unquoted empty cell is null: the null marker is a character no cell holds, so a
    # quoted empty cell keeps its empty text.
    "nullValue": "\u0001",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def report_schema(table: str) -> StructType:
    return StructType.fromDDL(REPORT_SCHEMAS[table])


def report_header(column: str) -> str:
    """The published report header of a column: words upper-cased and separated by spaces,
    except for the few headers with punctuation."""
    return HEADER_EXCEPTIONS.get(column, column.replace("_", " ").upper())


def safe_names(headers: list[str], table: str) -> list[str]:
    """Map report headers back to the declared column names; an unknown header is an error."""
    by_header = {report_header(f.name): f.name for f in report_schema(table).fields}
    unknown = [h for h in headers if h not in by_header]
    if unknown:
        raise ValueError(f"unknown {table} report headers: {unknown}")
    return [by_header[h] for h in headers]


def read_report(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one exported report folder under safe names and declared types.

    Cells are read as text, so a header in any column order binds by name; quoted empty cells
    stay empty text and empty unquoted cells are null."""
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    named = raw.toDF(*safe_names(raw.columns, table))
    schema = report_schema(table)
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
