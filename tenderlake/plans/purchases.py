"""City purchasing jobs: lookups, order totals, quotes, fan-out profile and release arrays.

One contract number ties the systems together: ``projects.alternate_id_1`` matches the contract
listing (``contracts.purchasing_document``), the subcontract payments and task orders
(``contract_number``) and, on PO lines, ``outline_agreement`` (release orders) or
``purchasing_document`` (the contract is itself a purchase order). The release key is the
requisition number ``req_nbr``.

Scale rules followed throughout:

* reference sheets (``lookups``) are a fixed, small table; Spark broadcasts them
  by their measured size, so a larger sheet would be shuffled instead;
* a hot contract may own a large share of the PO lines, so children are aggregated per key
  *before* they meet the projects, and release arrays are built from de-duplicated
  (key, value) pairs rather than from the join product of the children.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenderlake.functions.parsing import (
    first_filled,
    iso_date_prefix,
    prefixed,
    space_split,
    when_equals,
)
from tenderlake.session import materialize
from tenderlake.sources.tables import read_table

# Purchasing releases are published under this OCID prefix (a dash is added before the key).
PURCHASE_OCID_PREFIX = "ocds-ptecst-"
# Output paths whose unlisted source values pass through the code lists unchanged.
CODELIST_PASSTHROUGH = ["/tender/status", "/tender/procurementMethod"]
# Unit codes that the recoded unit key can match: code -> order unit.
UNIT_KEY_CODES = {"M4": "USD", "NAR": "EA"}
# Lower bounds of the release size bands, largest first.
FANOUT_BANDS = [
    (100_000_000, "100M+"),
    (15_000_000, "15M-100M"),
    (1_000_000, "1M-15M"),
    (500_000, "500K-1M"),
    (250_000, "250K-500K"),
    (200_000, "200K-250K"),
    (100_000, "100K-200K"),
]
FANOUT_SMALLEST_BAND = "under 100K"
TOTAL = DecimalType(28, 2)
ROWS = DecimalType(38, 0)


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def sheet(lookups: DataFrame, list_name: str, prefix: str) -> DataFrame:
    """One reference sheet of the lookups table, its columns prefixed."""
    rows = lookups.where(F.col("list_name") == list_name).drop("list_name")
    return rows.select(*[F.col(c).alias(f"{prefix}{c}") for c in rows.columns])


# ---------------------------------------------------------------------------------------------
# Operators
# ---------------------------------------------------------------------------------------------

def document_totals(po_lines: DataFrame, keys: list[str] = ("purchasing_document",)) -> DataFrame:
    """Earliest creation, latest delivery and total gross value per key (null keys group)."""
    return po_lines.groupBy(*keys).agg(
        F.min("created_on").alias("min_created_on"),
        F.max("delivery_date").alias("max_delivery_date"),
        F.sum("gross_order_value").cast(TOTAL).alias("full_orders_amount"))


def first_quotes(quotes: DataFrame) -> DataFrame:
    """The earliest quote per (requisition, space-trimmed tenderer): null entry dates first,
    ties to the smallest quote number. A partial aggregate per task, so a hot requisition is
    reduced before the shuffle."""
    order_key = F.struct(F.col("entry_date").isNotNull().alias("dated"), F.col("entry_date"),
                         F.col("quote_number"))
    picked = quotes.groupBy("requisition_number", F.trim("tenderer_id").alias("_tenderer")).agg(
        F.min_by(F.struct(*quotes.columns), order_key).alias("q"))
    return picked.select("q.*")


def unit_key(code: Column) -> Column:
    """The order unit a unit code can match: ``M4`` is ``USD``, ``NAR`` is ``EA``, else null."""
    out = None
    for unit_code, order_unit in UNIT_KEY_CODES.items():
        out = (F.when(code == unit_code, F.lit(order_unit)) if out is None
               else out.when(code == unit_code, F.lit(order_unit)))
    return out


def subcontractor_tag(kind: Column | str, expected: str, tag: Column | str) -> Column:
    """The tag when the holder is a subcontractor, else empty text."""
    return when_equals(kind, expected, tag, "")


def observation_key(observation_id: Column | str, date_paid: Column | str) -> Column:
    """Observation id immediately followed by the payment date; null if either is null."""
    return F.concat(F.col(observation_id) if isinstance(observation_id, str) else observation_id,
                    F.col(date_paid) if isinstance(date_paid, str) else date_paid)


def submission_method(method: Column | str) -> Column:
    m = F.col(method) if isinstance(method, str) else method
    return (F.when(m.isin("selective", "open"), F.lit("electronicSubmission"))
            .when(m.isin("direct", "limited"), F.lit("written")).otherwise(F.lit("")))


def status_as_of(po_date: Column, start: Column, stored: Column, as_of: Column) -> Column:
    """``complete`` once the purchase order or the contract started before ``as_of``."""
    return (F.when(iso_date_prefix(po_date) < as_of, F.lit("complete"))
            .when(iso_date_prefix(start) < as_of, F.lit("complete")).otherwise(stored))


def as_of_column(as_of: _dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def child_counts(projects: DataFrame, contracts: DataFrame, payments: DataFrame,
                 po_lines: DataFrame, task_orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per projects row, the five child counts that multiply in the outline view, each at least
    1, and their product ``predicted_rows``. Children are counted per key first, so the hot
    contract costs one row per child table, not its product."""
    def per_key(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(
            F.count(F.lit(1)).alias(name))

    n_tenderers = (quotes.where(F.col("requisition_number").isNotNull())
                   .groupBy(F.col("requisition_number").alias("_r"))
                   .agg((F.count_distinct(F.trim("tenderer_id"))
                         + F.max(F.when(F.col("tenderer_id").isNull(), 1).otherwise(0))).alias("n_tenderers")))
    out = projects
    for df, key, name in [(contracts, "purchasing_document", "n_contracts"),
                          (payments, "contract_number", "n_payments"),
                          (po_lines, "outline_agreement", "n_lines"),
                          (task_orders, "contract_number", "n_task_orders")]:
        counts = per_key(df, key, name)
        out = out.join(counts, out["alternate_id_1"] == counts["_k"], "left").drop("_k")
    out = out.join(n_tenderers, out["req_nbr"] == n_tenderers["_r"], "left").drop("_r")
    factors = [F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast(ROWS)
               for c in ["n_contracts", "n_payments", "n_lines", "n_task_orders", "n_tenderers"]]
    product = factors[0]
    for f in factors[1:]:
        product = (product * f).cast(ROWS)
    return out.withColumn("predicted_rows", product)


def size_band(rows: Column) -> Column:
    out = None
    for bound, label in FANOUT_BANDS:
        cond = rows >= F.lit(bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(FANOUT_SMALLEST_BAND))


def release_sizes(counts: DataFrame) -> DataFrame:
    """Per requisition: its projects rows and the predicted joined rows of the outline view."""
    return counts.where(F.col("req_nbr").isNotNull()).groupBy("req_nbr").agg(
        F.count(F.lit(1)).alias("project_rows"),
        F.sum("predicted_rows").cast(ROWS).alias("predicted_rows"))


def exclude_oversized(projects: DataFrame, sizes: DataFrame, max_rows: int) -> DataFrame:
    """Projects with a requisition whose predicted size is at most ``max_rows``."""
    small = sizes.where(F.col("predicted_rows") <= F.lit(max_rows)).select("req_nbr")
    return projects.where(F.col("req_nbr").isNotNull()).join(small, "req_nbr", "left_semi")


def exclude_keys(df: DataFrame, key: str, blocked: list[str] | DataFrame | None) -> DataFrame:
    """Rows whose ``key`` is not blocked; null keys are dropped as well, as ``NOT IN`` does.

    ``blocked`` is a short list of literals (planned as a set lookup) or a table of keys in
    its first column (an anti join, so the list may be as long as the data)."""
    kept = df.where(F.col(key).isNotNull())
    if blocked is None:
        return kept
    if isinstance(blocked, DataFrame):
        keys = blocked.select(F.col(blocked.columns[0]).alias("_blocked")).where(F.col("_blocked").isNotNull())
        return kept.join(keys, kept[key] == keys["_blocked"], "left_anti")
    return kept.where(~F.col(key).isin(list(blocked))) if blocked else kept


def direct_lines(po_lines: DataFrame, projects: DataFrame) -> DataFrame:
    """PO lines whose document is in no project (null documents are kept)."""
    contract_numbers = projects.where(F.col("alternate_id_1").isNotNull()).select(
        F.col("alternate_id_1").alias("_cn")).distinct()
    return po_lines.join(contract_numbers, po_lines["purchasing_document"] == contract_numbers["_cn"],
                         "left_anti")


def sorted_values(pairs: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Distinct non-null values per key as a sorted array. The pairs are de-duplicated first, on
    (key, value), so a hot key's values are spread over many tasks before they are gathered."""
    distinct = pairs.where(F.col(value).isNotNull()).select(key, value).distinct()
    return distinct.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(name))


# ---------------------------------------------------------------------------------------------
# Jobs of (spark, tables_dir)
# ---------------------------------------------------------------------------------------------

def po_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest creation and latest delivery per (outline agreement, document)."""
    (po_lines,) = tables(spark, tables_dir, "po_lines")
    return po_lines.groupBy("outline_agreement", "purchasing_document").agg(
        F.min("created_on").alias("min_created_on"), F.max("delivery_date").alias("max_delivery_date"))


def po_document_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date bounds and total gross order value per purchase-order document."""
    (po_lines,) = tables(spark, tables_dir, "po_lines")
    return document_totals(po_lines)


def project_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals per (project contract, document) after joining projects to their lines.

    A line joined by k projects that share a contract number counts k times. The join product
    is never built: lines are totalled per document and projects counted per contract number,
    then the totals are scaled by the count."""
    projects, po_lines = tables(spark, tables_dir, "projects", "po_lines")
    k = projects.groupBy("alternate_id_1").agg(F.count(F.lit(1)).alias("_k"))
    totals = document_totals(po_lines.where(F.col("purchasing_document").isNotNull()))
    joined = k.join(totals, k["alternate_id_1"] == totals["purchasing_document"], "left")
    return joined.select(
        "alternate_id_1", "purchasing_document", "min_created_on", "max_delivery_date",
        (F.col("full_orders_amount") * F.col("_k")).cast(TOTAL).alias("full_orders_amount"))


def first_quote_per_tenderer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest quote of every tenderer per requisition."""
    (quotes,) = tables(spark, tables_dir, "quotes")
    return first_quotes(quotes).select("quote_number", "requisition_number", "tenderer_id",
                                       "entry_date", "estimate_amount", "estimate_amount_currency")


def direct_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct PO lines of no project: the direct purchases."""
    po_lines, projects = tables(spark, tables_dir, "po_lines", "projects")
    return direct_lines(po_lines, projects).select(
        "purchasing_document", "item", "outline_agreement", "created_on", "delivery_date",
        "gross_order_value", "order_unit", "vendor").distinct()


def direct_purchase_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One release per direct purchasing document: ocid, sorted items and totals."""
    po_lines, projects = tables(spark, tables_dir, "po_lines", "projects")
    lines = direct_lines(po_lines.where(F.col("purchasing_document").isNotNull()), projects)
    totals = document_totals(lines)
    items = sorted_values(lines, "purchasing_document", "item", "items")
    return totals.join(items, "purchasing_document", "left").select(
        "purchasing_document", prefixed(PURCHASE_OCID_PREFIX, "purchasing_document").alias("ocid"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        "min_created_on", "max_delivery_date", "full_orders_amount")


def po_lines_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every PO line with its document's date bounds and total."""
    (po_lines,) = tables(spark, tables_dir, "po_lines")
    totals = document_totals(po_lines.where(F.col("purchasing_document").isNotNull()))
    return po_lines.join(totals, "purchasing_document", "left").select(
        "purchasing_document", "item", "gross_order_value", "min_created_on", "max_delivery_date",
        "full_orders_amount")


def po_line_unit_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PO lines with the standard unit matched through the recoded unit key."""
    po_lines, lookups = tables(spark, tables_dir, "po_lines", "lookups")
    units = sheet(lookups, "unit", "u_").withColumn("_key", unit_key(F.col("u_code")))
    joined = po_lines.join(units, po_lines["order_unit"] == units["_key"], "left")
    return joined.select("purchasing_document", "item", "order_unit",
                         F.col("u_code").alias("unit_code"), F.col("u_title").alias("unit_title"),
                         F.col("u_scheme").alias("unit_scheme"))


def with_project_dimensions(projects: DataFrame, lookups: DataFrame) -> DataFrame:
    """Projects with their bureau, procurement-method details and prequalification type."""
    bureau = sheet(lookups, "bureau", "b_")
    method = sheet(lookups, "method_details", "m_")
    prequal = sheet(lookups, "prequalification", "q_")
    out = projects.join(bureau, projects["req_header_col1"] == bureau["b_code"], "left")
    out = out.join(method, out["po_type_code"] == method["m_code"], "left")
    return out.join(prequal, out["bid_header_col11"] == prequal["q_code"], "left")


def project_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bureau, procurement-method details and prequalification type of every project."""
    projects, lookups = tables(spark, tables_dir, "projects", "lookups")
    return with_project_dimensions(projects, lookups).select(
        "req_nbr", "alternate_id_1", F.col("b_code").alias("bureau_code"),
        F.col("b_title").alias("bureau_name"), F.col("b_description").alias("buyer_name"),
        F.col("b_scheme").alias("buyer_id"), F.col("m_title").alias("method_type_code_id"),
        F.col("m_description").alias("method_details"), F.col("q_title").alias("prequalification_title"))


def payment_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcontract payments with an observation key, subcontractor tags and certification."""
    payments, lookups = tables(spark, tables_dir, "payments", "lookups")
    cert = sheet(lookups, "certification", "c_")
    joined = payments.join(cert, payments["primary_certification_type"] == cert["c_code"], "left")
    return joined.select(
        observation_key("observation_id", "date_paid").alias("observation_key"), "contract_number",
        subcontractor_tag("vendor_type", "Subcontractor", "subcontractor_tag").alias("subcontractor_tag"),
        F.col("c_title").alias("certification_title"),
        F.col("c_description").alias("certification_description"), "amount_paid")


def po_line_material_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PO lines with their material-group description and business area's bureau."""
    po_lines, lookups = tables(spark, tables_dir, "po_lines", "lookups")
    material = sheet(lookups, "material_group", "g_")
    area = sheet(lookups, "business_area", "a_")
    out = po_lines.join(material, po_lines["material_group"] == material["g_code"], "left")
    out = out.join(area, out["business_area"] == area["a_code"], "left")
    return out.select("purchasing_document", "item", "material_group",
                      F.col("g_description").alias("material_description"), "business_area",
                      F.col("a_parent").alias("business_area_bureau"))


def milestone_codes(contracts: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per milestone code of each contract's cell, with its title and description."""
    milestones = sheet(lookups, "milestone", "ms_")
    codes = contracts.select("*", F.posexplode_outer(space_split("releases_to_dte")).alias("position", "code"))
    return codes.join(milestones, codes["code"] == milestones["ms_code"], "left")


def contract_milestone_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every code of each contract's multi-code milestone cell with its title and description."""
    contracts, lookups = tables(spark, tables_dir, "contracts", "lookups")
    return milestone_codes(contracts, lookups).select(
        "purchasing_document", "item", "position", "code", F.col("ms_title").alias("title"),
        F.col("ms_description").alias("description"))


def translate(df: DataFrame, lookups: DataFrame, source: str, path: str, name: str) -> DataFrame:
    """Add ``name``: ``source`` translated through the code list of ``path``. On pass-through
    paths an unlisted value is kept, elsewhere it becomes null."""
    codes = lookups.where((F.col("list_name") == "codelist") & (F.col("parent") == path)).select(
        F.col("code").alias(f"_{name}_code"), F.col("title").alias(f"_{name}_title"))
    joined = df.join(codes, df[source] == codes[f"_{name}_code"], "left")
    matched = F.col(f"_{name}_code").isNotNull()
    value = F.when(matched, F.col(f"_{name}_title"))
    if path in CODELIST_PASSTHROUGH:
        value = value.otherwise(F.col(source))
    return joined.withColumn(name, value).drop(f"_{name}_code", f"_{name}_title")


def codelist_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project status, method and category translated to standard codes."""
    projects, lookups = tables(spark, tables_dir, "projects", "lookups")
    out = translate(projects, lookups, "current_header_status", "/tender/status", "tender_status")
    out = translate(out, lookups, "procurement_method", "/tender/procurementMethod", "procurement_method_code")
    out = translate(out, lookups, "req_header_col12", "/tender/mainProcurementCategory", "main_procurement_category")
    return out.select("req_nbr", "tender_status", F.col("procurement_method_code").alias("procurement_method"),
                      "main_procurement_category")


def projects_with_contracts(projects: DataFrame, contracts: DataFrame) -> DataFrame:
    c = contracts.select(*[F.col(x).alias(f"c_{x}") for x in contracts.columns])
    return projects.join(c, projects["alternate_id_1"] == c["c_purchasing_document"], "left")


def project_status_as_of(spark: SparkSession, tables_dir: str,
                         as_of: _dt.date | str | None = None) -> DataFrame:
    """Project status, ``complete`` once its purchase order or contract started before
    ``as_of`` (today by default)."""
    projects, contracts = tables(spark, tables_dir, "projects", "contracts")
    joined = projects_with_contracts(projects, contracts)
    return joined.select("req_nbr", "alternate_id_1", F.col("c_item").alias("contract_item"),
                         status_as_of(F.col("po_in_progress_date"), F.col("c_validity_per_start"),
                                      F.col("current_header_status"), as_of_column(as_of)).alias("status"))


def project_tender_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, award criteria, original amount and submission method from competing fields."""
    projects, contracts = tables(spark, tables_dir, "projects", "contracts")
    joined = projects_with_contracts(projects, contracts)
    return joined.select(
        "req_nbr", F.col("c_item").alias("contract_item"),
        first_filled("req_header_col12", "type_code", "po_type_code").alias("main_procurement_category"),
        first_filled("type_code", "po_type_code").alias("award_criteria"),
        first_filled("po_header_col17", "c_original_con_amt").alias("original_amount"),
        submission_method("procurement_method").alias("submission_method"))


def task_order_subcontractor_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task orders with the subcontractor tag kept only for orders held by a subcontractor."""
    (task_orders,) = tables(spark, tables_dir, "task_orders")
    return task_orders.select("to_number", "contract_number", "subcontractor_id",
                              subcontractor_tag("prime_sub", "Sub", "subcontractor_tag").alias("subcontractor_tag"))


def _fanout_inputs(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return tables(spark, tables_dir, "projects", "contracts", "payments", "po_lines", "task_orders", "quotes")


def release_fanout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted joined rows of every release of the outline view, banded by size."""
    projects, contracts, payments, po_lines, task_orders, quotes = _fanout_inputs(spark, tables_dir)
    sizes = release_sizes(child_counts(projects, contracts, payments, po_lines, task_orders, quotes))
    return sizes.select("req_nbr", "project_rows", "predicted_rows", size_band(F.col("predicted_rows")).alias("band"))


def oversized_release_exclusion(spark: SparkSession, tables_dir: str, max_rows: int = 1_000_000) -> DataFrame:
    """Projects rows left to publish: a requisition, and a predicted size of at most ``max_rows``."""
    projects, contracts, payments, po_lines, task_orders, quotes = _fanout_inputs(spark, tables_dir)
    sizes = release_sizes(child_counts(projects, contracts, payments, po_lines, task_orders, quotes))
    kept = exclude_oversized(projects, sizes, max_rows)
    return kept.join(sizes.select("req_nbr", "predicted_rows"), "req_nbr").select(
        "req_nbr", "alternate_id_1", "po_number_with_release", "predicted_rows")


def release_arrays(projects: DataFrame, po_lines: DataFrame, payments: DataFrame,
                   task_orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per requisition with the sorted, distinct ids of its related records.

    Each child is reduced to (contract number, id) pairs, joined to the (requisition, contract
    number) pairs and de-duplicated before it is gathered, so the cost follows the sum of the
    children, never their product."""
    keyed = projects.where(F.col("req_nbr").isNotNull())
    links = keyed.where(F.col("alternate_id_1").isNotNull()).select(
        "req_nbr", F.col("alternate_id_1").alias("_cn")).distinct()

    def via_contract(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
        pairs = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_cn"), value.alias("_v")).where(
            F.col("_v").isNotNull()).distinct()
        return sorted_values(links.join(pairs, "_cn"), "req_nbr", "_v", name)

    reqs = keyed.select("req_nbr").distinct()
    arrays = [
        sorted_values(links.withColumn("_v", F.col("_cn")), "req_nbr", "_v", "contract_numbers"),
        via_contract(po_lines, "outline_agreement", F.col("purchasing_document"), "po_documents"),
        via_contract(payments, "contract_number", observation_key("observation_id", "date_paid"), "observation_keys"),
        via_contract(task_orders, "contract_number", F.col("to_number"), "task_orders"),
        sorted_values(first_quotes(quotes).select(F.col("requisition_number").alias("req_nbr"),
                                                  F.col("tenderer_id").alias("_v")),
                      "req_nbr", "_v", "tenderers"),
    ]
    out = reqs
    for a in arrays:
        out = out.join(a, "req_nbr", "left")
    empty = F.array().cast("array<string>")
    names = ["contract_numbers", "po_documents", "observation_keys", "task_orders", "tenderers"]
    return out.select("req_nbr", prefixed(PURCHASE_OCID_PREFIX, "req_nbr").alias("ocid"),
                      *[F.coalesce(n, empty).alias(n) for n in names])


def purchase_release_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requisition's related contracts, orders, payments, task orders and tenderers as
    sorted id arrays, without materialising their product."""
    projects, po_lines, payments, task_orders, quotes = tables(
        spark, tables_dir, "projects", "po_lines", "payments", "task_orders", "quotes")
    return release_arrays(projects, po_lines, payments, task_orders, quotes)


def release_parties(projects: DataFrame, lookups: DataFrame, quotes: DataFrame, payments: DataFrame,
                    task_orders: DataFrame) -> DataFrame:
    """Every organisation of a requisition once, with its names and roles.

    Ids count as equal without surrounding spaces. Mentions are made unique before they meet the
    requisitions, so a hot contract costs one row per organisation and not per payment."""
    keyed = projects.where(F.col("req_nbr").isNotNull())
    links = keyed.where(F.col("alternate_id_1").isNotNull()).select(
        "req_nbr", F.col("alternate_id_1").alias("_cn")).distinct()
    bureau = sheet(lookups, "bureau", "b_")

    def mentions(df: DataFrame, key: str, party: str, name: str, *roles: Column) -> DataFrame:
        return df.select(F.col(key), F.trim(party).alias("party_id"), F.col(name).alias("name"),
                         F.explode(F.array(*roles)).alias("role")).where("party_id <> ''").distinct()

    def as_role(*names: str) -> list[Column]:
        return [F.lit(name) for name in names]

    buyers = keyed.join(bureau, keyed["req_header_col1"] == bureau["b_code"])
    tag = F.col("subcontractor_tag")
    subcontractors = mentions(payments.where("vendor_type = 'Subcontractor'"), "contract_number", "compliance_identifier",
                              "business_name", tag).unionByName(
        mentions(task_orders.where("prime_sub = 'Sub'"), "contract_number", "subcontractor_id", "contractor_name", tag))
    quoted = quotes.withColumnRenamed("requisition_number", "req_nbr").join(keyed.select("req_nbr"), "req_nbr", "left_semi")
    found = (mentions(buyers, "req_nbr", "b_scheme", "b_description", *as_role("buyer", "payer", "procuringEntity"))
             .unionByName(mentions(keyed, "req_nbr", "vendor_id", "vendor_name", *as_role("payee", "supplier", "tenderer")))
             .unionByName(mentions(quoted, "req_nbr", "tenderer_id", "vendor_name", *as_role("tenderer")))
             .unionByName(subcontractors.join(links, F.col("contract_number") == F.col("_cn"))
                          .select("req_nbr", "party_id", "name", "role")))
    return found.groupBy("req_nbr", "party_id").agg(*[
        F.array_sort(F.collect_set(F.nullif(column, F.lit("")))).alias(name)
        for column, name in (("name", "names"), ("role", "roles"))])


def purchase_release_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every organisation of a requisition once, with all its names and roles."""
    return release_parties(*tables(spark, tables_dir, "projects", "lookups", "quotes", "payments", "task_orders"))


def contract_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract number, the rows each purchasing system holds and whether a project owns it."""
    projects, contracts, payments, task_orders, po_lines = tables(
        spark, tables_dir, "projects", "contracts", "payments", "task_orders", "po_lines")
    sources = [(projects, "alternate_id_1", "n_projects", True),
               (contracts, "purchasing_document", "n_contracts", True),
               (payments, "contract_number", "n_payments", True),
               (task_orders, "contract_number", "n_task_orders", True),
               (po_lines, "outline_agreement", "n_outline_lines", True)]
    names = [s[2] for s in sources] + ["n_order_lines"]
    parts = []
    for df, key, name, _ in sources:
        counted = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("contract_number")).agg(
            F.count(F.lit(1)).alias("_n"))
        parts.append(counted.select("contract_number", F.lit(name).alias("_src"), "_n", F.lit(True).alias("_key")))
    orders = po_lines.where(F.col("purchasing_document").isNotNull()).groupBy(
        F.col("purchasing_document").alias("contract_number")).agg(F.count(F.lit(1)).alias("_n"))
    parts.append(orders.select("contract_number", F.lit("n_order_lines").alias("_src"), "_n",
                               (F.length("contract_number") == 8).alias("_key")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    audit = union.groupBy("contract_number").agg(
        F.max("_key").alias("_is_key"),
        *[F.coalesce(F.sum(F.when(F.col("_src") == n, F.col("_n"))), F.lit(0)).cast("long").alias(n) for n in names])
    return audit.where("_is_key").select("contract_number", *names, (F.col("n_projects") == 0).alias("orphan"))


def execution_summary(contracts: DataFrame, po_lines: DataFrame, payments: DataFrame, task_orders: DataFrame) -> DataFrame:
    """Every contract item with what its contract ordered, invoiced and paid.

    An order line belongs to the contracts that it names as outline agreement or as document, once
    if both are the same. Each system is added up by contract before it meets the items, so none
    multiplies another and a hot contract is one row."""
    named = F.explode(F.array_distinct(F.array("outline_agreement", "purchasing_document")))
    ordered = (po_lines.select(named.alias("contract_number"), "gross_order_value", "total_invoiced").groupBy("contract_number")
               .agg(F.sum("gross_order_value").cast(TOTAL).alias("ordered_amount"), F.sum("total_invoiced").cast(TOTAL).alias("invoiced_amount")))
    subcontracted = F.when(F.col("vendor_type") == "Subcontractor", F.col("amount_paid"))
    paid = payments.groupBy("contract_number").agg(F.sum("amount_paid").cast(TOTAL).alias("paid_amount"),
                                                   F.sum(subcontracted).cast(TOTAL).alias("subcontractor_amount"))
    tasks = task_orders.groupBy("contract_number").agg(F.sum("amount").cast(TOTAL).alias("task_order_amount"))
    items = contracts.select(F.col("purchasing_document").alias("contract_number"), "item", "contract_status",
                             "full_contract_amount", "contract_balance")
    for totals in (ordered, paid, tasks):
        items = items.join(totals, "contract_number", "left")
    return items


def contract_execution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each contract item agreed, beside what its contract ordered, invoiced and paid."""
    return execution_summary(*tables(spark, tables_dir, "contracts", "po_lines", "payments", "task_orders"))


def small_purchases_in_reach(po_lines: DataFrame, projects: DataFrame, limit: int, days: int) -> DataFrame:
    """Direct purchases below ``limit``, each with the number and total of its vendor's small purchases
    of the ``days`` days that end with its own. ``is_split`` marks those that reach the limit together.

    The sliding totals run over a vendor's days and not its purchases, so a vendor with many
    purchases costs one row per day."""
    own = po_lines.where("coalesce(outline_agreement, '') = '' and vendor <> '' and purchasing_document <> ''")
    purchases = direct_lines(own, projects).groupBy("vendor", "purchasing_document").agg(
        F.min("created_on").alias("created_on"), F.sum("gross_order_value").cast(TOTAL).alias("amount"))
    small = materialize(purchases.where(F.col("created_on").isNotNull() & (F.col("amount") > 0) & (F.col("amount") < limit)), "small_purchases")
    by_day = small.groupBy("vendor", "created_on").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    reach = Window.partitionBy("vendor").orderBy(F.unix_date("created_on")).rangeBetween(1 - days, 0)
    totals = by_day.select("vendor", "created_on", F.sum("n").over(reach).alias("window_count"),
                           F.sum("total").over(reach).cast(DecimalType(38, 2)).alias("window_amount"))
    return small.join(totals, ["vendor", "created_on"]).select(
        "vendor", "purchasing_document", "created_on", "amount", "window_count", "window_amount",
        ((F.col("window_count") >= 2) & (F.col("window_amount") >= limit)).alias("is_split"))


def direct_purchase_splits(spark: SparkSession, tables_dir: str, limit: int = 150_000, days: int = 30) -> DataFrame:
    """Direct purchases that may have been split to stay below the tendering limit."""
    return small_purchases_in_reach(*tables(spark, tables_dir, "po_lines", "projects"), limit, days)
