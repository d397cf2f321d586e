"""Tender-notice jobs: from the raw sheet to cleaned columns, nested releases and packages.

The raw sheet holds one line per notice, lot and awarded supplier, every cell a nullable string,
plus ``sheet_file`` and ``sheet_row`` giving sheet order. The whole job is one lazy plan: the
only shuffles are the per-year ordinal (see :mod:`tenderlake.operators.ordinal`) and the packaging
of releases into bounded chunks.

Each ``notice_*`` function here takes ``(spark, tables_dir)`` and returns a DataFrame; the helpers
taking DataFrames are the reusable operators.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions import notices as N
from tenderlake.functions.parsing import (
    day_month_year,
    iso_midnight,
    plain_decimal,
    prefixed,
    yes_no,
    yes_to_code,
    equals_flag,
)
from tenderlake.operators.nesting import unflatten
from tenderlake.operators.ordinal import sheet_ordinal
from tenderlake.operators.packaging import package_documents, write_packages
from tenderlake.session import job_dir, shared_dir
from tenderlake.sources.staging import read_flat_csv, write_flat_csv
from tenderlake.sources.tables import read_table

ORDER_COLUMNS = ["sheet_file", "sheet_row"]

# Sheet header -> OCDS path, in the order of the published mapping. Headers are matched ignoring
# case and surrounding spaces; two headers feed ``ocid`` and the first non-null one wins.
NOTICE_HEADER_PATHS = [
    ("id_publicatie", "id"),
    ("platform_kenmerk", "ocid"),
    ("publicatiedatum", "date"),
    ("naam_aanbestedende_dienst", "buyer/name"),
    ("nationaal_identificatienummer", "buyer/id"),
    ("naam_aanbesteding", "tender/title"),
    ("url_publicatie", "tender/documents/url"),
    ("geimporteerd", "sources/imported"),
    ("tsender", "sources/name"),
    ("aanbesteding_id", "ocid"),
    ("sluitingsdatum_aanmelding", "tender/registrationPeriod/endDate"),
    ("sluitingsdatum_aanbesteding", "tender/tenderPeriod/endDate"),
    ("aanvang_opdracht", "tender/contractPeriod/startDate"),
    ("voltooiing_opdracht", "tender/contractPeriod/endDate"),
    ("termijn_verkrijgen_documenten", "tender/enquiryPeriod/endDate"),
    ("verzending_uitnodigingen", "tender/invitationDate"),
    ("tegen_betaling_documenten_verkrijgen", "tender/hasParticipationFees"),
    ("personen_aanwezig_opening_kluis", "tender/bidOpening/description"),
    ("plaats_opening_kluis", "tender/bidOpening/locality"),
    ("nationaal_of_europees", "tender/nationalOrEuropean"),
    ("omschrijving_aanbesteding", "tender/description"),
    ("publicatie_soort", "tender/noticeTypeDetails"),
    ("publicatie_type", "tender/noticeType"),
    ("juridisch_kader", "tender/legalBasis/id"),
    ("type_opdracht", "tender/mainProcurementCategory"),
    ("procedure", "tender/procurementMethodDetails"),
    ("trefwoorden", "tender/procedure/features"),
    ("referentienummer", "tender/id"),
    ("digitaal_via_platform", "tender/isDigital"),
    ("voorbehouden_voor_beroepsgroep", "tender/otherRequirements/reservedParticipation"),
    ("hoofd_cpv_definitie_code", "tender/classification/id"),
    ("hoofd_cpv_definitie_omschrijving", "tender/classification/description"),
    ("hoofd_sub_cpv_1_code", "tender/additionalClassifications/0/id"),
    ("hoofd_sub_cpv_1_omschrijving", "tender/additionalClassifications/0/description"),
    ("hoofd_sub_cpv_2_code", "tender/additionalClassifications/1/id"),
    ("hoofd_sub_cpv_2_omschrijving", "tender/additionalClassifications/1/description"),
    ("opdracht_categorie", "tender/mainProcurementCategoryDetails"),
    ("nutscode", "tender/deliveryAddresses/region"),
    ("aard_van_de_opdracht", "tender/nature"),
    ("gpa", "tender/coveredBy"),
    ("inlichtingen_elektronische_veiling", "tender/techniques/hasElectronicAuction"),
    ("ad_postadres", "parties/0/address/streetAddress"),
    ("tweede_adresregel", "parties/0/address/streetAddressDetails"),
    ("ad_plaats", "parties/0/address/locality"),
    ("ad_postcode", "parties/0/address/postalCode"),
    ("ad_land", "parties/0/address/countryName"),
    ("internetadres_aanbestedende_dienst", "parties/0/contactPoint/url"),
    ("soort_aanbestedende_dienst", "parties/0/details/classifications/0/description"),
    ("hoofdactiviteit", "parties/0/details/classifications/1/description"),
    ("contactpersoon_ad", "parties/0/contactPoint/name"),
    ("contactpersoon_ad_telefoonnummer", "parties/0/contactPoint/telephone"),
    ("contactpersoon_ad_emailadres", "parties/0/contactPoint/email"),
    ("perceel_id", "tender/lots/id"),
    ("opdracht", "tender/lots/title"),
    ("hoofdgunningscriterium", "tender/awardCriteriaDetails"),
    ("datum_gunning", "awards/date"),
    ("aantal_inschrijvingen", "bids/statistics/2/value"),
    ("aantal_elektronische_inschrijvingen", "bids/statistics/3/value"),
    ("officiele_benaming", "awards/suppliers/name"),
    ("kvknummer", "awards/suppliers/id"),
    ("postadres", "parties/1/address/streetAddress"),
    ("plaats", "parties/1/address/locality"),
    ("postcode", "parties/1/address/postalCode"),
    ("land", "parties/1/address/countryName"),
    ("internetadres", "parties/1/contactPoint/url"),
    ("oorspronkelijk_geraamde_waarde_bedrag", "tender/value/amount"),
    ("oorspronkelijk_geraamde_waarde_valuta", "tender/value/currency"),
    ("waarde_geraamd_btw_percentage", "tender/value/tax"),
    ("waarde_raming_incl_btw", "tender/value/hasTax"),
    ("laagste_waarde_bedrag", "bids/statistics/0/value"),
    ("laagste_waarde_valuta", "bids/statistics/0/currency"),
    ("hoogste_waarde_bedrag", "bids/statistics/1/value"),
    ("hoogste_waarde_valuta", "bids/statistics/1/currency"),
    ("jaarlijks_of_maandelijkse_waarde", "tender/contractPeriod/durationInDays"),
    ("waarde_bedrag", "awards/value/amount"),
    ("waarde_valuta", "awards/value/currency"),
    ("waarde_definitief_btw_percentage", "awards/value/tax"),
    ("inclusief_btw", "awards/value/hasTax"),
    ("betreft_uitbesteding", "awards/hasSubcontracting"),
    ("waarde_uitbesteding", "awards/subcontracting/value/amount"),
    ("waarde_uitbesteding_valuta", "awards/subcontracting/value/currency"),
    ("korte_omschrijving_uitbesteding", "awards/subcontracting/description"),
    ("mkb", "parties/1/details/scale"),
    ("publicatie_ids", "relatedNotices"),
]

# Schema paths of the release that are arrays of objects.
RELEASE_ARRAYS = {
    "sources", "parties", "parties/details/classifications", "awards", "awards/suppliers",
    "tender/lots", "tender/documents", "tender/deliveryAddresses",
    "tender/additionalClassifications", "bids/statistics",
}
# Leaf paths holding ``;``-separated lists of strings.
RELEASE_LISTS = {
    "tag", "parties/roles", "tender/coveredBy", "tender/otherRequirements/reservedParticipation",
    "awards/relatedLots",
}
AMOUNT_PATHS = ["tender/value/amount", "awards/value/amount",
                "awards/subcontracting/value/amount"] + [
    f"bids/statistics/{slot}/value" for slot in range(4)]

# Metadata of published notice packages.
NOTICE_PUBLISHER = "Ministry of Economic Affairs and Climate Policy"
NOTICE_PACKAGE_URI = "urn:tenderlake:notice-packages"


def read_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "notices")


def data_columns(df: DataFrame) -> list[str]:
    """The sheet's data columns, in sheet order, without the ordering columns."""
    return [c for c in df.columns if c not in ORDER_COLUMNS]


# ---------------------------------------------------------------------------------------------
# Operators on DataFrames
# ---------------------------------------------------------------------------------------------

def rename_by_mapping(df: DataFrame, rules: list[tuple[str, str]] = NOTICE_HEADER_PATHS,
                      keep: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Rename sheet headers to release paths. Headers and rule keys are compared upper-cased and
    trimmed; unmapped columns stay, upper-cased; several headers of one path are coalesced in
    rule order. ``keep`` columns pass unchanged."""
    by_key = {}
    for header, path in rules:
        by_key.setdefault(header.strip().upper(), path)
    sources: dict[str, list[str]] = {}
    order: list[str] = []
    for name in df.columns:
        if name in keep:
            continue
        target = by_key.get(name.strip().upper(), name.strip().upper())
        if target not in sources:
            sources[target] = []
            order.append(target)
        sources[target].append(name)
    rule_rank = {h.strip().upper(): i for i, (h, _) in enumerate(rules)}
    cols = [F.col(k) for k in keep if k in df.columns]
    for target in order:
        names = sorted(sources[target], key=lambda n: rule_rank.get(n.strip().upper(), 1 << 30))
        expr = F.col(f"`{names[0]}`") if len(names) == 1 else F.coalesce(
            *[F.col(f"`{n}`") for n in names])
        cols.append(expr.alias(target))
    return df.select(*cols)


def with_year_and_ordinal(df: DataFrame, date_col: str = "publicatiedatum") -> DataFrame:
    """Add ``year`` (publication year, null when unparsable) and ``ordinal`` (0-based sheet
    position within the year)."""
    with_year = df.withColumn("year", N.publication_year(F.col(f"`{date_col}`")))
    return sheet_ordinal(with_year, "year")


def release_ids(df: DataFrame, id_col: str, value_cols: list[str], ordinal: str = "ordinal") -> Column:
    """``id-digest``: an MD5 digest of the line's values as text, in column order, with the
    ordinal, so every line, repeated lines included, gets its own stable id."""
    values = [F.col(f"`{c}`").cast("string") for c in value_cols] + [F.col(ordinal).cast("string")]
    digest = F.md5(F.to_json(F.array(*values)))
    return F.concat_ws("-", F.col(f"`{id_col}`"), digest)


def clean_notices(raw: DataFrame) -> DataFrame:
    """The path-named flat notice table: renamed, cleaned, recoded and completed with derived
    fields. Keeps ``sheet_file``, ``sheet_row``, ``year`` and ``ordinal`` beside the paths.

    The steps keep the order that gives them meaning: dates are rewritten after renaming, the
    supplier falls back to its name before award ids and tags see it, the tender id falls back
    to the notice id before the release id is made, and shares are read before amounts are
    nulled.
    """
    raw_cols = data_columns(raw)
    with_ord = with_year_and_ordinal(raw)
    rid = release_ids(with_ord, "id_publicatie", raw_cols)
    df = rename_by_mapping(with_ord.withColumn("_release_id", rid),
                           keep=ORDER_COLUMNS + ["year", "ordinal", "_release_id"])

    def c(path: str) -> Column:
        return F.col(f"`{path}`") if path in df.columns else F.lit(None).cast("string")

    new: dict[str, Column] = {}
    # Dates: every path naming a date.
    for name in df.columns:
        if "date" in name.lower():
            new[name] = iso_midnight(day_month_year(c(name)))
    # Recodes and booleans.
    new["tender/mainProcurementCategory"] = N.main_procurement_category(c("tender/mainProcurementCategory"))
    new["tender/awardCriteria"] = N.award_criteria(c("tender/awardCriteriaDetails"))
    new["tender/procurementMethod"] = N.procurement_method(c("tender/procurementMethodDetails"))
    new["tender/otherRequirements/reservedParticipation"] = N.reserved_participation(
        c("tender/otherRequirements/reservedParticipation"))
    for path in ["tender/hasParticipationFees", "tender/isDigital",
                 "tender/techniques/hasElectronicAuction", "tender/value/hasTax",
                 "awards/value/hasTax", "awards/hasSubcontracting"]:
        new[path] = yes_no(c(path))
    new["ocid"] = prefixed(N.NOTICE_OCID_PREFIX, c("ocid"))
    new["tender/contractPeriod/durationInDays"] = N.duration_in_days(c("tender/contractPeriod/durationInDays"))
    new["tender/coveredBy"] = yes_to_code(c("tender/coveredBy"), "GPA")
    new["parties/1/details/scale"] = yes_to_code(c("parties/1/details/scale"), "sme")
    new["tender/techniques/hasFrameworkAgreement"] = equals_flag(c("tender/nature"), N.FRAMEWORK_LABEL)
    new["tender/techniques/hasDynamicPurchasingSystem"] = equals_flag(
        c("tender/nature"), N.DYNAMIC_PURCHASING_LABEL)
    new["tender/bidOpening/description"] = N.bid_opening_description(c("tender/bidOpening/description"))
    # Classification schemes and parties.
    new["tender/classification/scheme"] = F.when(c("tender/classification/description").isNotNull(),
                                                 F.lit("CPV"))
    for slot, scheme in [(0, "TED_CA_TYPE"), (1, "COFOG")]:
        desc = c(f"parties/0/details/classifications/{slot}/description")
        new[f"parties/0/details/classifications/{slot}/scheme"] = F.when(desc.isNotNull(), F.lit(scheme))
        new[f"parties/0/details/classifications/{slot}/id"] = F.when(desc.isNotNull(), F.lit(str(slot + 1)))
    supplier = N.supplier_key(c("awards/suppliers/id"), c("awards/suppliers/name"))
    new["parties/0/id"] = c("buyer/id")
    new["parties/0/name"] = c("buyer/name")
    new["parties/0/roles"] = F.lit("buyer")
    new["awards/suppliers/id"] = supplier
    new["parties/1/id"] = supplier
    new["parties/1/name"] = c("awards/suppliers/name")
    new["parties/1/roles"] = F.array_join(
        N.supplier_roles(supplier, c("awards/suppliers/name"), c("buyer/id")), ";")
    new["tender/deliveryAddresses/id"] = F.lit("1")
    new["awards/id"] = N.award_id(supplier, F.col("ordinal"), c("tender/lots/id"))
    new["tender/documents/id"] = F.lit("1")
    new["tender/documents/documentType"] = F.lit("tenderNotice")
    new["awards/relatedLots"] = c("tender/lots/id")
    new["sources/id"] = F.when(c("sources/name").isNotNull(), F.lit("1"))
    new["sources/imported"] = F.lit(None).cast("string")
    new["initiationType"] = F.lit("tender")
    new["tender/id"] = F.coalesce(c("tender/id"), c("id"))
    new["id"] = F.col("_release_id")
    # Subcontracting: the share is read from the raw value before the amount is dropped.
    raw_sub = c("awards/subcontracting/value/amount")
    share = N.subcontract_share(raw_sub)
    new["awards/subcontracting/minimumPercentage"] = share
    new["awards/subcontracting/maximumPercentage"] = share
    new["awards/subcontracting/value/amount"] = F.when(
        ~raw_sub.contains("%") & (raw_sub != N.UNKNOWN_MARKER), raw_sub)
    # Bid statistics: ids, measures, lot-specific ids; a currency without a value is dropped.
    lot = c("tender/lots/id")
    for slot, number, measure, by_lot in N.BID_STATISTICS:
        value = c(f"bids/statistics/{slot}/value")
        has = value.isNotNull()
        if by_lot:
            new[f"bids/statistics/{slot}/id"] = F.when(has & lot.isNotNull(), F.concat_ws("-", F.lit(str(number)), lot)) \
                .when(has, F.lit(str(number)))
            new[f"bids/statistics/{slot}/relatedLot"] = F.when(has & lot.isNotNull(), lot)
        else:
            new[f"bids/statistics/{slot}/id"] = F.when(has, F.lit(str(number)))
            new[f"bids/statistics/{slot}/currency"] = F.when(has, c(f"bids/statistics/{slot}/currency"))
        new[f"bids/statistics/{slot}/measure"] = F.when(has, F.lit(measure))
    new["tag"] = F.array_join(N.release_tag(c("awards/suppliers/id"), c("awards/suppliers/name")), ";")
    return df.withColumns(new).drop("_release_id")


def path_columns(flat: DataFrame) -> list[str]:
    return [c for c in flat.columns if c not in ORDER_COLUMNS + ["year", "ordinal"]]


def typed_for_nesting(flat: DataFrame) -> DataFrame:
    """Type the text amounts of the flat table as decimals before nesting."""
    return flat.withColumns({p: plain_decimal(F.col(f"`{p}`")) for p in AMOUNT_PATHS if p in flat.columns})


def nest_releases(flat: DataFrame, sort_keys: bool = False) -> DataFrame:
    """One nested release per flat line, keeping the ordering, year and ordinal columns."""
    typed = typed_for_nesting(flat)
    return unflatten(typed, path_columns(flat), RELEASE_ARRAYS, RELEASE_LISTS,
                     keep=ORDER_COLUMNS + ["year", "ordinal"], sort_keys=sort_keys)


def notice_releases(raw: DataFrame) -> DataFrame:
    return nest_releases(clean_notices(raw))


def _published_date(published_on: _dt.date | str | None) -> str:
    if published_on is None:
        published_on = _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(published_on, str):
        published_on = _dt.date.fromisoformat(published_on)
    return published_on.strftime("%Y-%m-%dT00:00:00Z")


def package_notice_releases(releases: DataFrame, max_releases: int = 10000,
                            publisher: str = NOTICE_PUBLISHER, uri: str = NOTICE_PACKAGE_URI,
                            published_on: _dt.date | str | None = None, extensions: tuple[str, ...] = ()) -> DataFrame:
    """Release packages per publication year, each of at most ``max_releases`` releases.
    ``extensions`` names the schema extensions to declare."""
    meta = {"uri": uri, "publisher": publisher, "published_date": _published_date(published_on),
            "extensions": list(extensions)}
    # As text a release takes far less room in the shuffle than as a wide struct of mostly nulls.
    texts = releases.select("year", "ordinal", F.to_json("release").alias("release"))
    return package_documents(texts, "year", "ordinal", max_releases, meta, extra={"version": "1.1"}, json_releases=True)


# ---------------------------------------------------------------------------------------------
# Jobs of (spark, tables_dir)
# ---------------------------------------------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_notices(spark, tables_dir)


def latest_year(raw: DataFrame) -> int:
    """The latest publication year of the sheet (a single aggregate value)."""
    year = raw.select(F.max(N.publication_year("publicatiedatum"))).first()[0]
    if year is None:
        raise ValueError("no notice line has a publication year")
    return int(year)


def notice_dates_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight notice dates as midnight-UTC ISO text."""
    df = _lines(spark, tables_dir)
    pairs = [("date", "publicatiedatum"), ("registration_end", "sluitingsdatum_aanmelding"),
             ("tender_end", "sluitingsdatum_aanbesteding"), ("contract_start", "aanvang_opdracht"),
             ("contract_end", "voltooiing_opdracht"), ("enquiry_end", "termijn_verkrijgen_documenten"),
             ("invitation_date", "verzending_uitnodigingen"), ("award_date", "datum_gunning")]
    return df.select(*ORDER_COLUMNS, *[iso_midnight(day_month_year(src)).alias(dst) for dst, src in pairs])


def notice_code_recodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, award criteria, method and reserved participation as standard codes."""
    df = _lines(spark, tables_dir)
    return df.select(
        *ORDER_COLUMNS,
        N.main_procurement_category("type_opdracht").alias("main_procurement_category"),
        N.award_criteria("hoofdgunningscriterium").alias("award_criteria"),
        N.procurement_method("procedure").alias("procurement_method"),
        N.reserved_participation("voorbehouden_voor_beroepsgroep").alias("reserved_participation"),
        F.col("procedure").alias("procurement_method_details"))


def notice_yes_no_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ja/Nee answers as three-valued booleans; GPA coverage and SME scale as codes."""
    df = _lines(spark, tables_dir)
    return df.select(
        *ORDER_COLUMNS,
        yes_no("tegen_betaling_documenten_verkrijgen").alias("has_participation_fees"),
        yes_no("digitaal_via_platform").alias("is_digital"),
        yes_no("inlichtingen_elektronische_veiling").alias("has_electronic_auction"),
        yes_no("waarde_raming_incl_btw").alias("tender_has_tax"),
        yes_no("inclusief_btw").alias("award_has_tax"),
        yes_no("betreft_uitbesteding").alias("has_subcontracting"),
        yes_to_code("gpa", "GPA").alias("covered_by"),
        yes_to_code("mkb", "sme").alias("supplier_scale"))


def notice_nature_and_opening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framework and dynamic-purchasing flags, and the bid-opening attendance sentence."""
    df = _lines(spark, tables_dir)
    return df.select(
        *ORDER_COLUMNS,
        equals_flag("aard_van_de_opdracht", N.FRAMEWORK_LABEL).alias("has_framework_agreement"),
        equals_flag("aard_van_de_opdracht", N.DYNAMIC_PURCHASING_LABEL).alias("has_dynamic_purchasing_system"),
        N.bid_opening_description("personen_aanwezig_opening_kluis").alias("bid_opening_description"))


def notice_duration_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract duration in days from month or year text."""
    df = _lines(spark, tables_dir)
    return df.select(*ORDER_COLUMNS,
                     N.duration_in_days("jaarlijks_of_maandelijkse_waarde").alias("duration_in_days"))


def notice_subcontracting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcontracting share (for percentages) or amount, and its currency."""
    df = _lines(spark, tables_dir)
    share = N.subcontract_share("waarde_uitbesteding")
    return df.select(*ORDER_COLUMNS, share.alias("min_percentage"), share.alias("max_percentage"),
                     N.subcontract_amount("waarde_uitbesteding").alias("amount"),
                     F.col("waarde_uitbesteding_valuta").alias("currency"))


def notice_ocids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process ocid, tender id and initiation type of every line."""
    df = _lines(spark, tables_dir)
    return df.select(
        *ORDER_COLUMNS,
        prefixed(N.NOTICE_OCID_PREFIX, F.coalesce("platform_kenmerk", "aanbesteding_id")).alias("ocid"),
        F.coalesce("referentienummer", "id_publicatie").alias("tender_id"),
        F.lit("tender").alias("initiation_type"))


def notice_row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication year and 0-based sheet position within the year of every line."""
    df = with_year_and_ordinal(_lines(spark, tables_dir).select(*ORDER_COLUMNS, "publicatiedatum"))
    return df.select(*ORDER_COLUMNS, F.col("year").cast("int"), "ordinal")


def notice_award_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award id (supplier, ordinal, lot) and related lot of every line."""
    df = with_year_and_ordinal(_lines(spark, tables_dir))
    supplier = N.supplier_key("kvknummer", "officiele_benaming")
    return df.select(*ORDER_COLUMNS, N.award_id(supplier, "ordinal", "perceel_id").alias("award_id"),
                     F.col("perceel_id").alias("related_lot"))


def notice_awards_by_year(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Awards of one publication year: to which supplier and for which lot.

    ``year`` defaults to the latest publication year present in the sheet."""
    raw = _lines(spark, tables_dir)
    year = latest_year(raw) if year is None else int(year)
    picked = with_year_and_ordinal(raw.where(N.publication_year("publicatiedatum") == F.lit(year)))
    supplier = N.supplier_key("kvknummer", "officiele_benaming")
    return picked.where(supplier.isNotNull()).select(
        *ORDER_COLUMNS,
        prefixed(N.NOTICE_OCID_PREFIX, F.coalesce("platform_kenmerk", "aanbesteding_id")).alias("ocid"),
        N.award_id(supplier, "ordinal", "perceel_id").alias("award_id"),
        supplier.alias("supplier_id"),
        F.col("officiele_benaming").alias("supplier_name"),
        F.col("perceel_id").alias("lot_id"),
        iso_midnight(day_month_year("datum_gunning")).alias("award_date"))


def notice_release_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release tags: tender, plus award when a supplier is named or identified."""
    df = _lines(spark, tables_dir)
    return df.select(*ORDER_COLUMNS, N.release_tag("kvknummer", "officiele_benaming").alias("tag"))


def notice_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer (slot 0) and supplier (slot 1) party entries with their roles."""
    df = _lines(spark, tables_dir)
    supplier = N.supplier_key("kvknummer", "officiele_benaming")
    buyer = F.struct(F.lit(0).alias("slot"), F.col("nationaal_identificatienummer").alias("party_id"),
                     F.col("naam_aanbestedende_dienst").alias("name"),
                     F.array(F.lit("buyer")).alias("roles"))
    seller = F.struct(F.lit(1).alias("slot"), supplier.alias("party_id"),
                      F.col("officiele_benaming").alias("name"),
                      N.supplier_roles(supplier, "officiele_benaming",
                                       "nationaal_identificatienummer").alias("roles"))
    parties = F.array_compact(F.array(buyer, F.when(supplier.isNotNull(), seller)))
    return df.select(*ORDER_COLUMNS, F.explode(parties).alias("p")).select(*ORDER_COLUMNS, "p.*")


def notice_dual_role_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose supplier is registered under the buyer's own identifier."""
    df = _lines(spark, tables_dir)
    supplier = N.supplier_key("kvknummer", "officiele_benaming")
    return df.where(supplier == F.col("nationaal_identificatienummer")).select(
        *ORDER_COLUMNS, "id_publicatie", supplier.alias("party_id"),
        F.col("naam_aanbestedende_dienst").alias("buyer_name"),
        F.col("officiele_benaming").alias("supplier_name"))


def notice_release_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable, unique release id per line: notice id and a digest of the line with its ordinal."""
    raw = _lines(spark, tables_dir)
    df = with_year_and_ordinal(raw)
    return df.select(*ORDER_COLUMNS, release_ids(df, "id_publicatie", data_columns(raw)).alias("release_id"))


def notice_year_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and date range of every publication year; unparsable dates form the null year."""
    df = _lines(spark, tables_dir).withColumn("_d", day_month_year("publicatiedatum"))
    return df.groupBy(F.year("_d").alias("year")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("id_publicatie").alias("notice_count"),
        F.min("_d").alias("first_date"), F.max("_d").alias("last_date"))


def notice_bid_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid statistics per line: lowest and highest valid bid, requests and electronic bids."""
    df = _lines(spark, tables_dir)
    sources = [("laagste_waarde_bedrag", "laagste_waarde_valuta"),
               ("hoogste_waarde_bedrag", "hoogste_waarde_valuta"),
               ("aantal_inschrijvingen", None), ("aantal_elektronische_inschrijvingen", None)]
    lot = F.col("perceel_id")
    stats = []
    for (slot, number, measure, by_lot), (value_col, currency_col) in zip(N.BID_STATISTICS, sources):
        value = F.col(value_col)
        if by_lot:
            stat_id = F.when(lot.isNotNull(), F.concat_ws("-", F.lit(str(number)), lot)).otherwise(F.lit(str(number)))
            related = lot
        else:
            stat_id, related = F.lit(str(number)), F.lit(None).cast("string")
        currency = F.col(currency_col) if currency_col else F.lit(None).cast("string")
        stats.append(F.when(value.isNotNull(), F.struct(
            F.lit(measure).alias("measure"), stat_id.alias("statistic_id"),
            plain_decimal(value).alias("value"), currency.alias("currency"),
            related.alias("related_lot"))))
    return df.select(*ORDER_COLUMNS, F.explode(F.array_compact(F.array(*stats))).alias("s")).select(
        *ORDER_COLUMNS, "s.*")


def notice_classifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tender's CPV classification and the buyer's two classifications, with schemes."""
    df = _lines(spark, tables_dir)
    code, desc = F.col("hoofd_cpv_definitie_code"), F.col("hoofd_cpv_definitie_omschrijving")
    entries = [
        F.when(code.isNotNull() | desc.isNotNull(), F.struct(
            F.lit("tender").alias("slot"), code.alias("classification_id"),
            F.when(desc.isNotNull(), F.lit("CPV")).alias("scheme"), desc.alias("description"))),
        F.when(F.col("soort_aanbestedende_dienst").isNotNull(), F.struct(
            F.lit("buyer_1").alias("slot"), F.lit("1").alias("classification_id"),
            F.lit("TED_CA_TYPE").alias("scheme"), F.col("soort_aanbestedende_dienst").alias("description"))),
        F.when(F.col("hoofdactiviteit").isNotNull(), F.struct(
            F.lit("buyer_2").alias("slot"), F.lit("2").alias("classification_id"),
            F.lit("COFOG").alias("scheme"), F.col("hoofdactiviteit").alias("description"))),
    ]
    return df.select(*ORDER_COLUMNS, F.explode(F.array_compact(F.array(*entries))).alias("c")).select(
        *ORDER_COLUMNS, "c.*")


def notice_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated tender value and awarded value as decimals with currencies."""
    df = _lines(spark, tables_dir)
    return df.select(
        *ORDER_COLUMNS,
        plain_decimal("oorspronkelijk_geraamde_waarde_bedrag").alias("tender_amount"),
        F.col("oorspronkelijk_geraamde_waarde_valuta").alias("tender_currency"),
        plain_decimal("waarde_bedrag").alias("award_amount"),
        F.col("waarde_valuta").alias("award_currency"))


def notice_related_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per related publication id of every line."""
    df = _lines(spark, tables_dir)
    ids = F.filter(F.split("publicatie_ids", ";"), lambda x: x != "")
    return df.select(*ORDER_COLUMNS, F.posexplode(ids).alias("position", "related_id"))


def notice_header_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sheet with headers renamed to release paths."""
    return rename_by_mapping(_lines(spark, tables_dir))


def notice_flat_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, path-named flat notice table."""
    return clean_notices(_lines(spark, tables_dir))


def notice_nested_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, nested release per line, beside its sheet position, year and ordinal."""
    return notice_releases(_lines(spark, tables_dir))


def notice_flat_staging(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat table as headed CSV, one folder per publication year, and read it back."""
    flat = clean_notices(_lines(spark, tables_dir))
    target = out_dir or job_dir(spark, "notice_flat_staging")
    write_flat_csv(flat, target, "year")
    return read_flat_csv(spark, target, flat.schema, "year")


def notice_package_chunks(spark: SparkSession, tables_dir: str, max_releases: int = 10000,
                          publisher: str = NOTICE_PUBLISHER, uri: str = NOTICE_PACKAGE_URI,
                          published_on: _dt.date | str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Package every year's releases into chunks of at most ``max_releases``, write each package
    as one JSON document, and report the packages written."""
    raw = _lines(spark, tables_dir)
    packages = package_notice_releases(notice_releases(raw), max_releases, publisher, uri, published_on)
    write_packages(packages, out_dir or job_dir(spark, "notice_packages"), "year")
    return package_summary(with_year_and_ordinal(raw.select(*ORDER_COLUMNS, "publicatiedatum")),
                           max_releases, publisher, uri, published_on)


def package_summary(lines: DataFrame, max_releases: int, publisher: str, uri: str,
                    published_on: _dt.date | str | None) -> DataFrame:
    """One row per (year, chunk) with its release count and first line."""
    chunked = lines.withColumn("chunk", F.floor(F.col("ordinal") / F.lit(max_releases)).cast("long"))
    first = F.min(F.struct("ordinal", *ORDER_COLUMNS))
    return chunked.groupBy(F.col("year").cast("int").alias("year"), "chunk").agg(
        F.count(F.lit(1)).alias("release_count"), first.alias("_first")).select(
        "year", "chunk", "release_count", F.col("_first.sheet_file").alias("first_sheet_file"),
        F.col("_first.sheet_row").alias("first_sheet_row"),
        F.lit(_published_date(published_on)).alias("published_date"),
        F.lit(publisher).alias("publisher"), F.lit(uri).alias("uri"))


def notice_release_packages(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_releases: int = 10000,
                            published_on: _dt.date | str | None = None) -> DataFrame:
    """The whole notice job: clean, nest, package per year and write JSON; returns the written
    package documents read back, one JSON text per row."""
    target = out_dir or job_dir(spark, "notice_release_packages")
    packages = package_notice_releases(notice_releases(_lines(spark, tables_dir)), max_releases,
                                       published_on=published_on)
    write_packages(packages, target, "year")
    return spark.read.text(target).withColumnRenamed("value", "document")


def notice_year_rerun(spark: SparkSession, tables_dir: str, year: int | None = None,
                      out_dir: str | None = None, max_releases: int = 10000,
                      published_on: _dt.date | str | None = None) -> DataFrame:
    """Rebuild one publication year and replace only that year's written packages.

    Fails with ``ValueError`` and writes nothing when no line has that year. The output folder is
    stable, and a year partition is replaced as a whole, so an interrupted or repeated run is
    simply run again. ``year`` defaults to the latest publication year in the sheet and
    ``published_on`` to its last day, so that a later run writes the same packages. Each
    ``tables_dir`` has a default folder of its own."""
    raw = _lines(spark, tables_dir)
    year = latest_year(raw) if year is None else int(year)
    # Ordinals of a year depend only on that year's lines, so the job reads no other year.
    of_year = raw.where(N.publication_year("publicatiedatum") == F.lit(year))
    if of_year.isEmpty():
        raise ValueError(f"no notice line was published in {year}")
    source = hashlib.md5(tables_dir.rstrip("/").encode("utf-8")).hexdigest()
    target = out_dir or f"{shared_dir(spark)}/tenderlake/notice_year_packages/{source}"
    flat = clean_notices(of_year)
    packages = package_notice_releases(nest_releases(flat), max_releases, published_on=published_on or f"{year}-12-31")
    write_packages(packages, target, "year")
    return with_year_and_ordinal(of_year.select(*ORDER_COLUMNS, "id_publicatie", "publicatiedatum")).select(
        *ORDER_COLUMNS, "id_publicatie", F.col("year").cast("int"), "ordinal")
