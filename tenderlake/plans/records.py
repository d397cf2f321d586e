"""Notices across releases: which belong to one tender, what is known of a process, and what the
sheet holds that can't be read."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.functions import notices as N
from tenderlake.functions.parsing import code_map, day_month_year, prefixed
from tenderlake.operators.components import components
from tenderlake.plans.notices import ORDER_COLUMNS, clean_notices, nest_releases, path_columns, read_notices
from tenderlake.session import materialize

DATE_COLUMNS = ["publicatiedatum", "datum_gunning", "aanvang_opdracht", "voltooiing_opdracht", "sluitingsdatum_aanmelding",
                "sluitingsdatum_aanbesteding", "termijn_verkrijgen_documenten", "verzending_uitnodigingen"]
AMOUNT_COLUMNS = ["oorspronkelijk_geraamde_waarde_bedrag", "laagste_waarde_bedrag", "hoogste_waarde_bedrag", "waarde_bedrag"]
ANSWER_COLUMNS = ["digitaal_via_platform", "betreft_uitbesteding", "inclusief_btw", "waarde_raming_incl_btw",
                  "tegen_betaling_documenten_verkrijgen", "inlichtingen_elektronische_veiling", "gpa", "mkb"]
LABELS = {"voorbehouden_voor_beroepsgroep": N.RESERVED_PARTICIPATION_CODES, "type_opdracht": N.CATEGORY_CODES,
          "hoofdgunningscriterium": N.AWARD_CRITERIA_CODES, "procedure": N.PROCUREMENT_METHOD_CODES}
# The fields of a process whose changes are worth knowing.
VERSIONED_COLUMNS = ["naam_aanbesteding", "omschrijving_aanbesteding", "naam_aanbestedende_dienst", "procedure", "type_opdracht",
                     "hoofdgunningscriterium", "sluitingsdatum_aanmelding", "sluitingsdatum_aanbesteding", "aanvang_opdracht",
                     "voltooiing_opdracht", "oorspronkelijk_geraamde_waarde_bedrag"]
# What yearly figures are broken down by.
DIMENSIONS = ["year", "category", "procedure", "buyer_type"]
# A plain number, and what may follow it: a percent sign with any further text.
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
SHARE = r"(?s)\A" + NUMBER + r"(%.*)?\z"
DURATION = r"\A[0-9]+ (Maande|Jaren)"


def tender_groups(notices: DataFrame) -> DataFrame:
    """The group of notices that each belongs to: those that share a process id, that name one
    another, or that name the same third one, however long the chain."""
    # Notice and process ids are told apart by their first letter.
    process = F.array(*[F.concat(F.lit("p"), c) for c in ("platform_kenmerk", "aanbesteding_id")])
    named = F.transform(F.filter(F.split("publicatie_ids", ";"), lambda i: i != ""), lambda i: F.concat(F.lit("n"), i))
    own = F.concat(F.lit("n"), F.col("id_publicatie"))
    links = notices.select(own.alias("a"), F.explode(F.concat(process, F.coalesce(named, F.array().cast("array<string>")))).alias("b"))
    joined = components(links.where("b is not null"))
    ids = notices.select("id_publicatie", own.alias("node")).distinct().join(joined, "node", "left")
    grouped = materialize(ids.select("id_publicatie", F.coalesce("component", "node").alias("component")), "tender_groups")
    sizes = grouped.groupBy("component").agg(F.min("id_publicatie").alias("group_id"), F.count(F.lit(1)).alias("notice_count"))
    return grouped.join(sizes, "component").select("id_publicatie", "group_id", "notice_count")


def compiled_records(notices: DataFrame) -> DataFrame:
    """One record per process with its latest known values, lots and suppliers.

    The last filled value in order is the greatest pair of place and value, a partial aggregate:
    the lines of a process are never sorted or held together."""
    dated = notices.withColumn("date", day_month_year("publicatiedatum"))
    supplier = F.coalesce("kvknummer", "officiele_benaming")

    def fact(kind: str, key: Column | None, value: Column | str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (F.lit(None).cast("string") if key is None else key).alias("key"),
                        (F.col(value) if isinstance(value, str) else value).alias("value"))

    facts = F.array(
        fact("notice", F.col("id_publicatie"), F.lit(None).cast("string")), fact("title", None, "naam_aanbesteding"),
        fact("buyer_id", None, "nationaal_identificatienummer"), fact("buyer_name", None, "naam_aanbestedende_dienst"),
        fact("tender_amount", None, "oorspronkelijk_geraamde_waarde_bedrag"),
        fact("lot", F.col("perceel_id"), "opdracht"), fact("supplier", supplier, "officiele_benaming"))
    lines = dated.select(prefixed(N.NOTICE_OCID_PREFIX, F.coalesce("platform_kenmerk", "aanbesteding_id")).alias("ocid"),
                         F.struct("date", "sheet_file", "sheet_row").alias("place"), F.inline(facts))
    named = F.when(F.col("kind").isin("notice", "lot", "supplier"), F.col("key")).otherwise(F.col("value"))
    lines = lines.where(F.col("ocid").isNotNull() & named.isNotNull())
    last = F.max(F.when(F.col("value").isNotNull(), F.struct("place", "value")))["value"]
    known = lines.groupBy("ocid", "kind", "key").agg(last.alias("value"), F.max("place.date").alias("date"))

    def single(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("value"))).alias(kind)

    def listed(kind: str, item: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, item)))

    return known.groupBy("ocid").agg(
        listed("notice", F.col("key")).alias("notice_ids"), F.max("date").alias("last_date"),
        single("title"), single("buyer_id"), single("buyer_name"), single("tender_amount"),
        listed("lot", F.struct(F.col("key").alias("id"), F.col("value").alias("title"))).alias("lots"),
        listed("supplier", F.struct(F.col("key").alias("id"), F.col("value").alias("name"))).alias("suppliers"))


def versioned_values(notices: DataFrame, fields: list[str] = VERSIONED_COLUMNS) -> DataFrame:
    """Every value that each of a process's ``fields`` ever had, in order, with the line that brought
    it. Nulls change nothing; a value that returns after another is a new version.

    Unchanged values are dropped within each day first, so that of a process with very many notices
    only the changes are ordered together."""
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))) for c in fields]))
    lines = notices.select(prefixed(N.NOTICE_OCID_PREFIX, F.coalesce("platform_kenmerk", "aanbesteding_id")).alias("ocid"), F.inline(filled),
                           "id_publicatie", day_month_year("publicatiedatum").alias("date"), "sheet_file", "sheet_row")
    whole = Window.partitionBy("ocid", "field").orderBy("date", "sheet_file", "sheet_row")
    by_day = Window.partitionBy("ocid", "field", "date").orderBy("sheet_file", "sheet_row")
    changes = lines.where("ocid is not null")
    for order in (by_day, whole):
        changes = changes.withColumn("before", F.lag("value").over(order)).where("before is null or value <> before")
    return changes.select("ocid", "field", (F.row_number().over(whole) - 1).cast("long").alias("version"), "value",
                          "id_publicatie", "date", "sheet_file", "sheet_row")


def medians(amounts: DataFrame) -> DataFrame:
    """The exact median of every ``cell`` of (``cell``, ``amount``).

    Amounts are counted in steps of about one percent first. Only the steps that hold a middle
    amount are then sorted, so no task holds all amounts of a large cell."""
    step = F.floor(100 * F.signum("amount") * F.log1p(F.abs("amount")))
    counted = amounts.groupBy("cell", "amount").agg(F.count(F.lit(1)).alias("n")).withColumn("step", step)
    whole = Window.partitionBy("cell")
    steps = (counted.groupBy("cell", "step").agg(F.sum("n").alias("held")).withColumn("total", F.sum("held").over(whole))
             .withColumn("before", F.sum("held").over(whole.orderBy("step")) - F.col("held"))
             .withColumn("low", F.floor((F.col("total") - 1) / 2)).withColumn("high", F.floor(F.col("total") / 2))
             .where("before <= high and before + held > low").select("cell", "step", "before", "low", "high"))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("cell", "step").orderBy("amount"))
    ranked = counted.join(steps, ["cell", "step"]).withColumn("up_to", up_to)
    at = [F.max(F.when((F.col("up_to") > F.col(rank)) & (F.col("up_to") - F.col("n") <= F.col(rank)), F.col("amount"))) for rank in ("low", "high")]
    return ranked.groupBy("cell").agg(((at[0] + at[1]) / 2).alias("median_amount"))


def yearly_figures(notices: DataFrame) -> DataFrame:
    """Notices, processes, suppliers, awards and the median award in euros, for every combination of
    year, category, procedure and type of buyer, and for all totals over them.

    Repeated facts are dropped before they are copied to the totals, and again within each."""
    supplier = F.coalesce("kvknummer", "officiele_benaming")
    award = ["id_publicatie", "perceel_id", supplier, "waarde_bedrag", "waarde_valuta"]
    kinds = {"notice": F.array("id_publicatie"), "process": F.array(F.coalesce("platform_kenmerk", "aanbesteding_id")),
             "supplier": F.array(supplier), "award": F.when(supplier.isNotNull(), F.array(*award))}
    facts = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in kinds.items()])
    lines = notices.select(F.year(day_month_year("publicatiedatum")).alias("year"), code_map("type_opdracht", N.CATEGORY_CODES).alias("category"),
                           "procedure", F.col("soort_aanbestedende_dienst").alias("buyer_type"), F.inline(facts)).distinct()
    subsets = [subset for size in range(len(DIMENSIONS) + 1) for subset in combinations(DIMENSIONS, size)]
    empty = dict.fromkeys(DIMENSIONS, F.lit(None).cast("string")) | {"year": F.lit(None).cast("int")}
    cells = F.array(*[F.struct(F.lit(",".join(subset)).alias("level"), *((F.col(d) if d in subset else empty[d]).alias(d) for d in DIMENSIONS))
                      for subset in subsets])
    each = lines.select(F.explode(cells).alias("cell"), "kind", "key").distinct()
    counts = each.groupBy("cell").agg(*(F.count_if((F.col("kind") == kind) & (F.element_at("key", 1).isNotNull())).alias(f"{kind}_count") for kind in kinds))
    in_euros = (F.col("kind") == "award") & (F.element_at("key", 5) == "EUR") & F.element_at("key", 4).rlike(rf"\A{NUMBER}\z")
    amounts = each.where(in_euros).select("cell", F.col("key")[3].try_cast("double").alias("amount"))
    return counts.join(medians(amounts), "cell", "left").select("cell.*", *(f"{kind}_count" for kind in kinds), "median_amount")


def readable() -> dict[str, Column]:
    """For every column that cleaning reads, whether its value can be read."""
    rules = {c: day_month_year(c).isNotNull() for c in DATE_COLUMNS}
    rules |= {c: F.col(c).rlike(rf"\A{NUMBER}\z") for c in AMOUNT_COLUMNS}
    rules |= {c: F.col(c).isin("Ja", "Nee") for c in ANSWER_COLUMNS}
    rules |= {c: F.col(c).isin(list(labels)) for c, labels in LABELS.items()}
    return rules | {"waarde_uitbesteding": F.col("waarde_uitbesteding").rlike(SHARE) | (F.col("waarde_uitbesteding") == N.UNKNOWN_MARKER),
                    "jaarlijks_of_maandelijkse_waarde": F.col("jaarlijks_of_maandelijkse_waarde").rlike(DURATION)}


def unreadable_values(notices: DataFrame) -> DataFrame:
    """Every value that cleaning would drop, with its column and number of lines. All columns are
    read in one scan, and values are counted before they are shuffled."""
    found = F.array(*[F.when(F.col(c).isNotNull() & ~ok, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, ok in readable().items()])
    return (notices.select(F.explode(F.array_compact(found)).alias("f")).groupBy("f.column_name", "f.value")
            .agg(F.count(F.lit(1)).alias("line_count")))


def release_documents(notices: DataFrame) -> DataFrame:
    """The JSON text of every line's release, and of its parties alone, with keys in alphabetical
    order. Empty text counts as no value."""
    flat = clean_notices(notices)
    kinds = dict(flat.dtypes)
    filled = flat.withColumns({c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in path_columns(flat) if kinds[c] == "string"})
    return nest_releases(filled, sort_keys=True).select(
        *ORDER_COLUMNS, F.to_json("release").alias("release"), F.to_json("release.parties").alias("parties"))


# ---------------------------------------------------------------------------------------------
# Jobs of (spark, tables_dir)
# ---------------------------------------------------------------------------------------------

def notice_tender_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which notices belong to the same tender, even where their ids differ."""
    return tender_groups(read_notices(spark, tables_dir))


def notice_compiled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest state of every contracting process, from all its notices."""
    return compiled_records(read_notices(spark, tables_dir))


def notice_unreadable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the sheet holds that cleaning can't read, most useful before a year is published."""
    return unreadable_values(read_notices(spark, tables_dir))


def notice_release_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every notice release as JSON text in a fixed key order, to compare whole documents."""
    return release_documents(read_notices(spark, tables_dir))


def notice_versioned_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the main fields of every contracting process changed, such as moved deadlines."""
    return versioned_values(read_notices(spark, tables_dir))


def notice_yearly_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly tendering figures, broken down in every way and in total."""
    return yearly_figures(read_notices(spark, tables_dir))
