"""Cleaning rules of the tender-notice sheet, as Column expressions.

The literal values below must match the published notice data and the OCDS code lists; they are
kept together, in natural order, so they can be reviewed against the source labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlake.functions.parsing import (
    _c,
    code_map,
    day_month_year,
    plain_decimal,
    plain_double,
    whole_long,
)

# Process ids of notices are published under this OCID prefix.
NOTICE_OCID_PREFIX = "ocds-1l04xe-"

# Sheet label of the contract type -> OCDS mainProcurementCategory.
CATEGORY_CODES = {"Leveringen": "goods", "Werken": "works", "Diensten": "services"}

# Sheet label of the main award criterion -> OCDS awardCriteria.
AWARD_CRITERIA_CODES = {
    "Beste prijs-kwaliteit verhouding": "ratedCriteria",
    "Laagste prijs": "priceOnly",
}

# Sheet label of the procedure -> OCDS procurementMethod (market consultation has no method).
PROCUREMENT_METHOD_CODES = {
    "Openbaar": "open",
    "Concurrentiegerichte dialoog": "selective",
    "Mededingingsprocedure met onderhandeling": "selective",
    "Onderhandse procedure": "limited",
    "Innovatiepartnerschap": "selective",
    "Niet-openbaar": "selective",
    "Onderhandeling zonder bekendmaking": "limited",
    "Marktconsultatie": None,
}

# Sheet label of reserved participation -> OCDS otherRequirements code.
RESERVED_PARTICIPATION_CODES = {"Sociale werkplaats en ondernemers": "shelteredWorkshop"}

# Contract-nature labels that set the framework and dynamic-purchasing technique flags.
FRAMEWORK_LABEL = "Raamovereenkomst"
DYNAMIC_PURCHASING_LABEL = "Instellen van dynamisch aankoopsysteem (DAS)"

# Bid-opening sentences: the first when persons may not attend ("Nee"), the second otherwise.
OPENING_CLOSED_TEXT = (
    "Personen (ondernemers) kunnen niet aanwezig zijn bij de opening van aanmeldingen/inschrijvingen")
OPENING_OPEN_TEXT = (
    "Personen (ondernemers) mogen aanwezig zijn bij de opening van inschrijvingen/aanbiedingen")

# Marker for an unknown subcontracting value.
UNKNOWN_MARKER = "Onbekend"

# Bid statistics slots: (slot, statistic number, OCDS measure, varies by lot).
BID_STATISTICS = [
    (0, 1, "lowestValidBidValue", False),
    (1, 2, "highestValidBidValue", False),
    (2, 3, "requests", True),
    (3, 4, "electronicBids", True),
]


def publication_year(date_text: Column | str) -> Column:
    """Year of a day-month-year publication date; null when the text is not a real date."""
    return F.year(day_month_year(date_text))


def main_procurement_category(col: Column | str) -> Column:
    return code_map(col, CATEGORY_CODES)


def award_criteria(col: Column | str) -> Column:
    return code_map(col, AWARD_CRITERIA_CODES)


def procurement_method(col: Column | str) -> Column:
    return code_map(col, PROCUREMENT_METHOD_CODES)


def reserved_participation(col: Column | str) -> Column:
    return code_map(col, RESERVED_PARTICIPATION_CODES)


def bid_opening_description(col: Column | str) -> Column:
    """The closed-opening sentence for exactly ``Nee``; the open one for anything else, null too."""
    return F.when(_c(col) == "Nee", F.lit(OPENING_CLOSED_TEXT)).otherwise(F.lit(OPENING_OPEN_TEXT))


def duration_in_days(col: Column | str) -> Column:
    """``N Maande...`` is N x 30 days and ``N Jaren`` N x 365; anything else is null."""
    c = _c(col)
    months = whole_long(F.substring_index(c, " Maande", 1))
    years = whole_long(F.substring_index(c, " Jaren", 1))
    return (F.when(c.contains("Maande"), months * 30)
            .when(c.contains("Jaren"), years * 365))


def subcontract_share(col: Column | str) -> Column:
    """For a value with ``%``, the number before the first ``%`` divided by 100."""
    c = _c(col)
    return F.when(c.contains("%"), plain_double(F.substring_index(c, "%", 1)) / 100.0)


def subcontract_amount(col: Column | str) -> Column:
    """The value as an amount when it holds no ``%``; the unknown marker and other text give null."""
    c = _c(col)
    return plain_decimal(F.when(~c.contains("%") & (c != UNKNOWN_MARKER), c))


def supplier_key(supplier_id: Column | str, supplier_name: Column | str) -> Column:
    """The supplier's id, falling back to its name."""
    return F.coalesce(_c(supplier_id), _c(supplier_name))


def award_id(supplier: Column | str, ordinal: Column | str, lot: Column | str) -> Column:
    """``supplier-ordinal`` then ``-lot`` when there is a lot; null without a supplier."""
    s = _c(supplier)
    return F.when(s.isNotNull(), F.concat_ws("-", s, _c(ordinal).cast("string"), _c(lot)))


def release_tag(supplier_id: Column | str, supplier_name: Column | str) -> Column:
    """``['tender']``, plus ``'award'`` when a supplier is identified or named."""
    has_supplier = _c(supplier_id).isNotNull() | _c(supplier_name).isNotNull()
    return F.when(has_supplier, F.array(F.lit("tender"), F.lit("award"))).otherwise(
        F.array(F.lit("tender")))


def supplier_roles(party_id: Column | str, supplier_name: Column | str, buyer_id: Column | str) -> Column:
    """Roles of the supplier party: buyer and supplier when registered under the buyer's id,
    supplier when named, otherwise none (an id without a name gets no role)."""
    pid = _c(party_id)
    return (F.when(pid.isNotNull() & _c(buyer_id).isNotNull() & (pid == _c(buyer_id)),
                   F.array(F.lit("buyer"), F.lit("supplier")))
            .when(_c(supplier_name).isNotNull(), F.array(F.lit("supplier"))))
