"""Starter classification rules for new users. They match generic business keywords, not merchant names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.storage import create_small_dataframe
from spendlens.sources.tables import SCHEMAS
from spendlens.vocabulary import AVOIDABLE, NECESSARY

# Pattern, category and spend type, in priority order. Fuel comes first, since grocers sell it too.
STARTER_RULES = (
    (r"\bFUEL\b|\bPETROL\b|\bGAS STATION|\bGAS STOP", "Gas", NECESSARY),
    (r"GROCER|SUPERMARKET|\bPRODUCE\b|\bBUTCHER", "Groceries", NECESSARY),
    (
        r"RESTAURANT|\bDINER\b|\bGRILL\b|\bCAFE\b|\bCAFÉ\b|\bPIZZ",
        "Dining Out",
        AVOIDABLE,
    ),
    (r"SUBSCRIPTION|STREAMING|MEMBERSHIP", "Subscriptions", AVOIDABLE),
    (r"\bELECTRIC|WATERWORKS|\bWIRELESS\b|BROADBAND|\bUTILIT", "Utilities", NECESSARY),
    (r"INSURANCE|ASSURANCE|\bINS PREM", "Insurance", NECESSARY),
    (
        r"\bCLINIC|HOSPITAL\b|\bDENTAL\b|PHARMACY|\bPHYSIO|\bOPTICAL\b",
        "Medical",
        NECESSARY,
    ),
    (r"\bRENT\b|MORTGAGE|LETTINGS|PROPERTY M", "Housing", NECESSARY),
    (r"\bTYRES?\b|\bTIRES?\b|AUTO REPAIR|\bMOTORS\b", "Auto", NECESSARY),
    (
        r"CINEMA|THEATRE|THEATER|MUSEUM|\bARCADE\b|\bCAR PARK\b",
        "Entertainment",
        AVOIDABLE,
    ),
    (r"\bPARCEL|COURIER|POSTAGE", "Shipping", NECESSARY),
    (r"\bSALON\b|\bBARBER|\bDAY SPA\b", "Personal Care", AVOIDABLE),
    (r"\bPERMIT|PASSPORT|\bCOUNCIL\b", "Government", NECESSARY),
    (
        r"\bNOTARY\b|ATTORNEY|CONSULTING|\bIT SUPPORT",
        "Professional Services",
        NECESSARY,
    ),
    (r"\bTAX FILING|\bTAX PREP", "Tax Preparation", NECESSARY),
    (r"APPAREL|HARDWARE|\bBOOKS\b|FURNITURE|\bOUTLET\b", "Shopping", AVOIDABLE),
)


def build_starter_rules(spark: SparkSession) -> DataFrame:
    """Return the starter rules as a DataFrame, for classification or to write as ``merchant_rules``."""
    rows = [(priority, *rule) for priority, rule in enumerate(STARTER_RULES, start=1)]
    return create_small_dataframe(spark, rows, SCHEMAS["merchant_rules"])
