"""Generate a short text summary per ledger for a human or automated adviser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.numeric import money_text

UNAVAILABLE = "unavailable"

_BRIEF_TEMPLATE = """\
Spending by category:
%s
In all %s was spent: %s necessary and %s avoidable.
Avoidable share: %s. Verdict: %s.
Forecast for next month: %s. Typical error: %s. Range: %s to %s."""


def write_briefs(
    categories_df: DataFrame, scores_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Format each ledger's category summary, inefficiency score and forecast as a ``brief`` column."""
    category_line = F.format_string(
        "- %s (%s): %s, share %s",
        "category",
        "spend_type",
        _format_money("total_spend"),
        _format_percent("pct_of_total"),
    )
    ranked_lines = F.sort_array(
        F.collect_list(F.struct("spend_rank", category_line.alias("line")))
    )
    listings_df = categories_df.groupBy("ledger_id").agg(
        F.count("*").alias("summary_rows"),
        F.array_join(ranked_lines["line"], "\n").alias("listing"),
    )
    formatted_amounts = {
        f"{kind}_text": _format_money(f"{kind}_spend")
        for kind in ("total", "necessary", "avoidable")
    }
    brief = F.format_string(
        _BRIEF_TEMPLATE,
        "listing",
        *formatted_amounts,
        _format_percent("inefficiency_pct"),
        _or_unavailable(F.col("verdict")),
        *map(_format_money, ("predicted", "mae", "low", "high")),
    )
    return (
        scores_df.join(listings_df, "ledger_id")
        .join(forecasts_df, "ledger_id", "left")
        .withColumns(formatted_amounts)
        .select(
            "ledger_id",
            "summary_rows",
            *formatted_amounts,
            "verdict",
            brief.alias("brief"),
        )
    )


def _or_unavailable(text: Column) -> Column:
    return F.coalesce(text, F.lit(UNAVAILABLE))


def _format_money(column: str) -> Column:
    return _or_unavailable(money_text(F.col(column)))


def _format_percent(column: str) -> Column:
    return _or_unavailable(
        F.when(F.isnotnull(column), F.format_string("%.2f%%", column))
    )
