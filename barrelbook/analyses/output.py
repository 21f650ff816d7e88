"""Production analyses: field shares, year-over-year changes, annual rollups and source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, negative, year

from barrelbook.functions.capacity import monthly_volume
from barrelbook.functions.numbers import percent_change, percent_of
from barrelbook.operators.keyed import full_outer_join
from barrelbook.operators.ordered import with_running_totals
from barrelbook.sources.catalog import FIELD_KEY
from barrelbook.sources.workspace import materialize


def compute_field_shares(fields: DataFrame) -> DataFrame:
    """Compute each field's yearly volume, with its rank, share and cumulative share within its territory."""
    volume = F.sum(monthly_volume(col("production_kbd"), "production_month")).cast(
        "decimal(24,3)"
    )
    yearly_totals = materialize(
        fields.filter("production_kbd > 0")
        .groupBy("territory", year("production_month").alias("year"), "field_name")
        .agg(volume.alias("produced_kbbl"))
    )
    volume_desc_order = [negative("produced_kbbl"), "field_name"]
    ranked = with_running_totals(
        yearly_totals, ["territory", "year"], volume_desc_order, ["produced_kbbl"]
    )
    total = col("total_produced_kbbl")
    return ranked.select(
        *yearly_totals.columns,
        col("position").cast("int"),
        percent_of(col("produced_kbbl"), total, 4, precision=7).alias("share_pct"),
        percent_of(col("running_produced_kbbl"), total, 4, precision=7).alias(
            "cumulative_pct"
        ),
    )


def decompose_production_change(fields: DataFrame) -> DataFrame:
    """Break down each territory's monthly year-over-year change into rising, falling, entering and exiting fields."""
    # Integer barrels per day are as exact as the decimals and several times faster to sum.
    reported = fields.filter("production_kbd IS NOT NULL").selectExpr(
        "*", "bigint(production_kbd * 1000) AS barrels"
    )
    current = reported.selectExpr(*FIELD_KEY, "production_month", "barrels AS now")
    prior_year = reported.selectExpr(
        *FIELD_KEY,
        "add_months(production_month, 12) AS production_month",
        "barrels AS before",
    )
    change_exprs = {
        "change_kbd": "coalesce(now, 0) - coalesce(before, 0)",
        "rising_kbd": "greatest(now - before, 0)",
        "falling_kbd": "greatest(before - now, 0)",
        "entered_kbd": "IF(before IS NULL, now, 0)",
        "left_kbd": "IF(now IS NULL, before, 0)",
    }
    joined = full_outer_join([current, prior_year], [*FIELD_KEY, "production_month"])
    monthly_changes = joined.groupBy("territory", "production_month").agg(
        *[
            F.expr(f"CAST(sum({expr}) * 0.001 AS decimal(20,3)) AS {name}")
            for name, expr in change_exprs.items()
        ],
        F.expr(
            "min_by(field_name, struct(now - before, field_name)) FILTER (WHERE now < before) AS biggest_faller"
        ),
        F.expr("count(now) > 0 AND count(before) > 0 AS comparable"),
    )
    return monthly_changes.filter("comparable").drop("comparable")


def compute_annual_rollup(fields: DataFrame) -> DataFrame:
    """Roll up yearly produced and lost barrels by territory and grade, with subtotals for each and a yearly total."""
    field_years = fields.groupBy(
        year("production_month").alias("year"), *FIELD_KEY, "crude_grade"
    ).agg(
        F.sum(monthly_volume(col("production_kbd"), "production_month")).alias(
            "produced"
        ),
        F.sum(monthly_volume(col("shut_in_kbd"), "production_month")).alias("lost"),
    )
    grouping_sets = [
        ["year", "territory", "crude_grade"],
        ["year", "territory"],
        ["year", "crude_grade"],
        ["year"],
    ]
    totals = field_years.groupingSets(
        grouping_sets, "year", "territory", "crude_grade"
    ).agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'territory_grade', 'territory', 'grade', 'total') AS level"
        ),
        F.expr("CAST(sum(produced) AS decimal(24,3)) AS produced_kbbl"),
        F.expr("CAST(sum(lost) AS decimal(24,3)) AS lost_kbbl"),
        count_distinct(*FIELD_KEY).alias("field_count"),
    )
    return totals.select(
        "level",
        "year",
        "territory",
        "crude_grade",
        "produced_kbbl",
        "lost_kbbl",
        "field_count",
    )


def reconcile_production(
    fields: DataFrame, production: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Reconcile field totals and self-reported production against the national series, with percentage differences."""
    grouped = fields.groupBy("territory", col("production_month").alias("month"))
    sources = [
        grouped.agg(
            F.expr("CAST(sum(production_kbd) AS decimal(20,3)) AS field_total_kbd")
        ),
        production.selectExpr(
            "territory", "production_month AS month", "production_kbd AS national_kbd"
        ),
        quotas.selectExpr(
            "territory", "quota_month AS month", "actual_kbd AS self_reported_kbd"
        ),
    ]
    national_kbd = col("national_kbd")
    return full_outer_join(sources, ["territory", "month"]).withColumns(
        {
            "field_gap_pct": percent_change(
                col("field_total_kbd"), national_kbd, precision=24
            ),
            "self_reported_gap_pct": percent_change(
                col("self_reported_kbd"), national_kbd, precision=24
            ),
        }
    )
