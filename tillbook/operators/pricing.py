"""Price history and point-in-time pricing from the catalogue change log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import nan_to_null
from tillbook.functions.dates import first_whole_day
from tillbook.functions.money import from_cents, to_cents
from tillbook.operators.catalog import list_prices
from tillbook.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    repartition_by_slice,
)


def price_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's listed price; ``valid_to`` is exclusive.

    Updates may be heavily skewed towards one product, so no window spans all of a product's
    updates. Validity periods are computed within slices of the time-ordered log, then merged
    across slices using one summary row per product and slice.
    """
    states = repartition_by_slice(
        assign_range_slices(
            _latest_state_per_timestamp(updates), ["product_id", "changed_at"]
        )
    )
    slice_window = Window.partitionBy("product_id", SLICE_COLUMN).orderBy("changed_at")
    prev_state = F.lag("state").over(slice_window)
    period_starts = states.withColumns(
        {
            "first_in_slice": prev_state.isNull(),
            "unchanged": prev_state.eqNullSafe(F.col("state")),
        }
    ).filter(~F.col("unchanged"))

    is_listed = F.col("state.listed")
    periods = period_starts.withColumns(
        {
            "listed_so_far": F.count_if(is_listed).over(slice_window),
            "next_start": F.lead("changed_at").over(slice_window),
        }
    )
    return (
        periods.join(_slice_boundaries(period_starts), ["product_id", SLICE_COLUMN])
        .filter(is_listed & ~(F.col("first_in_slice") & F.col("continues")))
        .select(
            "product_id",
            (F.col("version_offset") + F.col("listed_so_far"))
            .cast("int")
            .alias("version"),
            "state.price",
            F.col("changed_at").alias("valid_from"),
            F.coalesce("next_start", "start_after_slice").alias("valid_to"),
        )
    )


def _latest_state_per_timestamp(updates: DataFrame) -> DataFrame:
    """Return each product's state per timestamp, breaking ties by highest ``update_id``."""
    is_listed = ~F.col("is_deleted")
    return (
        nan_to_null(updates)
        .groupBy("product_id", "changed_at")
        .agg(
            F.struct(
                F.max_by(is_listed, "update_id").alias("listed"),
                F.max_by(F.when(is_listed, F.col("price")), "update_id").alias("price"),
            ).alias("state")
        )
    )


def _slice_boundaries(period_starts: DataFrame) -> DataFrame:
    """Compute the metadata needed to merge a product's periods across slices.

    For each slice, return whether its first period ``continues`` an earlier one, its version
    offset, and the start of the first new period after the slice.
    """
    summaries = period_starts.groupBy("product_id", SLICE_COLUMN).agg(
        F.min_by("state", "changed_at").alias("first_state"),
        F.max_by("state", "changed_at").alias("last_state"),
        F.min("changed_at").alias("first_start"),
        F.min(F.when(~F.col("first_in_slice"), F.col("changed_at"))).alias(
            "second_start"
        ),
        F.count_if("state.listed").alias("listed"),
    )
    asc_window = Window.partitionBy("product_id").orderBy(SLICE_COLUMN)
    desc_window = Window.partitionBy("product_id").orderBy(F.desc(SLICE_COLUMN))
    later_slices_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = F.col("continues")
    new_version_count = F.col("listed") - (
        is_continuation & F.col("first_state.listed")
    ).cast("int")
    new_start = F.when(is_continuation, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    return summaries.withColumn(
        "continues",
        F.lag("last_state").over(asc_window).eqNullSafe(F.col("first_state")),
    ).select(
        "product_id",
        SLICE_COLUMN,
        is_continuation,
        (F.sum(new_version_count).over(asc_window) - F.col("listed")).alias(
            "version_offset"
        ),
        F.min(new_start).over(later_slices_window).alias("start_after_slice"),
    )


def revenue_at_sale_price(
    sales: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute revenue per product, pricing cleaned sales as of the start of the sale day (UTC).

    Undated sales and sales before the first price change use the catalogue price. To avoid joining
    each sale to all of its product's changes, both are aggregated by day and unioned into one
    timeline per product, and the price is forward-filled. A timeline has one sales row per day
    and integer quantity, regardless of sales volume.
    """
    daily_sales = (
        sales.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", F.col("sale_date").alias("day"), "quantity")
        .agg(F.count("*").alias("sales"))
    )
    price_changes = (
        nan_to_null(updates)
        .filter(~F.col("is_deleted") & F.col("price").isNotNull())
        .groupBy("product_id", first_whole_day("changed_at").alias("day"))
        .agg(F.max_by("price", F.struct("changed_at", "update_id")).alias("new_price"))
    )
    sale_count = F.col("sales")
    new_price = F.col("new_price")
    fill_window = (
        Window.partitionBy("product_id")
        .orderBy(F.asc_nulls_first("day"), sale_count.isNotNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_cents = to_cents(F.col("quantity") * F.coalesce(new_price, "list_price"))
    return (
        daily_sales.unionByName(price_changes, allowMissingColumns=True)
        .withColumn("new_price", F.last(new_price, ignorenulls=True).over(fill_window))
        .filter(sale_count.isNotNull())
        .join(list_prices(products), "product_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum(sale_count).alias("transactions"),
            F.sum(F.when(new_price.isNotNull(), sale_count).otherwise(0)).alias(
                "repriced"
            ),
            from_cents(F.sum(line_cents * sale_count)).alias("revenue"),
        )
    )
