"""Sales line aggregations by location, product, weekday and receipt."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import ranking_sort_keys, null_to_zero
from tillbook.functions.money import from_cents, to_cents
from tillbook.operators.grouping import sums_by
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ordering import (
    assign_range_slices,
    running_totals,
    top_rows_per_group,
)
from tillbook.operators.totals import (
    select_measures,
    revenue_as,
    sale_month,
    summed_measures,
    totals_by,
)
from tillbook.sources.workspace import materialize

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
RECEIPT_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_HIERARCHY = ("region", "city", "store_name")
_LEVELS = ("total", "region", "city", "store")

# The bit each dimension sets in the ``rolled_up`` grouping id when it is aggregated over.
_CUBE_BITS = {"region": 4, "category": 2, "month": 1}

# Every grouping set of the cube is a prefix of one of these sort orders.
_CUBE_ORDERS = (
    ("region", "category", "month"),
    ("category", "month"),
    ("month", "region"),
)


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Return subtotals by region, city and store, each with its share of its parent's revenue.

    Lines are pre-aggregated to one row per store, which bounds the rollup and window sizes.
    """
    depth = F.col("depth")
    subtotals = (
        totals_by(lines, *_HIERARCHY)
        .rollup(*_HIERARCHY)
        .agg(
            (len(_HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
            *summed_measures(),
        )
    )

    def get_ancestor_cents(level: int) -> Column:
        ancestor_window = Window.partitionBy(*_HIERARCHY[:level])
        return F.max(F.when(depth == level, F.col("cents"))).over(ancestor_window)

    parent_cents = F.get(
        F.array(*map(get_ancestor_cents, range(len(_HIERARCHY)))), depth - 1
    )
    return subtotals.select(
        F.get(F.array(*map(F.lit, _LEVELS)), depth).alias("level"),
        *_HIERARCHY,
        "transactions",
        "units",
        revenue_as("revenue"),
        F.try_divide("cents", parent_cents).alias("parent_share"),
    )


def revenue_cube(lines: DataFrame) -> DataFrame:
    """Return totals and exact distinct receipt counts, cubed by region, category and month.

    ``rolled_up`` is a bitmask of the dimensions aggregated over: region 4, category 2, month 1.

    A cube with a distinct count shuffles every line eight times. Flagging each receipt's first
    occurrence per grouping set makes the counts additive, so only pre-aggregated totals are cubed.
    """
    keys = tuple(_CUBE_BITS)
    projected = materialize(
        select_measures(lines, "region", "category", sale_month(), "sale_id"), "lines"
    )
    receipt_totals = sums_by(
        projected, [*keys, "sale_id"], ["sale_id"], buffers=1 + len(_CUBE_ORDERS)
    )
    flags = {
        f"first_{grouping_id}": flag
        for grouping_id, flag in sorted(_first_occurrence_flags().items())
    }
    flag_counts = (
        F.count_if(F.col(name) & F.col("sale_id").isNotNull()).alias(name)
        for name in flags
    )
    base_totals = (
        receipt_totals.withColumns(flags)
        .groupBy(*keys)
        .agg(*summed_measures(), *flag_counts)
    )
    cube = base_totals.cube(*keys).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.array(*(F.sum(name) for name in flags)).alias("receipts"),
        *summed_measures(),
    )
    receipt_count = F.get("receipts", F.col("rolled_up")).alias("receipts")
    return cube.select(
        "rolled_up",
        *keys,
        "transactions",
        receipt_count,
        "units",
        revenue_as("revenue"),
    )


def _first_occurrence_flags() -> dict[int, Column]:
    """Map each grouping id to a flag for a receipt's first row per group of that grouping set.

    A receipt has at most one row per cube cell, which bounds the window partition size.
    """
    flags: dict[int, Column] = {}
    for sort_keys in _CUBE_ORDERS:
        receipt_window = Window.partitionBy("sale_id").orderBy(*sort_keys)
        grouping_id = sum(_CUBE_BITS.values())
        is_first = F.row_number().over(receipt_window) == 1
        flags.setdefault(grouping_id, is_first)
        for name in sort_keys:
            grouping_id -= _CUBE_BITS[name]
            is_first |= ~F.lag(name).over(receipt_window).eqNullSafe(F.col(name))
            flags[grouping_id] = is_first
    return flags


def top_products_per_store(lines: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` product names by units sold for each store and month."""
    group_keys = ["store_id", "month"]
    totals = totals_by(lines, "store_id", sale_month(), "product_name")
    top_products = top_rows_per_group(
        totals, group_keys, ranking_sort_keys("units", "product_name"), top_n
    )
    return top_products.select(
        *group_keys, "position", "product_name", "units", revenue_as("revenue")
    )


def weekday_revenue(lines: DataFrame) -> DataFrame:
    """Pivot revenue by weekday for each city and category, excluding lines with a null date."""
    weekday = F.weekday("sale_date")
    cents = to_cents(F.col("total_revenue"))
    weekday_totals = (
        from_cents(null_to_zero(F.sum(F.when(weekday == index, cents)))).alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    return (
        lines.filter(F.col("sale_date").isNotNull())
        .groupBy("city", "category")
        .agg(*weekday_totals)
    )


def abc_classes(
    lines: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C.

    A product's class is determined by the cumulative revenue share of higher-ranked products.
    """
    cents = F.col("cents")
    sort_keys = ranking_sort_keys("cents", "product_id")
    product_totals = totals_by(
        lines.filter(F.col("product_id").isNotNull()), "product_id"
    ).filter(cents > 0)
    sliced = assign_range_slices(product_totals.select("product_id", cents), sort_keys)
    ranked = running_totals(
        sliced, sort_keys, {"position": F.lit(1), "cents_so_far": cents}
    )
    preceding_share = (F.col("cents_so_far") - cents) / F.col("total")
    abc_class = (
        F.when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
    )
    return ranked.select(
        "*", sliced.agg(F.sum("cents")).scalar().alias("total")
    ).select(
        "product_id",
        revenue_as("revenue"),
        "position",
        (F.col("cents_so_far") / F.col("total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def receipt_percentiles(
    lines: DataFrame, percentiles: Mapping[str, float] = RECEIPT_PERCENTILES
) -> DataFrame:
    """Return the mean line count, mean value and exact value percentiles of receipts per region.

    Spark's ``percentile`` keeps all of a group's values in one task's memory. To avoid that, this
    builds a histogram of receipt values and locates each percentile from the cumulative counts.
    """
    cents, count = F.col("cents"), F.col("count")
    projected = select_measures(
        lines.filter(F.col("sale_id").isNotNull()), "region", "sale_id"
    )
    receipts = sums_by(
        materialize(projected.drop("units"), "lines"), ["region", "sale_id"], buffers=2
    )
    histogram = receipts.groupBy("region", null_to_zero(cents).alias("cents")).agg(
        F.count("*").alias("count"), F.sum("transactions").alias("lines")
    )
    sliced = assign_range_slices(histogram, ["region", cents])
    region_counts = materialize(
        sliced.groupBy("region").agg(F.sum(count).alias("receipts")), "regions"
    )
    cumulative_histogram = running_totals(
        sliced, [cents], {"count_so_far": count}, ["region"]
    )

    def get_value_at(index: Column) -> Column:
        cumulative_count = F.col("count_so_far")
        return F.max(
            F.when(
                (cumulative_count - count <= index) & (index < cumulative_count), cents
            )
        )

    def interpolate_percentile(fraction: float) -> Column:
        index = (F.col("receipts") - 1) * fraction
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return from_cents(lower + (upper - lower) * (index - F.floor(index)))

    return (
        join_null_safe(cumulative_histogram, region_counts, ["region"])
        .groupBy("region", "receipts")
        .agg(
            (F.sum("lines") / F.col("receipts")).alias("mean_lines"),
            from_cents(F.sum(cents * count) / F.col("receipts")).alias("mean_value"),
            *(
                interpolate_percentile(fraction).alias(name)
                for name, fraction in percentiles.items()
            ),
        )
    )
