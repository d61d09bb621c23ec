"""Business rules for sales and products. Validation flags and repairs rows but never drops them."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import UnreadableDateError
from tillbook.functions.columns import nan_to_null, null_to_zero
from tillbook.functions.dates import POS_DATE_FORMATS, parse_day, parse_pos_date
from tillbook.operators.catalog import list_prices
from tillbook.operators.joins import join_null_safe


@dataclass(frozen=True)
class Limits:
    """Validation thresholds for sales. A value exactly at a limit is valid."""

    max_amount: float = 500_000
    max_quantity: float = 10_000
    min_quantity: float = 0
    run_date: datetime.date = field(default_factory=datetime.date.today)


@dataclass(frozen=True, eq=False)
class Rule:
    """A condition that identifies invalid rows, and the action the load takes on them."""

    name: str
    condition: Column
    action: str = "flagged"

    @property
    def broken(self) -> Column:
        """Whether a row violates the rule. A null value is never a violation."""
        return F.coalesce(self.condition, F.lit(False))


def sales_rules(limits: Limits, today: Column | None = None) -> list[Rule]:
    """Return the rules for unrepaired, NaN-free sales rows. ``today`` overrides the run date."""
    today = F.lit(limits.run_date) if today is None else today
    return [
        Rule("negative_quantity", F.col("quantity") < limits.min_quantity, "corrected"),
        Rule("amount_outlier", F.col("amount") > limits.max_amount),
        Rule("large_quantity", F.col("quantity") > limits.max_quantity),
        Rule("future_date", parse_day(F.col("sale_date")) > today),
    ]


def price_rule() -> Rule:
    """Return the only product rule. Violating products still sell, at zero or negative revenue."""
    return Rule("nonpositive_price", F.col("price") <= 0)


def rules_by_source(limits: Limits) -> dict[str, list[Rule]]:
    """Return the rules for each input source. Stores have none."""
    return {"sales": sales_rules(limits), "products": [price_rule()]}


def repair_sales(
    sales: DataFrame, min_quantity: float = Limits.min_quantity
) -> DataFrame:
    """Set quantities below the minimum to 0 and parse dates; NaN and invalid dates become null."""
    quantity = F.col("quantity")
    return nan_to_null(sales).withColumns(
        {
            "quantity": F.when(quantity < min_quantity, 0.0).otherwise(quantity),
            "sale_date": parse_day(F.col("sale_date")),
        }
    )


def validate_sales(sales: DataFrame, limits: Limits) -> DataFrame:
    """Return the repaired sales with one flag per rule, evaluated on the original values."""
    flags = {rule.name: rule.broken for rule in sales_rules(limits)}
    return repair_sales(nan_to_null(sales).withColumns(flags), limits.min_quantity)


def rule_counts(rules: Sequence[Rule]) -> Column:
    """Count violations of all rules in one aggregate, as an array of (rule, action, n_rows)."""
    counts = (
        F.struct(F.lit(rule.name), F.lit(rule.action), F.count_if(rule.broken))
        for rule in rules
    )
    return F.array(*counts).cast(
        "array<struct<rule: string, action: string, n_rows: bigint>>"
    )


def rule_violations(counts: DataFrame) -> DataFrame:
    """Explode rows of ``source`` and ``rule_counts`` into one warning per violated rule."""
    return counts.select("source", F.inline("rule_counts")).filter(F.col("n_rows") > 0)


def validation_report(
    sales: DataFrame, products: DataFrame, limits: Limits
) -> DataFrame:
    """Report the violated rules and their row counts, scanning each raw input once."""
    rules = rules_by_source(limits)

    def count_violations(source: str, df: DataFrame) -> DataFrame:
        return nan_to_null(df).agg(
            F.lit(source).alias("source"),
            rule_counts(rules[source]).alias("rule_counts"),
        )

    return rule_violations(
        count_violations("sales", sales).unionByName(
            count_violations("products", products)
        )
    )


def amount_outliers(
    sales: DataFrame, products: DataFrame, max_amount: float = Limits.max_amount
) -> DataFrame:
    """Return the raw sales above ``max_amount``, joined with their product's ``list_price``."""
    outliers = nan_to_null(
        sales.filter((F.col("amount") > max_amount) & ~F.isnan("amount"))
    )
    return join_null_safe(outliers, list_prices(products), ["product_id"])


def nonpositive_prices(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return catalog rows priced at zero or less, with the count of affected ``sales_rows``."""
    invalid_products = products.filter(price_rule().condition)
    affected_sales = join_null_safe(
        sales, invalid_products, ["product_id"], "left_semi"
    )
    counts = affected_sales.groupBy("product_id").agg(F.count("*").alias("sales_rows"))
    with_counts = join_null_safe(invalid_products, counts, ["product_id"])
    return with_counts.withColumn("sales_rows", null_to_zero("sales_rows"))


def has_unparseable_date() -> Column:
    """Return a predicate for unrepaired sales whose non-null date string parses to null."""
    date_text = F.col("sale_date")
    return date_text.isNotNull() & parse_day(date_text).isNull()


def find_unparseable_dates(sales: DataFrame) -> DataFrame:
    """Return each date string that fails strict parsing, with its row and store counts."""
    return (
        sales.filter(has_unparseable_date())
        .groupBy(F.col("sale_date").alias("date_text"))
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("store_id").alias("n_stores")
        )
    )


def parse_dates_strict(sales: DataFrame) -> DataFrame:
    """Parse ``sale_date`` as a date, raising ``UnreadableDateError`` on any unparseable value."""
    most_common = (
        find_unparseable_dates(sales).orderBy(F.desc("n_rows"), "date_text").first()
    )
    if most_common is not None:
        raise UnreadableDateError(
            f"sale_date {most_common.date_text!r} in {most_common.n_rows} row(s) is not yyyy-MM-dd"
        )
    return sales.withColumn("sale_date", parse_day(F.col("sale_date")))


def rewrite_dates(sales: DataFrame, date_format: str) -> DataFrame:
    """Normalize dates matching a Spark datetime pattern to ISO format, leaving others unchanged."""
    iso_date = F.try_to_date("sale_date", date_format).cast("string")
    return sales.withColumn("sale_date", F.coalesce(iso_date, "sale_date"))


def recover_sale_days(sales: DataFrame) -> DataFrame:
    """Add ``sale_day``, parsed from any known POS format, and the detected ``date_format``."""
    date_text = F.col("sale_date")
    dates = {name: parse_pos_date(date_text, name) for name in POS_DATE_FORMATS}
    matched = (F.when(date.isNotNull(), name) for name, date in dates.items())
    fallback = F.when(date_text.isNull(), "missing").otherwise("unreadable")
    return sales.withColumns(
        {
            "date_format": F.coalesce(*matched, fallback),
            "sale_day": F.coalesce(*dates.values()),
        }
    )


def date_format_counts(sales: DataFrame) -> DataFrame:
    """Count rows per date format and parsed day. Each distinct string is parsed only once."""
    date_counts = sales.groupBy("sale_date").agg(F.count("*").alias("n_rows"))
    parsed = recover_sale_days(date_counts)
    return parsed.groupBy("date_format", "sale_day").agg(
        F.sum("n_rows").alias("n_rows")
    )
