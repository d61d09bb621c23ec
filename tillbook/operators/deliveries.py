"""Parse delivered CSV files, each with its own header, into DataFrames of records.

``split_records`` parses the deliveries; the rest of this module consumes its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.errors import (
    BadNumberError,
    EmptyInputError,
    MalformedRecordError,
    MissingColumnError,
    MissingInputError,
    UnassignedInputError,
)
from tillbook.functions import csv_text
from tillbook.functions.text import empty_to_null
from tillbook.session import get_parallelism

NUMBER_COLUMNS = ("quantity", "amount", "price")
BLOCK_LINES = 1_000

_FILE_ERRORS = {
    "unassigned": (
        UnassignedInputError,
        "is not named as a sales, products or stores file",
    ),
    "missing": (MissingInputError, "was not delivered"),
    "empty": (EmptyInputError, "is empty"),
    "missing_column": (MissingColumnError, "lacks a required column"),
    "malformed": (
        MalformedRecordError,
        "has an unclosed quote or a record with surplus fields",
    ),
}


def split_records(
    deliveries: DataFrame, number_columns: Sequence[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Return one row per record with its ``header``, ``fields`` and any rejection ``reason``.

    A file with no records yields one row with a null ``record_no``. Files are split into blocks
    of lines that are parsed in parallel, so one large file does not cause a straggler task.
    """
    lines = (
        _split_line_blocks(deliveries)
        .repartition(
            get_parallelism(deliveries.sparkSession), "file_id", "first_record"
        )
        .select("*", F.posexplode_outer("lines").alias("line_no", "record_text"))
        .withColumn(
            "record_no", F.col("first_record").cast("bigint") + F.col("line_no")
        )
        .drop("first_record", "lines", "line_no")
    )
    return parse_records(lines, number_columns)


def parse_records(
    lines: DataFrame, number_columns: Sequence[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Add ``fields`` and ``reason`` to rows that have a ``record_text`` and ``header_columns``."""
    text = F.col("record_text")
    numeric_cells = [_get_cell(name) for name in number_columns]
    reason = csv_text.reject_reason(
        text, F.size("fields"), F.size("header"), numeric_cells
    )
    # Wrap the split in a generator so it is evaluated once per line. Spark would inline a plain
    # expression into every downstream filter that references it.
    parsed = lines.withColumn("fields", F.explode(F.array(csv_text.split_fields(text))))
    return parsed.withColumn("reason", reason)


def header_columns(header_line: Column) -> list[Column]:
    """Build the ``header`` and ``header_readable`` columns from a file's first line."""
    return [
        csv_text.split_fields(header_line).alias("header"),
        (~csv_text.has_unclosed_quote(header_line)).alias("header_readable"),
    ]


def _split_line_blocks(deliveries: DataFrame) -> DataFrame:
    """Split files into blocks of ``lines``, each with its header and ``first_record`` number."""
    lines = F.col("lines")
    offsets = F.sequence(
        F.lit(1), F.greatest(F.size(lines) - 1, F.lit(1)), F.lit(BLOCK_LINES)
    )
    return (
        deliveries.withColumn("lines", csv_text.non_empty_lines(F.col("content")))
        .select(
            "file_id",
            "source",
            "file_name",
            lines,
            lines.isNotNull().alias("delivered"),
            *header_columns(F.get(lines, 0)),
        )
        .withColumn("first_record", F.explode(offsets))
        .withColumn("lines", F.slice(lines, F.col("first_record") + 1, BLOCK_LINES))
    )


def file_statuses(records: DataFrame) -> DataFrame:
    """Return each file's validation ``status`` and record counts.

    The status is unassigned (no matching source), missing, empty, missing_column, malformed or ok.
    """
    has_missing_column = F.lit(False)
    for source in schemas.SOURCES:
        has_missing_column |= (F.col("source") == source) & ~_has_required_columns(
            source
        )
    header_error = (
        F.when(F.col("source").isNull(), "unassigned")
        .when(~F.col("delivered"), "missing")
        .when(F.col("header").isNull(), "empty")
        .when(~F.col("header_readable"), "malformed")
        .when(has_missing_column, "missing_column")
    )
    is_malformed = F.col("reason").isin(
        csv_text.UNCLOSED_QUOTE, csv_text.TOO_MANY_FIELDS
    )
    counts = records.groupBy(
        "file_id", "source", "file_name", header_error.alias("status")
    ).agg(
        F.count("record_no").alias("records"),
        F.count_if(is_malformed).alias("malformed_records"),
    )
    record_status = F.when(F.col("malformed_records") > 0, "malformed").otherwise("ok")
    return counts.withColumn("status", F.coalesce("status", record_status))


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that cannot be loaded, with their rejection reason and raw text."""
    rejected = records.filter(F.col("reason").isNotNull())
    return rejected.select("file_id", "file_name", "record_no", "reason", "record_text")


def find_missing_sources(records: DataFrame) -> list[str]:
    """Return the sources that have no file with a usable header."""
    usable = records.agg(
        *(F.bool_or(_is_usable_for(source)) for source in schemas.SOURCES)
    ).first()
    return [source for source, found in zip(schemas.SOURCES, usable) if not found]


def require_valid_files(statuses: DataFrame) -> None:
    """Raise the matching ``InputError`` for the first file whose status is not ok."""
    invalid = statuses.filter(F.col("status") != "ok").orderBy("file_id").first()
    if invalid is not None:
        error_cls, message = _FILE_ERRORS[invalid.status]
        raise error_cls(f"{invalid.file_name} (file {invalid.file_id}) {message}")


def require_valid_records(rejected: DataFrame) -> None:
    """Raise the matching ``InputError`` for the first rejected record."""
    row = rejected.orderBy("file_id", "record_no").first()
    if row is not None:
        error_cls = (
            BadNumberError
            if row.reason == csv_text.BAD_NUMBER
            else MalformedRecordError
        )
        raise error_cls(
            f"{row.file_name}, record {row.record_no}: {row.reason} in {row.record_text!r}"
        )


def to_typed_rows(records: DataFrame, source: str) -> DataFrame:
    """Cast a source's valid records to its schema, resolving columns by header name.

    ``extras`` holds the non-null cells of all other columns as sorted (name, value) pairs, so rows
    compare equal regardless of file column order, and a missing column is equivalent to a null.
    """
    schema = schemas.SOURCES[source]
    valid_records = records.filter(
        _is_usable_for(source)
        & F.col("record_no").isNotNull()
        & F.col("reason").isNull()
    )
    typed_cols = (
        _get_cell(field.name).try_cast(field.dataType).alias(field.name)
        for field in schema
    )
    return valid_records.select(
        "file_id", "record_no", *typed_cols, _extra_fields(schema.names).alias("extras")
    )


def scan_sales(deliveries: DataFrame) -> DataFrame:
    """Parse sales files into typed rows, with ``extras`` serialized as ``note=gift;till=2``."""
    sales_files = deliveries.filter(F.col("source") == "sales")
    rows = to_typed_rows(split_records(sales_files, ("quantity", "amount")), "sales")
    pairs = F.transform(
        "extras", lambda extra: F.concat_ws("=", extra["name"], extra["value"])
    )
    return rows.withColumn("extras", empty_to_null(F.array_join(pairs, ";")))


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, ignoring the declared schema."""
    is_well_formed = F.col("record_no").isNotNull() & (
        F.col("reason").isNull() | (F.col("reason") == csv_text.BAD_NUMBER)
    )
    cells = records.filter("header_readable").select(
        "file_id",
        "fields",
        is_well_formed.alias("well_formed"),
        F.posexplode("header").alias("index", "column_name"),
    )
    cell = csv_text.cell_value(F.get("fields", F.col("index")))
    return cells.groupBy(
        "file_id", (F.col("index") + 1).alias("position"), "column_name"
    ).agg(csv_text.inferred_type(cell, F.col("well_formed")).alias("inferred_type"))


def _header_index(name: Column | str) -> Column:
    """Return the zero-based index of the first ``name`` in the header, or -1 if absent."""
    return (F.array_position("header", name) - 1).cast("int")


def _get_cell(name: str) -> Column:
    return csv_text.cell_value(F.get("fields", _header_index(name)))


def _is_usable_for(source: str) -> Column:
    return (
        (F.col("source") == source)
        & F.col("header_readable")
        & _has_required_columns(source)
    )


def _has_required_columns(source: str) -> Column:
    required = F.array(*map(F.lit, schemas.SOURCES[source].names))
    return F.size(F.array_except(required, "header")) == 0


def _extra_fields(declared_cols: Sequence[str]) -> Column:
    def to_extra_field(name: Column, index: Column) -> Column:
        is_declared = name.isin(*declared_cols) & (_header_index(name) == index)
        value = F.when(~is_declared, csv_text.cell_value(F.get("fields", index)))
        return F.when(
            value.isNotNull(), F.struct(name.alias("name"), value.alias("value"))
        )

    extras = F.sort_array(F.array_compact(F.transform("header", to_extra_field)))
    return F.when(F.size("header") > len(declared_cols), extras).otherwise(F.array())
