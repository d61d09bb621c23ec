"""Full sales load for franchises, whose three inputs arrive as multiple CSV files."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.errors import MissingInputError
from tillbook.jobs.sales_load import LoadResult, load_tables
from tillbook.operators import deliveries
from tillbook.operators.validation import Limits
from tillbook.sources.workspace import materialize

QUARANTINE_TABLE = "rejected_records"


def run_delivery_load(
    records: DataFrame,
    output_dir: str,
    limits: Limits,
    strict: bool = False,
    allow_absent: bool = False,
) -> LoadResult:
    """Run the full load on records from a table or folder of deliveries.

    In addition to the standard load outputs, write ``file_statuses`` and ``rejected_records``,
    which record what was rejected and why. With ``strict``, the first invalid file or record raises
    an ``InputError`` instead, before any output is written. A source with no usable file also
    raises, unless ``allow_absent`` is set in non-strict mode, which treats it as empty. Values of
    undeclared columns are preserved in ``sales_extras``, ``products_extras`` and ``stores_extras``.
    """
    start_time = time.monotonic()
    records = materialize(records, "records")
    statuses = deliveries.file_statuses(records)
    rejected = deliveries.rejected_records(records)
    if strict:
        deliveries.require_valid_files(statuses)
        deliveries.require_valid_records(rejected)
    for source in deliveries.find_missing_sources(records):
        if strict or not allow_absent:
            raise MissingInputError(f"no usable {source} file was delivered")
        missing_status = records.sparkSession.range(1).select(
            F.lit(source).alias("source"), F.lit("missing").alias("status")
        )
        statuses = statuses.unionByName(missing_status, allowMissingColumns=True)
    inputs = {
        source: deliveries.to_typed_rows(records, source)
        .drop("file_id", "record_no")
        .withColumnRenamed("extras", f"{source}_extras")
        for source in schemas.SOURCES
    }
    audit_tables = {"file_statuses": statuses, QUARANTINE_TABLE: rejected}
    return load_tables(inputs, output_dir, limits, start_time, strict, audit_tables)
