"""Read a directory of delivered CSV files, of any number and size, into a DataFrame of records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.text import empty_to_null
from tillbook.operators.deliveries import header_columns, parse_records
from tillbook.operators.ordering import add_row_numbers
from tillbook.sources import files
from tillbook.sources.tables import reading, require_path

_SOURCE_NAME_PATTERN = f"(?:^|/)({'|'.join(schemas.SOURCES)})[^/]*$"


def read_delivery_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV files under a directory into the format of ``deliveries.split_records``.

    The source is inferred from the case-insensitive file name prefix, as in
    ``F007/Sales_2026-01-31.CSV``, and is null if none matches. The file id is a hash of that
    relative path, so it is stable across runs. Files are read as text lines so that large files
    can be split across tasks.
    """
    require_path(spark, path)
    base_dir = (
        files.get_fs_and_path(spark, files.qualify_path(spark, path))[1]
        .toUri()
        .getPath()
    )
    text_df = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    with reading(path):
        lines_df = _numbered_lines(text_df, base_dir)
    headers_df = lines_df.filter(F.col("record_no") == 0).select(
        "file_name", *header_columns(F.col("record_text"))
    )
    # Empty files produce no lines, so add a placeholder row for every listed file.
    file_names_df = _input_files(text_df).select(_file_name("uri", base_dir))
    records_df = lines_df.filter(F.col("record_no") > 0).unionByName(
        file_names_df, allowMissingColumns=True
    )
    enriched_df = records_df.join(headers_df, "file_name", "left").withColumns(
        {
            "file_id": F.xxhash64("file_name"),
            "source": empty_to_null(
                F.regexp_extract(F.lower("file_name"), _SOURCE_NAME_PATTERN, 1)
            ),
            "delivered": F.lit(True),
        }
    )
    return parse_records(enriched_df)


def _numbered_lines(text_df: DataFrame, base_dir: str) -> DataFrame:
    """Return the non-empty lines with a zero-based ``record_no`` within each file."""
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    lines_df = text_df.select(
        _file_name("_metadata.file_path", base_dir),
        line_position.alias("place"),
        F.regexp_replace("value", r"\A\ufeff|\r\z", "").alias("record_text"),
    ).filter(F.col("record_text") != "")
    numbered_df = add_row_numbers(
        lines_df, [F.col("place")], "record_no", ["file_name"]
    )
    return numbered_df.withColumn("record_no", F.col("record_no") - 1).drop("place")


def _input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, without copying Spark's file listing to Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(uris, spark._jvm.Encoders.STRING())
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def _file_name(uri_col: str, base_dir: str) -> Column:
    path = F.regexp_replace(uri_col, "^[^:]+:(//[^/]*)?", "")
    decoded_path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded_path, F.lit(len(base_dir.rstrip("/")) + 2)).alias(
        "file_name"
    )
