"""Read a directory of CSV files, either directly or as the extract tables that the jobs take as input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from keepline.operators.cleaning import normalise_columns
from keepline.operators.ordered import running_sum, scan_groups
from keepline.runtime import checkpoint

_HTTP_OK = 200


def read_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read CSV files and normalise their column names. All columns are strings unless ``infer_schema`` is set.

    Fails on malformed lines or mismatched headers. Use ``read_as_extracts`` for files that may have them.
    """
    reader = spark.read.options(
        header=True,
        escape='"',
        mode="FAILFAST",
        enforceSchema=False,
        inferSchema=infer_schema,
    )
    return normalise_columns(reader.csv(path))


def read_as_extracts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read files as the ``extract_files`` and ``extract_lines`` tables.

    Each file is recorded as a successful fetch at its modification time. Line ids are derived from the
    cumulative line counts of the input splits, which avoids sorting the text.
    """
    split_keys = ["file_path", "file_block_start"]
    text_df = checkpoint(
        spark.read.text(path).select(
            *(
                f"_metadata.{name}"
                for name in (*split_keys, "file_name", "file_modification_time")
            ),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line_text"),
        )
    )
    splits_df = text_df.groupBy(*split_keys, "file_name", "file_modification_time").agg(
        F.min("row").alias("first_row"),
        min_by("line_text", "row").alias("first_line"),
        count("*").alias("n_lines"),
    )
    id_ranges_df = scan_groups(
        checkpoint(splits_df), [], split_keys, end=running_sum(col("n_lines"))
    )
    id_ranges_df = checkpoint(
        id_ranges_df.withColumn("first_id", col("end") - col("n_lines"))
    )

    # A file's id is the line id of its header. Spark returns file names percent-encoded.
    file_name = url_decode(replace("file_name", lit("+"), lit("%2B")))
    files_df = id_ranges_df.groupBy("file_path").agg(
        F.min("first_id").alias("file_id"),
        F.min(file_name).alias("file_name"),
        F.min(col("file_modification_time").cast("timestamp_ntz")).alias("fetched_at"),
        lit(_HTTP_OK).alias("http_status"),
        min_by("first_line", "first_id").alias("header_line"),
    )
    offsets_df = id_ranges_df.join(
        files_df.select("file_path", "file_id"), "file_path"
    ).select(
        *split_keys, "file_id", (col("first_id") - col("first_row")).alias("offset")
    )
    lines_df = text_df.join(offsets_df, split_keys).select(
        (col("row") + col("offset")).alias("line_id"), "file_id", "line_text"
    )
    return files_df.drop("file_path"), lines_df.filter(col("line_id") != col("file_id"))
