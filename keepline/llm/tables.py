"""Corpus table schemas, their reader, and the holdout folds excluded from training."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit
from pyspark.sql.types import StructType

from keepline.sources import files
from keepline.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
_BYTES_PER_TASK = 1 << 20
_BYTES_PER_ROW_GROUP = 128 << 20


class Fold(NamedTuple):
    """A holdout fold: documents where ``crc32(doc_id) % n_folds == remainder``.

    Ids are hashed as strings, and a null id is treated as the empty string.
    """

    remainder: int
    n_folds: int

    @property
    def held_out(self) -> Column:
        return (
            crc32(coalesce(col("doc_id").cast("string"), lit(""))) % self.n_folds
            == self.remainder
        )

    def others(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.held_out)


LANGUAGE_MODEL_FOLD = Fold(1, 5)
TOXICITY_FOLD = Fold(2, 4)
QUALITY_FOLD = Fold(0, 5)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` and conform it to its declared schema, including integer widths.

    A single file too small for Spark to split is repartitioned to increase parallelism.
    """
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path).to(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    n_bytes = files.size_in_bytes(spark, path) if files.is_file(spark, path) else 0
    if _BYTES_PER_TASK < n_bytes < _BYTES_PER_ROW_GROUP:
        return df.repartition(
            min(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK + 1)
        )
    return df
