"""Output locations for jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keepline.runtime import map_concurrently, new_scratch_path, get_setting
from keepline.sources.tables import overwrite_table
from keepline.sources.warehouse import Warehouse, open_warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """A data lake root directory and its associated warehouse.

    An output named ``silver`` is stored at ``<root>/silver`` unless ``spark.keepline.path.silver``
    overrides the path.
    """

    spark: SparkSession
    root: str

    @classmethod
    def configured(cls, spark: SparkSession) -> "Workspace":
        """The workspace at ``spark.keepline.root``, or else a new one in the shared folder."""
        return cls(
            spark, get_setting(spark, "root") or new_scratch_path(spark, "workspace")
        )

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that jobs publish to. Falls back to the data lake on clusters without a database."""
        return open_warehouse(self.spark, self.path("warehouse"), lake_will_do=True)

    def path(self, name: str) -> str:
        return get_setting(self.spark, f"path.{name}", f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def overwrite(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table ``name`` and read it back."""
        return overwrite_table(df, self.path(name), partition_by)

    def report(self, job: str, **reports: DataFrame) -> dict[str, DataFrame]:
        """Write a job's auxiliary reports concurrently to ``reports/<job>/<name>`` and read them back."""
        report_dir = f"{self.path('reports')}/{job}"
        logger.info("writing %s to %s", ", ".join(reports), report_dir)
        written_dfs = map_concurrently(
            self.spark,
            lambda name: overwrite_table(reports[name], f"{report_dir}/{name}"),
            reports,
        )
        return dict(zip(reports, written_dfs, strict=True))
