"""Bronze landing zone that stores downloaded CSV files as raw text.

Each ``text/file_id=<id>/`` partition holds one file. Large files are written by multiple tasks; concatenating
the part files in name order restores the original, header first. ``manifest/`` maps ids to file names.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr, when

from keepline.runtime import create_local_dataframe
from keepline.schemas import TABLE_SCHEMAS
from keepline.sources import files
from keepline.sources.tables import overwrite_table, require_safe_overwrite


@dataclass(frozen=True)
class BronzeFolder:
    spark: SparkSession
    path: str

    def land(
        self,
        fetches_df: DataFrame,
        lines_df: DataFrame,
        source_files: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the landing zone with the given fetches and their lines, and record the source files."""
        headers_df = fetches_df.select("file_id", col("header_line").alias("line_text"))
        data_lines_df = lines_df.join(fetches_df, "file_id", "left_semi")
        # Headers have a null line_id, so they sort first.
        sorted_df = (
            data_lines_df.unionByName(headers_df, allowMissingColumns=True)
            .repartitionByRange("file_id", "line_id")
            .sortWithinPartitions("file_id", "line_id")
            .select("file_id", "line_text")
        )
        require_safe_overwrite(self.spark, f"{self.path}/text")
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("file_id").text(
            f"{self.path}/text", compression="none", lineSep="\n"
        )
        overwrite_table(fetches_df, f"{self.path}/manifest")
        files.create_json(self.spark, self._source_path, source_files)

    def holds(self, source_files: Mapping[str, str]) -> bool:
        """Return whether the last load completed and came from exactly these source files."""
        return (
            files.exists(self.spark, self._source_path)
            and files.read_json(self.spark, self._source_path) == source_files
        )

    def manifest(self) -> DataFrame:
        """Read the manifest of landed fetches."""
        return self.spark.read.schema(TABLE_SCHEMAS["extract_files"]).parquet(
            f"{self.path}/manifest"
        )

    def lines(self) -> DataFrame:
        """Return the ``file_id`` and ``line_text`` of every landed line, including headers."""
        # The text reader strips the byte order mark (BOM). Restore it so that headers match the manifest.
        header = col("header_line")
        line = col("line_text")
        bom_headers_df = (
            self.manifest()
            .filter(header.startswith("\N{BYTE ORDER MARK}"))
            .select("file_id", header)
        )
        restored_line = when(line == substr(header, lit(2)), header).otherwise(line)
        return (
            self._text()
            .join(bom_headers_df, "file_id", "left")
            .select("file_id", restored_line.alias("line_text"))
        )

    def listing(self) -> DataFrame:
        """Return each landed file's line count (excluding the header) and stored size in bytes."""
        parts_df = self._text().groupBy("file_id", "part", "file_size").count()
        sizes_df = parts_df.groupBy("file_id").agg(
            (F.sum("count") - 1).alias("n_lines"), F.sum("file_size").alias("n_bytes")
        )
        return (
            self.manifest()
            .join(sizes_df, "file_id")
            .select("file_name", "file_id", "n_lines", "n_bytes")
        )

    @property
    def _source_path(self) -> str:
        """Path of the source marker, kept under ``text/`` so that it is deleted when the next load starts."""
        return f"{self.path}/text/_source"

    def _text(self) -> DataFrame:
        text_dir = f"{self.path}/text"
        if not any(
            name.startswith("file_id=")
            for name in files.list_children(self.spark, text_dir)
        ):
            return create_local_dataframe(
                self.spark,
                [],
                "line_text string, file_id bigint, part string, file_size bigint",
            )
        text_df = self.spark.read.schema("line_text string, file_id bigint").text(
            text_dir, lineSep="\n"
        )
        return text_df.select(
            "*", col("_metadata.file_name").alias("part"), "_metadata.file_size"
        )
