"""Input datasets, each a Parquet file or directory named ``<name>.parquet`` in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slotflow import schema

# Approximate micro-batch size when processing a backlog; no input is skipped.
BYTES_PER_BATCH = 64 * 1024**3


def stream_parquet(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Stream existing and new Parquet files from a directory or glob with an explicit schema."""
    reader = spark.readStream.schema(schema_ddl).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(path)


@dataclass(frozen=True)
class Dataset:
    """An input dataset with an explicit schema, so reads skip schema inference."""

    name: str
    columns: str

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full dataset."""
        return spark.read.schema(self.columns).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a stream. The glob is needed to support single-file datasets."""
        return stream_parquet(
            spark, f"{data_dir}/{{{self.name}}}.parquet", self.columns
        )


COUNTS = Dataset("detector_counts", schema.RAW_SCHEMA)
RELOADS = Dataset("count_reloads", schema.RELOAD_SCHEMA)
DELIVERY_LOG = Dataset("csv_files", schema.DELIVERY_LOG_SCHEMA)
DELIVERY_LINES = Dataset("csv_lines", schema.DELIVERY_LINE_SCHEMA)
FEED = Dataset("live_readings", schema.FEED_SCHEMA)
REGISTER = Dataset("lane_records", schema.REGISTER_SCHEMA)
ARRIVALS = Dataset("count_arrivals", schema.ARRIVAL_SCHEMA)
MAINTENANCE_LOG = Dataset("maintenance_log", schema.MAINTENANCE_SCHEMA)
ALL = (
    COUNTS,
    RELOADS,
    DELIVERY_LOG,
    DELIVERY_LINES,
    FEED,
    REGISTER,
    ARRIVALS,
    MAINTENANCE_LOG,
)
