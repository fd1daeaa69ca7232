"""File exports for dashboard tools that cannot read the warehouse."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from slotflow.errors import SlotflowError
from slotflow.schema import DATE

# Preserve nulls, empty strings, surrounding whitespace and line breaks in a CSV round trip.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# CSV exports write null as an empty field and the empty string as "". Spark only distinguishes
# them on read if nullValue is set to some other string.
_READ_OPTIONS = {"csv": {"nullValue": "\u0000"}}

_EXPORTED_FILE = re.compile(r"/export_month=[^/]+/part-[^/]+$")


def _require_only_export_files(spark: SparkSession, path: str) -> None:
    try:
        files = (
            spark.read.format("binaryFile")
            .load(path, recursiveFileLookup=True)
            .inputFiles()
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    for file in files:
        if not _EXPORTED_FILE.search(file):
            raise SlotflowError(
                f"{path} cannot be replaced: {file} is not part of an export"
            )


def export_by_month(
    df: DataFrame, output_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Export `df` to ``<output_dir>/<name>/export_month=yyyy-MM`` and return the data read back.

    Fully overwrites any previous export with the same name, including months missing from `df`.
    Raises `SlotflowError` if the target directory contains files that are not part of an export.
    """
    path = f"{output_dir}/{name}"
    _require_only_export_files(df.sparkSession, path)
    options = _FORMAT_OPTIONS.get(file_format, {})
    with_month_df = df.withColumn(
        "export_month", substring(col(DATE).cast("string"), 1, 7)
    )
    (
        with_month_df.hint("rebalance", "export_month")
        .write.format(file_format)
        .options(**options, partitionOverwriteMode="static")
        .partitionBy("export_month")
        .save(path, mode="overwrite")
    )
    reader = df.sparkSession.read.format(file_format).schema(with_month_df.schema)
    exported_df = reader.options(**options, **_READ_OPTIONS.get(file_format, {})).load(
        path
    )
    return exported_df.drop("export_month")
