"""Labelled task datasets: the Parquet staging area and the exported CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The labelled dataset as it is exported; the header spells these names.
DATASET_SCHEMA = T.StructType(
    [
        T.StructField("Stage", T.StringType()),
        T.StructField("Task", T.StringType()),
        T.StructField("StartTime", T.TimestampType()),
        T.StructField("EndTime", T.TimestampType()),
        T.StructField("Duration", T.DoubleType()),
        T.StructField("Outlier", T.BooleanType()),
    ]
)

STAGED_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType())] + DATASET_SCHEMA.fields
)

# Times keep their instant and full precision through text.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches the Hadoop glob ``pattern``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop_path)
    return found is not None and len(found) > 0


def read_staged_batches(
    spark: SparkSession, staging_dir: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read every ``batchId=N`` folder under ``staging_dir``; N becomes ``batchId``.

    The batch number is discovered from the folder names by Spark's partition
    discovery, so a filter on it prunes folders. A missing or empty staging
    area gives an empty result with the full schema.
    """
    data_schema = schema or DATASET_SCHEMA
    full = T.StructType(data_schema.fields + [T.StructField("batchId", T.LongType())])
    if not path_matches(spark, f"{staging_dir}/batchId=*"):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", staging_dir).parquet(f"{staging_dir}/batchId=*")


def read_dataset_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False
) -> DataFrame:
    """Read an exported dataset with its header and an explicit schema.

    Ids stay text, so ``1.1`` and ``1.10`` remain different; no inference
    pass runs over the files. Columns are matched by the header's names, so a
    file may have them in any order and have others. ``infer=True`` reads CSV
    files of unknown layout instead, at the cost of an extra pass and of ids
    read as numbers.
    """
    reader = spark.read.option("header", "true").option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    schema = schema or DATASET_SCHEMA
    known = {field.name.lower(): field for field in schema}
    header = reader.csv(path).columns
    full = T.StructType([known.get(name.lower()) or T.StructField(name, T.StringType()) for name in header])
    return reader.schema(full).option("mode", "FAILFAST").csv(path).select(*schema.fieldNames())
