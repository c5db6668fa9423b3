"""Schema check of a staged table against its schema contract.

The stored schema is metadata: it is read from the table's footer on the
driver (a few rows, one per column), turned into a small DataFrame, and
compared with the contract table by joins, so the same rules work for any
table and contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelwise.config import LINEAGE
from channelwise.sources.staging import read_schema_contract, read_stored, table_path

DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_nullable", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)


def type_name(dt: T.DataType) -> str:
    """The type name the schema check reports for a Spark type."""
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return "varchar"
    if isinstance(dt, T.LongType):
        return "bigint"
    if isinstance(dt, T.IntegerType):
        return "int"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    if isinstance(dt, T.DateType):
        return "date"
    if isinstance(dt, T.DecimalType):
        return "decimal"
    if isinstance(dt, T.DoubleType):
        return "double"
    return dt.simpleString()


def _required_columns(spark: SparkSession, path: str) -> set[str]:
    """Columns that the table's Parquet footer declares required.

    Spark reads every file column as nullable, so the declared nullability is
    taken from a footer, through the cluster's own file system.  A footer that
    cannot be read is an error.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    first = sorted(spark.read.parquet(path).inputFiles())[0]
    where = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(first))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(where, conf))
    try:
        fields = reader.getFooter().getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if str(f.getRepetition()) == "REQUIRED"}
    finally:
        reader.close()


def describe_frame(spark: SparkSession, df: DataFrame, required: set[str] | None = None) -> DataFrame:
    """``(column_name, data_type, is_nullable, ordinal)`` for each column of ``df``."""
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        nullable = f.nullable if required is None else f.name not in required
        rows.append((f.name, type_name(f.dataType), "YES" if nullable else "NO", i))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def describe_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The stored schema of table ``name`` under ``base``."""
    return describe_frame(spark, read_stored(spark, base, name), _required_columns(spark, table_path(base, name)))


def _business(described: DataFrame, lineage=LINEAGE) -> DataFrame:
    return described.filter(~F.col("column_name").isin(*lineage))


def missing_columns_frame(described: DataFrame, contract: DataFrame) -> DataFrame:
    """Contract columns the table lacks: ``Missing column: {name}``."""
    present = _business(described).select("column_name")
    return contract.join(present, "column_name", "left_anti").select(
        F.lit("schema").alias("stage"),
        F.concat(F.lit("Missing column: "), F.col("column_name")).alias("issue"),
        F.col("ordinal").cast("int").alias("ordinal"),
    )


def _matched(described: DataFrame, contract: DataFrame) -> DataFrame:
    d = _business(described).select(
        "column_name",
        F.col("data_type").alias("actual_type"),
        F.col("is_nullable").alias("actual_nullable"),
    )
    return contract.join(d, "column_name", "inner")


def type_mismatch_frame(described: DataFrame, contract: DataFrame) -> DataFrame:
    """Contract columns stored with another type."""
    m = _matched(described, contract)
    return m.filter(~F.col("data_type").eqNullSafe(F.col("actual_type"))).select(
        F.lit("schema").alias("stage"),
        F.format_string(
            "%s: expected type '%s', found '%s'",
            F.col("column_name"),
            F.col("data_type"),
            F.col("actual_type"),
        ).alias("issue"),
        F.col("ordinal").cast("int").alias("ordinal"),
    )


def nullability_mismatch_frame(described: DataFrame, contract: DataFrame) -> DataFrame:
    """Contract columns whose stored nullability differs, in either direction."""
    m = _matched(described, contract)
    return m.filter(~F.col("is_nullable").eqNullSafe(F.col("actual_nullable"))).select(
        F.lit("schema").alias("stage"),
        F.format_string(
            "%s: expected nullable='%s', found '%s'",
            F.col("column_name"),
            F.col("is_nullable"),
            F.col("actual_nullable"),
        ).alias("issue"),
        F.col("ordinal").cast("int").alias("ordinal"),
    )


def unexpected_columns_frame(described: DataFrame, contract: DataFrame) -> DataFrame:
    """Table columns (lineage aside) the contract does not list."""
    return (
        _business(described)
        .join(contract.select("column_name"), "column_name", "left_anti")
        .select(
            F.lit("schema").alias("stage"),
            F.concat(F.lit("Unexpected column found: "), F.col("column_name")).alias("issue"),
            F.col("ordinal").cast("int").alias("position"),
        )
    )


# --------------------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return describe_table(spark, data_dir, "staging_orders"), read_schema_contract(spark, data_dir)


def describe_staging_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the staged orders table with type names and nullability."""
    return describe_table(spark, data_dir, "staging_orders")


def qa_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract columns absent from the staged orders."""
    return missing_columns_frame(*_inputs(spark, data_dir))


def qa_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract columns whose stored type differs from the expected type."""
    return type_mismatch_frame(*_inputs(spark, data_dir))


def qa_nullability_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract columns whose stored nullability differs from the expected one."""
    return nullability_mismatch_frame(*_inputs(spark, data_dir))


def qa_unexpected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged columns the contract does not list."""
    return unexpected_columns_frame(*_inputs(spark, data_dir))
