"""Read and write CSV, JSON and Parquet on any Hadoop-compatible file system or object store."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, octet_length, replace, when
from pyspark.sql.types import StringType, StructField, StructType

REPORT_DECIMALS = 4
CORRUPT_RECORD_COLUMN = "_broken_record"

# RFC 4180: include a header, escape quotes by doubling them, and preserve whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MalformedCsvError(ValueError):
    """Raised when CSV records cannot be parsed into the fields defined by the header."""


def _require_closed_quotes(spark: SparkSession, path: str) -> None:
    """Reject files with an unclosed quote, which would make the parser read the rest of the file as one value."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    quotes_per_file = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.sum(quote_count).alias("quotes"))
    )
    if malformed_file := quotes_per_file.filter("quotes % 2 = 1").first():
        raise MalformedCsvError(
            f"{malformed_file.file_path} has a quote that is never closed"
        )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    optional: Collection[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read CSV permissively, matching header columns to ``schema`` by name.

    Empty fields and values that fail to cast become null. Extra columns are ignored, and only columns listed in
    ``optional`` may be missing. A record with the wrong field count keeps its raw text in ``CORRUPT_RECORD_COLUMN``
    and has all other columns set to null, since its values may be misaligned.

    By default each line is one record, so parse errors stay isolated and large files can be split across tasks. With
    ``multiline``, quoted values may contain line breaks; each file is read by one task and invalid quoting is an error.
    """
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=multiline, enforceSchema=False, columnPruning=False
    )
    if multiline:
        _require_closed_quotes(spark, path)
        reader = reader.option("unescapedQuoteHandling", "RAISE_ERROR")
    header_schema = reader.csv(path).schema
    missing_columns = [
        name
        for name in schema.names
        if name not in header_schema.names and name not in optional
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    read_schema = StructType(
        [*header_schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    typed_columns = [
        when(
            isnull(CORRUPT_RECORD_COLUMN), col(field.name).try_cast(field.dataType)
        ).alias(field.name)
        for field in schema
        if field.name in header_schema.names
    ]
    return reader.csv(
        path, read_schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    ).select(*typed_columns, CORRUPT_RECORD_COLUMN)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    optional: Collection[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with ``scan_csv``, failing fast on corrupt records before any job writes output.

    Types are inferred if no schema is given.
    """
    schema = (
        schema
        or spark.read.options(**_CSV_DIALECT)
        .csv(path, multiLine=multiline, inferSchema=True)
        .schema
    )
    records = scan_csv(spark, path, schema, optional=optional, multiline=multiline)
    # Spark disallows queries that reference only the corrupt record column.
    corrupt_count, _ = records.agg(
        count(CORRUPT_RECORD_COLUMN), count(records[0])
    ).first()
    if corrupt_count:
        raise MalformedCsvError(
            f"{path} has {corrupt_count} records with too few or too many fields, or with line breaks in them"
        )
    return records.drop(CORRUPT_RECORD_COLUMN)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header, overwriting existing output, and read it back."""
    df.write.options(**_CSV_DIALECT).csv(path, mode="overwrite")
    return (
        df.sparkSession.read.options(**_CSV_DIALECT, multiLine=True)
        .schema(df.schema)
        .csv(path)
    )


def write_json(df: DataFrame, path: str, decimals: int | None = None) -> DataFrame:
    """Write JSON Lines, overwriting existing output, and read it back."""
    if decimals is not None:
        df = df.withColumns(
            {
                name: F.round(name, decimals)
                for name, dtype in df.dtypes
                if dtype == "double"
            }
        )
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def read_files(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read a file or directory, detecting CSV by file extension and defaulting to Parquet."""
    file_system, pattern = _get_fs_and_path(spark, f"{path}/*.{{csv,csv.gz}}")
    is_csv = path.endswith((".csv", ".csv.gz")) or file_system.globStatus(pattern)
    return (
        read_csv(spark, path, schema, multiline=multiline)
        if is_csv
        else read_parquet(spark, path, schema)
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet, or return an empty DataFrame if ``path`` does not exist."""
    return (
        read_parquet(spark, path, schema)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet, overwriting existing output, and read it back."""
    df.write.parquet(path, mode="overwrite")
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Write Parquet partitioned by ``partition_column`` in a single pass over ``df`` and read it back.

    All existing output is overwritten. Filtering the returned DataFrame on ``partition_column`` triggers
    partition pruning.
    """
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_column
    )
    return read_parquet(df.sparkSession, path, df.schema).select(df.columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)
