"""Declared schemas of the input tables and schema-checked readers.

Tables are Parquet files in a folder, or named in Spark's catalog. Reading with a declared schema keeps types stable
(timestamps without zone, money as decimal(18,2)) and fails early when a
producer drops a column, instead of silently reading NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "locations": _schema(
        ("location_id", T.LongType()), ("location_name", T.StringType()), ("country_name", T.StringType())
    ),
    "statuses": _schema(("status_id", T.IntegerType()), ("status_name", T.StringType())),
    "tours": _schema(
        ("item_id", T.LongType()), ("location_id", T.LongType()), ("category_1", T.StringType()),
        ("category_2", T.StringType()), ("title", T.StringType()), ("is_online", T.BooleanType()),
        ("created_ts", _TS), ("first_online_ts", _TS), ("last_online_ts", _TS),
    ),
    "tour_options": _schema(
        ("option_id", T.LongType()), ("item_id", T.LongType()), ("title", T.StringType()), ("created_ts", _TS)
    ),
    "bookings": _schema(
        ("booking_id", T.LongType()), ("item_id", T.LongType()), ("option_id", T.LongType()),
        ("service_ts", _TS), ("booked_ts", _TS), ("cancelled_ts", _TS), ("qty", T.LongType()),
        ("revenue", _MONEY), ("status_id", T.IntegerType()), ("is_fraud", T.BooleanType()),
        ("updated_ts", _TS),
    ),
    "booking_changes": _schema(
        ("change_seq", T.LongType()), ("booking_id", T.LongType()), ("option_id", T.LongType()),
        ("service_ts", _TS), ("status", T.StringType()), ("qty", T.LongType()), ("price", _MONEY),
        ("cancelled_ts", _TS), ("is_fraud", T.BooleanType()), ("operation", T.StringType()),
        ("log_ts", _TS), ("created_ts", _TS), ("change_ts", _TS),
    ),
    "cancellation_requests": _schema(
        ("request_id", T.LongType()), ("booking_id", T.LongType()), ("cancelled_ts", _TS),
        ("channel", T.StringType()),
    ),
    "status_log": _schema(
        ("item_id", T.LongType()), ("is_online", T.BooleanType()), ("update_ts", _TS),
        ("user_status", T.StringType()), ("admin_status", T.StringType()), ("created_ts", _TS),
        ("first_online_ts", _TS), ("change_ts", _TS),
    ),
    "option_history": _schema(
        ("option_id", T.LongType()), ("status", T.StringType()), ("valid_from", _TS), ("valid_to", _TS)
    ),
    "slot_history": _schema(
        ("item_id", T.LongType()), ("option_id", T.LongType()), ("slot_ts", _TS),
        ("is_available", T.BooleanType()), ("vacancies", T.IntegerType()),
        ("reserved_vacancies", T.IntegerType()), ("max_vacancies", T.IntegerType()),
        ("availability_type", T.StringType()), ("unavailable_reasons", T.ArrayType(T.StringType())),
        ("bookable_until", _TS), ("is_deletion", T.BooleanType()), ("valid_from", _TS),
        ("valid_to", _TS), ("change_date", T.DateType()),
    ),
    "forecast_archive": _schema(
        ("snapshot_date", T.DateType()), ("service_date", T.DateType()), ("item_id", T.LongType()),
        ("growth_rate", T.DoubleType()), ("forecast", T.DoubleType()), ("actual", T.LongType()),
    ),
    "page_views": _schema(
        ("view_id", T.LongType()), ("item_id", T.LongType()), ("view_ts", _TS), ("visitor_id", T.LongType()),
        ("device", T.StringType()), ("locale", T.StringType()),
    ),
}


@dataclass(frozen=True)
class Catalog:
    """Tables and views named in Spark's catalog, as the input of a job instead of a folder.

    Without a ``database`` (``db``, or ``catalog.db``) names are resolved as in a query: temporary views first, then the
    current database.
    """

    database: str | None = None

    def name_of(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table


#: Where a job finds its tables: the folder with ``<table>.parquet``, or a catalog.
Source = str | Catalog


def _types_match(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    # Parquet files written without the "adjusted to UTC" flag are the same
    # wall-clock values whichever timestamp flavour the reader reports.
    stamps = (T.TimestampNTZType, T.TimestampType)
    return isinstance(declared, stamps) and isinstance(found, stamps)


def _check_columns(df: DataFrame, declared: T.StructType, where: str) -> None:
    """Raise unless ``df`` has every declared column with a compatible type."""
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise ValueError(f"{where}: declared columns missing: {missing}")
    wrong = [
        f"{f.name} ({found[f.name].simpleString()} != {f.dataType.simpleString()})"
        for f in declared.fields
        if not _types_match(f.dataType, found[f.name])
    ]
    if wrong:
        raise ValueError(f"{where}: columns with unexpected types: {wrong}")


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Load a Parquet folder or file (or JSON Lines) under a declared schema.

    The file's own schema is read from its footer (no data is scanned). Every
    declared column must be present with a compatible type, otherwise this
    raises; then the data is read with exactly the declared schema, so no
    inference happens and extra columns are not read. ``rename`` maps stored
    column names to the names used downstream.
    """
    reader = spark.read.format(fmt)
    if schema is None:
        df = reader.load(path)
    else:
        if rename:
            stored = {v: k for k, v in rename.items()}
            read_schema = T.StructType(
                [T.StructField(stored.get(f.name, f.name), f.dataType, True) for f in schema.fields]
            )
        else:
            read_schema = schema
        if fmt == "parquet":
            _check_columns(spark.read.parquet(path), read_schema, path)
        df = reader.schema(read_schema).load(path)
    if rename:
        for old, new in rename.items():
            df = df.withColumnRenamed(old, new)
    return df


def read_table(spark: SparkSession, source: Source, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from a folder or a catalog, checked against its declared schema."""
    schema = TABLE_SCHEMAS.get(name) if declared else None
    if not isinstance(source, Catalog):
        return read_dataset(spark, f"{source.rstrip('/')}/{name}.parquet", schema)
    df = spark.table(source.name_of(name))
    if schema is None:
        return df
    _check_columns(df, schema, source.name_of(name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_table(spark: SparkSession, source: Source, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files: those under the path ``source``, or those of the catalog's table."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not isinstance(source, Catalog):
        return reader.schema(TABLE_SCHEMAS[name]).parquet(source)
    df = reader.table(source.name_of(name))
    _check_columns(df, TABLE_SCHEMAS[name], source.name_of(name))
    return df
