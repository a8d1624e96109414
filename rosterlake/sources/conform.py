"""Conform unvalidated data to a declared schema without silent data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rosterlake.functions.weeks import to_utc_ntz
from rosterlake.sources.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP

# Maps each target type to the source types that may be cast to it.
_CASTABLE_TYPES = {
    BIGINT: (NumericType, StringType),
    DOUBLE: (NumericType, StringType),
    BOOLEAN: (NumericType, StringType),
    STRING: (StringType,),
    TIMESTAMP: (DateType,),
}


class SourceError(ValueError):
    """Raised when a source cannot be read as declared."""


def conform_to_schema(df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Select the declared columns and cast them to the declared types.

    A missing column raises immediately. A value that cannot be cast fails the job that reads it,
    whether or not the session is in ANSI mode. An all-null column is valid for any type.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in source_types]
    if missing:
        raise SourceError(f"{table} lacks the columns: {', '.join(missing)}")
    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return df.select(
        *(_cast_or_fail(table, field, source_types[field.name]) for field in schema)
    )


def _cast_or_fail(table: str, field: StructField, source_type: DataType) -> Column:
    value = F.col(field.name)
    if source_type == field.dataType:
        return value
    converted = _cast_or_null(value, source_type, field.dataType)
    error_prefix = (
        f"{table}.{field.name} does not fit {field.dataType.simpleString()}: "
    )
    cast_error = F.raise_error(F.concat(F.lit(error_prefix), value.cast("string")))
    cast_failed = value.isNotNull() & converted.isNull()
    return F.when(cast_failed, cast_error).otherwise(converted).alias(field.name)


def _cast_or_null(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(source_type, TimestampType) and target_type == TIMESTAMP:
        return to_utc_ntz(value)
    if not isinstance(source_type, _CASTABLE_TYPES[target_type]):
        return F.lit(None).cast(target_type)
    converted = value.try_cast(target_type)
    if isinstance(source_type, NumericType) and target_type != DOUBLE:
        return F.when(converted.try_cast(source_type) == value, converted)
    return converted
