"""Readers for the legacy text and ORC tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tarnworks.functions.records import rejection_reason
from tarnworks.schemas import (
    DOUBLE,
    INT,
    LEGACY_LINE_SCHEMA,
    RECORD_SCHEMA,
    STRING,
    TIME,
    build_schema,
)
from tarnworks.sources.paths import load

# Each line contains every record column except sort_b, which is a partition column.
LINE_FIELDS = [field for field in RECORD_SCHEMA if field.name != "sort_b"]

# The text table's null marker and the expected format for each data type.
NULL_MARKER_SQL = r"r'\N'"
VALUE_PATTERNS = {
    INT: r"-?\d+",
    DOUBLE: r"-?\d+(\.\d+)?",
    TIME: r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}",
}


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a text table partitioned by ``dt`` and ``sort_b``."""
    schema = build_schema(line=STRING, dt=STRING, sort_b=STRING)
    return load(spark, [path], schema, "text").select(*LEGACY_LINE_SCHEMA.names)


def read_orc_table(spark: SparkSession, path: str) -> DataFrame:
    """Read records from an ORC table partitioned by ``dt``."""
    return load(spark, [path], build_schema(RECORD_SCHEMA, dt=STRING), "orc")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into record columns, adding a rejection ``reason`` for invalid lines.

    Fields are validated here because Spark's CSV reader doesn't support arrays and parses numbers
    too leniently.
    """
    field_exprs = [f"get(fields, {index})" for index in range(len(LINE_FIELDS))]
    value_exprs = [
        f"{_parse_value_sql(expr, f.dataType)} AS {f.name}"
        for expr, f in zip(field_exprs, LINE_FIELDS)
    ]
    field_checks = [
        f"WHEN {_is_invalid_sql(expr, field.dataType)} THEN 'bad {field.name}'"
        for expr, field in zip(field_exprs, LINE_FIELDS)
    ]
    count_check = (
        f"WHEN size(fields) != {len(LINE_FIELDS)} THEN size(fields) || ' fields'"
    )
    parsed = lines.selectExpr("*", "split(line, ',') AS fields").selectExpr(
        *lines.columns,
        *value_exprs,
        f"CASE {count_check} {' '.join(field_checks)} END AS reason",
    )
    return parsed.withColumn("reason", F.coalesce("reason", rejection_reason()))


def _parse_value_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that parses ``expr`` as ``dtype``. Validate separately with `_is_invalid_sql`."""
    if dtype == STRING:
        return f"if({expr} = {NULL_MARKER_SQL}, NULL, {expr})"
    if not isinstance(dtype, ArrayType):
        return f"try_cast({expr} AS {dtype.simpleString()})"
    if dtype.elementType == STRING:
        array_sql = (
            f"transform(split({expr}, ';'), each -> {_parse_value_sql('each', STRING)})"
        )
    else:
        array_sql = f"try_cast(split({expr}, ';') AS {dtype.simpleString()})"
    return f"CASE {expr} WHEN {NULL_MARKER_SQL} THEN NULL WHEN '' THEN array() ELSE {array_sql} END"


def _is_invalid_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that is true if ``expr`` is neither the null marker nor a valid ``dtype`` value."""
    if dtype in (STRING, ArrayType(STRING)):
        return "false"
    if not isinstance(dtype, ArrayType):
        is_malformed = rf"{expr} NOT RLIKE r'\A{VALUE_PATTERNS[dtype]}\z'"
        return f"{expr} != {NULL_MARKER_SQL} AND ({is_malformed} OR {_parse_value_sql(expr, dtype)} IS NULL)"
    # The possessive quantifier avoids a regex stack overflow on long arrays.
    element_pattern = rf"(\\N|{VALUE_PATTERNS[dtype.elementType]})"
    is_malformed = (
        rf"{expr} NOT RLIKE r'\A({element_pattern}(;{element_pattern})*+)?\z'"
    )
    if dtype.elementType != INT:
        return is_malformed
    has_overflow = f"exists(split({expr}, ';'), each -> {_is_invalid_sql('each', INT)})"
    return rf"{is_malformed} OR ({expr} RLIKE r'\d{{10}}' AND {has_overflow})"
