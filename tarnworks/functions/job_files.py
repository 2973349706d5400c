"""Parse the file list in a ledger job's ``param`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON parser would otherwise accept single quotes and NaN.
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Variant fields preserve the original JSON types, which ``from_json`` would otherwise coerce.
FILE_ENTRY_SCHEMA = "struct<file_path: variant, size: variant>"


def parse_job_files() -> Column:
    """Parse ``param`` into an array of (file_path, size) structs.

    The result is null unless ``param`` is a single JSON object with a ``files`` array. Non-string
    paths and non-integer sizes become null. Variants don't allow duplicate keys, so in that case
    parsing falls back to reading the entries as strings and parsing each one separately.
    """

    def typed_field_sql(name: str, sql_type: str) -> str:
        value = f"entry.{name}"
        return f"if(schema_of_variant({value}) = '{sql_type}', try_cast({value} AS {sql_type}), NULL)"

    variant_sql = f"transform({_files_array_sql('variant')}, entry -> try_cast(entry AS {FILE_ENTRY_SCHEMA}))"
    fallback_sql = f"transform({_files_array_sql('string')}, entry -> from_json(entry, '{FILE_ENTRY_SCHEMA}'))"
    return F.expr(f"""
        transform(
            coalesce({variant_sql}, {fallback_sql}),
            entry -> named_struct(
                'file_path', {typed_field_sql("file_path", "STRING")}, 'size', {typed_field_sql("size", "BIGINT")}
            )
        )
        """)


def _files_array_sql(element_type: str) -> str:
    """Build SQL that extracts the files array if ``param`` is exactly one JSON value.

    Spark ignores trailing content after the first value. To detect it, wrap ``param`` in an array
    ending in a sentinel it can't contain (its own MD5), and require exactly those two elements.
    """
    wrapped_json = """'[' || param || ',{"mark":"' || md5(param) || '"}]'"""
    parsed = f"from_json({wrapped_json}, 'array<struct<files: array<{element_type}>, mark: string>>', {STRICT_JSON_OPTIONS})"
    is_single_value = "array_size(both) = 2 AND get(both, 1).mark = md5(param)"
    return f"transform(array({parsed}), both -> if({is_single_value}, get(both, 0).files, NULL))[0]"


def sum_file_sizes(files_column: str = "files") -> Column:
    """Sum the file sizes in a `parse_job_files` array, treating null sizes as 0."""
    return F.expr(
        f"aggregate({files_column}, 0L, (bytes, entry) -> bytes + coalesce(entry.size, 0))"
    )
