"""Schemas and key columns for the records, job ledger, catalog and logs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(*parts: StructType, **fields: DataType) -> StructType:
    """Concatenate the schemas in ``parts`` and append the named ``fields``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


RECORD_SCHEMA = build_schema(
    ts=TIME,
    par_a=STRING,
    par_b=STRING,
    sort_a=STRING,
    sort_b=STRING,
    sort_c=STRING,
    id_1=STRING,
    val_1=DOUBLE,
    val_2=DOUBLE,
    cnt_1=INT,
    cnt_2=INT,
    val_arr_1=ArrayType(INT),
    val_arr_2=ArrayType(INT),
    val_arr_3=ArrayType(DOUBLE),
    val_arr_4=ArrayType(DOUBLE),
    yn_arr=ArrayType(STRING),
    tval_1=ArrayType(DOUBLE),
    tval_2=ArrayType(DOUBLE),
    tval_3=ArrayType(DOUBLE),
)
REQUIRED_COLUMNS = ("ts", "par_a", "par_b")
LOOKUP_COLUMNS = ("par_b", "sort_a", "sort_b", "sort_c")
IDENTITY_COLUMNS = ("ts", "par_a", *LOOKUP_COLUMNS, "id_1")

LANDING_ROW_SCHEMA = build_schema(
    build_schema(file_path=STRING, table_name=STRING, landed_at=TIME), RECORD_SCHEMA
)
LEGACY_LINE_SCHEMA = build_schema(dt=STRING, sort_b=STRING, line=STRING)

# Keys are not unique across databases, so the job key includes conn_id.
JOB_KEY = ("conn_id", "k_1", "k_2", "k_3", "ts")
OLDEST_JOB_FIRST = ("ts", "conn_id", "k_1", "k_2", "k_3")
JOB_KEY_SCHEMA = build_schema(conn_id=STRING, k_1=LONG, k_2=STRING, k_3=INT, ts=STRING)
JOB_SCHEMA = build_schema(
    JOB_KEY_SCHEMA,
    table_name=STRING,
    base_path=STRING,
    param=STRING,
    status=STRING,
    stat_desc=STRING,
    updated_at=TIME,
)
STATUS_UPDATE_SCHEMA = build_schema(
    build_schema(update_id=LONG),
    JOB_KEY_SCHEMA,
    status=STRING,
    batch_id=STRING,
    issued_at=TIME,
)

REGISTRY_SCHEMA = build_schema(
    table_name=STRING,
    table_group=STRING,
    com_num_executor=INT,
    com_max_concurrent_file_group=INT,
)
SNAPSHOT_SCHEMA = build_schema(
    snapshot_id=LONG,
    table_name=STRING,
    committed_at=TIME,
    operation=STRING,
    summary=MapType(STRING, STRING),
)
DATA_FILE_SCHEMA = build_schema(
    file_path=STRING,
    table_name=STRING,
    ts_hour=INT,
    par_a=STRING,
    record_count=LONG,
    file_size_in_bytes=LONG,
    sort_a_lower=STRING,
    sort_a_upper=STRING,
    sort_c_lower=STRING,
    sort_c_upper=STRING,
    added_snapshot_id=LONG,
    removed_snapshot_id=LONG,
)
STORAGE_OBJECT_SCHEMA = build_schema(
    file_path=STRING, table_name=STRING, size_bytes=LONG, modified_at=TIME
)

QUERY_LOG_SCHEMA = build_schema(
    query_id=LONG,
    submitted_at=TIME,
    table_name=STRING,
    ts_form=STRING,
    ts_from=TIME,
    ts_until=TIME,
    par_a_in=ArrayType(STRING),
    par_a_func=STRING,
    par_b=STRING,
    sort_a=STRING,
    sort_b=STRING,
    sort_c=STRING,
    bench_case=STRING,
    layout=STRING,
    elapsed_ms=LONG,
    cpu_ms=LONG,
    scheduled_ms=LONG,
    blocked_ms=LONG,
    physical_rows=LONG,
    physical_bytes=LONG,
    logical_bytes=LONG,
    output_rows=LONG,
)
RUN_SCHEMA = build_schema(
    run_id=LONG,
    job_kind=STRING,
    table_name=STRING,
    started_at=TIME,
    ended_at=TIME,
    setting=STRING,
    size_gb=DOUBLE,
    executors=INT,
    max_concurrent=INT,
    app_seconds=DOUBLE,
    dcu=DOUBLE,
    idle_pct=DOUBLE,
    memory_pct=DOUBLE,
    spill_bytes=LONG,
    input_bytes=LONG,
    output_bytes=LONG,
    shuffle_bytes=LONG,
    file_groups=ArrayType(
        build_schema(
            group_no=INT,
            wave=INT,
            size_bytes=LONG,
            sample_seconds=INT,
            write_seconds=INT,
        )
    ),
)
TASK_SCHEMA = build_schema(
    task_id=LONG,
    run_id=LONG,
    stage_no=INT,
    failed=BOOLEAN,
    input_rows=LONG,
    duration_ms=LONG,
    gc_ms=LONG,
)
