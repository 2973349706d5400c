"""Synthetic test data builders and row comparison helpers."""

import json
import random
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnworks.defaults import LOOKUP_KEYS
from tarnworks.schemas import JOB_SCHEMA, RECORD_SCHEMA
from tarnworks.sources.inputs import INPUT_SCHEMAS, get_input_path

NOON = datetime(2025, 6, 9, 12)
NAN = float("nan")
EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "a|b",
    "a/b=c",
    "kam4t7q",
    "KAM4T7Q ",
    "한글",
    "😀",
    "\uffff",
    "Z" * 40,
]


class SimulatedCrash(BaseException):
    """Simulates a killed job. No exception handler in the library catches it."""


def make_record(**values) -> dict:
    """Build a record with default timestamp and partition values. Other columns default to null."""
    return (
        dict.fromkeys(RECORD_SCHEMA.names)
        | {"ts": NOON, "par_a": "NORD", "par_b": "MRA10"}
        | values
    )


def make_edge_case_records(count: int = 300, seed: int = 1) -> list[dict]:
    """Generate records in four hours across two days.

    A third of the records share one key, and a tenth are duplicated.
    """
    rng = random.Random(seed)
    hours = [
        datetime(2025, 5, 31, 10),
        datetime(2025, 5, 31, 23),
        NOON.replace(hour=0),
        NOON,
    ]
    offsets = [
        timedelta(0),
        timedelta(seconds=3599.5),
        timedelta(minutes=25, microseconds=1),
    ]
    rows = []
    for i in range(count):
        keys = {
            "par_a": rng.choice(["NORD", "NORD", "OST", "nord "]),
            "par_b": rng.choice(["MRA10", "MRA11", "ETB25", "M", "", "é/x=1"]),
            "sort_a": rng.choice(EDGE_CASE_KEYS + [f"A{n:02d}" for n in range(20)]),
            "sort_b": rng.choice([None, "", "B1", "B2"]),
            "sort_c": rng.choice(EDGE_CASE_KEYS + [f"C{n:02d}" for n in range(40)]),
        }
        rows.append(
            make_record(
                ts=rng.choice(hours) + rng.choice(offsets),
                **(LOOKUP_KEYS if i % 3 == 0 else keys),
                id_1=f"r{i}",
                val_1=rng.choice([None, NAN, -1.5, rng.random()]),
                cnt_1=rng.choice([None, -3, 2**31 - 1, i]),
                cnt_2=rng.choice([None, -1, -10, -(2**31), 9, 10, i]),
                val_arr_2=rng.choice([None, [], [1, None, 3], [i]]),
                val_arr_3=rng.choice([None, [], [NAN, 2.0, None]]),
                yn_arr=rng.choice([None, [], ["Y", "", None]]),
            )
        )
    return rows + rows[: count // 10]


def make_job(job_number: int, ts: str, paths: Iterable[str] = (), **values) -> dict:
    """Build a pending job for table_a in database db_a with ``paths`` as its input files."""
    param = json.dumps({"files": [{"file_path": path, "size": 100} for path in paths]})
    key = {"conn_id": "db_a", "k_1": job_number, "k_2": "sender", "k_3": 1, "ts": ts}
    defaults = {"table_name": "table_a", "param": param, "status": "WAIT_SCHEDULING"}
    return dict.fromkeys(JOB_SCHEMA.names) | key | defaults | values


def update(
    update_id: int, job: dict, status: str, issued_at: datetime, batch_id=None
) -> dict:
    """Build a status update row for a job."""
    key = {name: job[name] for name in ("conn_id", "k_1", "k_2", "k_3", "ts")}
    change = {"status": status, "batch_id": batch_id, "issued_at": issued_at}
    return {"update_id": update_id} | key | change


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_file(
    path: Path, rows: Iterable[dict], schema: StructType = RECORD_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write the given input tables to ``folder`` and return its path."""
    for name, rows in tables.items():
        write_file(Path(get_input_path(str(folder), name)), rows, INPUT_SCHEMAS[name])
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Map each row's key to a tuple of its remaining values. Keys must be unique."""
    index = {}
    for row in collect_dicts(df):
        key = tuple(row.pop(column) for column in key_columns)
        assert key not in index
        index[key] = tuple(row.values())
    return {
        key[0] if len(key_columns) == 1 else key: values
        for key, values in index.items()
    }


def to_multiset(rows: DataFrame | Iterable[dict]) -> Counter:
    """Convert rows to a multiset in which NaN values compare equal."""
    row_dicts = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(repr(sorted(row.items())) for row in row_dicts)


def nulls_first(*values) -> tuple:
    """Return a nulls-first sort key matching Spark, which also compares strings by code point."""
    return tuple((value is not None, value) for value in values)
