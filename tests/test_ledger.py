from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tarnworks.ledger import audits
from tarnworks.ledger.extract import extract_ledgers
from tarnworks.plans.bounds import RecoveryBounds
from tarnworks.schemas import (
    JOB_SCHEMA,
    REGISTRY_SCHEMA,
    SNAPSHOT_SCHEMA,
    STATUS_UPDATE_SCHEMA,
)
from tarnworks.sources.ledgers import (
    combine_sources,
    build_day_predicates,
    read_jdbc_jobs,
)
from tarnworks.sources.outputs import read_saved
from tests.rows import NOON, to_multiset, index_by_key, make_df, make_job, update

MINUTE = timedelta(minutes=1)


def test_extracted_jobs_are_tagged_with_source_database(spark, tmp_path):
    shared_job = make_job(1, "20250609100000123", stat_desc="x" * 5000)
    sources = {
        "db_a": make_df(
            spark, [shared_job, make_job(2, "20250609100000", stat_desc="")], JOB_SCHEMA
        ).drop("conn_id"),
        "db_b": make_df(spark, [shared_job], JOB_SCHEMA).drop("conn_id"),
    }
    jobs_df = extract_ledgers(spark, sources, str(tmp_path))
    actual_df = jobs_df.select(
        "conn_id", "k_1", "job_time", F.length("receipt"), "shared_key"
    )
    expected_shared = NOON.replace(hour=10, microsecond=123000), 4000, True
    assert index_by_key(actual_df, "conn_id", "k_1") == {
        ("db_a", 1): expected_shared,
        ("db_b", 1): expected_shared,
        ("db_a", 2): (None, None, False),
    }
    assert read_saved(spark, f"{tmp_path}/invalid_stamps").select("k_1").collect() == [
        (2,)
    ]


def test_rejects_source_with_mismatched_schema(spark):
    source_df = (
        make_df(spark, [], JOB_SCHEMA).drop("conn_id").withColumn("k_3", F.lit("1"))
    )
    with pytest.raises(TypeError, match="db_b .* k_3"):
        combine_sources(spark, {"db_b": source_df})


def test_builds_one_range_predicate_per_day():
    assert build_day_predicates(date(2025, 5, 31), date(2025, 6, 1)) == [
        "ts >= '20250531' AND ts < '20250601'",
        "ts >= '20250601' AND ts < '20250602'",
    ]


def test_jdbc_read_applies_ledger_schema(spark, monkeypatch):
    captured_options = {}

    def fake_jdbc(_, url, table, **options):
        captured_options.update(options)
        return make_df(spark, [make_job(1, "20250609100000000")], JOB_SCHEMA)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    # The JDBC URL and user are placeholders.
    date_range = date(2025, 6, 8), date(2025, 6, 9)
    jobs_df = read_jdbc_jobs(
        spark, "jdbc:example", "job_history", *date_range, user="reader"
    )
    assert to_multiset(combine_sources(spark, {"db_a": jobs_df})) == to_multiset(
        [make_job(1, "20250609100000000")]
    )
    assert captured_options["predicates"] == build_day_predicates(*date_range)
    assert captured_options["properties"]["user"] == "reader"
    assert "updated_at timestamp_ntz" in captured_options["properties"]["customSchema"]


def test_ownership_check_fails_when_append_and_recovery_overlap(spark):
    jobs_df = make_df(spark, [make_job(1, "20250609100000000")], JOB_SCHEMA)
    registry_df = make_df(spark, [{"table_name": "table_a"}], REGISTRY_SCHEMA)
    overlapping_bounds = RecoveryBounds("20250608", "20250610", "20250610")
    with pytest.raises(PySparkException, match="append and recovery both take"):
        audits.count_jobs_by_owner(
            jobs_df, registry_df, NOON, overlapping_bounds
        ).collect()


def test_batch_id_retention_must_exceed_recovery_range(spark):
    jobs_df = make_df(spark, [], JOB_SCHEMA)
    snapshots_df = make_df(spark, [], SNAPSHOT_SCHEMA)
    with pytest.raises(ValueError, match="longer than the recovery range"):
        audits.find_expiring_batch_ids(jobs_df, snapshots_df, NOON, timedelta(days=2))
