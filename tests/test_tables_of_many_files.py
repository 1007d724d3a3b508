"""Streaming jobs over tables that are folders of files give the rows of the same tables in one file each."""

from __future__ import annotations

import pytest

from effectlab.plans import events, monitoring
from effectlab.sources.tables import read_table


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory) -> str:
    out = tmp_path_factory.mktemp("tables")
    for name in ("exposure_log", "outcome_log", "bus_messages", "decision_feed"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return str(out)


@pytest.fixture(scope="module", autouse=True)
def one_state_partition(spark):
    """These tables are tiny, and every partition of a streaming join opens four state stores."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("query", [
    events.bus_stream_ab_test,
    monitoring.decision_sink_upsert,
    events.decode_bus_messages,
    events.dedup_stream_ab_test,
    events.file_stream_ab_test,
    events.stream_consistency_check,
    events.stream_interval_join,
])
def test_folder_of_files_streams_like_one_file(spark, sf0001, folders, query):
    one_file, many_files = (sorted(map(repr, query(spark, base).collect())) for base in (sf0001, folders))
    assert many_files and many_files == one_file
