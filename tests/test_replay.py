"""Archives read as streams from different offsets, and across a restart."""

from __future__ import annotations

import duckdb
import pytest

from oracle import data_dir
from viewrank.sources.topics import kafka_options, read_archive


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def archive(request):
    return f"{data_dir(request.param)}/access_records.parquet"


def stored(archive, where="true"):
    return sorted(duckdb.sql(f'SELECT "partition", "offset", value FROM \'{archive}\' WHERE {where}').fetchall(), key=str)


def run(stream, path, folder):
    """Append what the stream gives now, and return all rows so far."""
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start(f"{folder}/out")
    query.awaitTermination()
    spark = stream.sparkSession
    return sorted(((r.partition, r.offset, None if r.value is None else bytes(r.value)) for r in spark.read.schema(stream.schema).parquet(f"{folder}/out").collect()), key=str)


def test_kafka_options():
    assert kafka_options("b:9092", "web", "g", "latest") == {"kafka.bootstrap.servers": "b:9092", "subscribe": "web", "kafka.group.id": "g", "startingOffsets": "latest"}
    assert kafka_options("b:9092", "web", starting={0: 5, 1: 7})["startingOffsets"] == '{"web": {"0": 5, "1": 7}}'
