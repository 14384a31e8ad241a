"""Tests for moving many run partition directories in parallel."""

from threading import Barrier

import pytest

from ionloom.sources import files
from ionloom.sources.output import OutputStore
from ionloom.staging import create_local_df

RUN_VERSION_SCHEMA = {"run_id": "string", "version": "int"}


def test_replaces_and_removes_many_run_partitions_without_data_loss(spark, tmp_path):
    runs = [f"run {i}" for i in range(90)]
    for version, batch in enumerate([runs, runs[30:]]):
        OutputStore(spark, str(tmp_path)).replace(
            "t",
            create_local_df(
                spark, [(run, version) for run in batch], RUN_VERSION_SCHEMA
            ),
            batch,
        )
    store = OutputStore(spark, str(tmp_path))
    store.keep_only("t", runs[:60])
    assert dict(store.read("t", RUN_VERSION_SCHEMA).collect()) == {
        run: i // 30 for i, run in enumerate(runs[:60])
    }
    assert len(list(tmp_path.glob("_replaced/t.parquet/run_id=*"))) == 60 + 30


def test_run_in_parallel_is_concurrent_and_propagates_errors():
    barrier = Barrier(4, timeout=30)

    def operation(name: str) -> None:
        barrier.wait()
        if name == "31":
            raise OSError(name)

    with pytest.raises(OSError, match="31"):
        files.run_in_parallel(operation, [str(i) for i in range(32)])
