from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from clickscore.concurrency import map_concurrently
from clickscore.sources.outputs import write_predictions, write_table
from clickscore.sources.scratch import (
    ScratchTable,
    materialise,
    scratch_space,
    get_scratch_root,
)


def is_stored(rows) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in rows.inputFiles())


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_scratch_root(fake_cluster_session({}))


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    def materialise_range(num_rows: int):
        return materialise(spark.range(num_rows), "test")

    existing_df = materialise_range(1)
    with scratch_space(), ThreadPoolExecutor(1) as pool:
        scoped_dfs = [
            materialise_range(2),
            *map_concurrently(spark, materialise_range, [3]),
        ]
        other_job_df = pool.submit(materialise_range, 4).result()
        assert all(map(is_stored, scoped_dfs))
    assert [is_stored(df) for df in (existing_df, other_job_df, *scoped_dfs)] == [
        True,
        True,
        False,
        False,
    ]


def test_table_outside_scratch_space_is_marked_delete_on_exit(spark):
    table = ScratchTable(spark.range(1), "test")
    parent_dir = spark._jvm.org.apache.hadoop.fs.Path(table.path).getParent()
    fs = parent_dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    assert fs.cancelDeleteOnExit(parent_dir)


@pytest.mark.parametrize("write", [write_predictions, write_table])
def test_write_overwrites_only_previous_output(spark, tmp_path, write):
    write(spark.range(5), str(tmp_path / "out [1]"))
    assert write(spark.range(2), str(tmp_path / "out [1]")).count() == 2
    (tmp_path / "clicks.csv").write_text("ip\n")
    for existing_path in (tmp_path, tmp_path / "clicks.csv"):
        with pytest.raises(FileExistsError, match="clicks.csv"):
            write(spark.range(2), str(existing_path))
    assert (tmp_path / "clicks.csv").read_text() == "ip\n"
