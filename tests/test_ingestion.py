from pathlib import Path

import pytest

from clickscore.plans import ingestion
from clickscore.sources import updatable_table
from clickscore.sources.commit_log import CommitLog
from clickscore.sources.csv_blocks import text_blocks
from clickscore.sources.filesystem import FileSystem
from tests.samples import CLUSTERS, make_click, to_csv_text, make_df, rows_of

FILES_SCHEMA = "file_name string, file_text string"
INITIAL_CLICKS = [
    make_click(1),
    make_click(1),
    make_click(2),
    make_click(3, hours=50),
    make_click(4, label=9),
]
SHARDS = {
    "a.csv": to_csv_text(
        [make_click(1), make_click(5), make_click(5), make_click(6, hours=None)]
    ),
    "_b.csv": to_csv_text([make_click(5), make_click(7, hours=100)]),
    "copy of b.csv": to_csv_text([make_click(5), make_click(7, hours=100)]),
    "empty.csv": "",
}
EXPECTED_MERGED_ROWS = [(1, 3, "updated"), (2, 1, "unchanged"), (3, 1, "unchanged")]
EXPECTED_MERGED_ROWS += [(5, 4, "inserted"), (7, 2, "inserted")]


@pytest.fixture
def counts(spark, tmp_path):
    table = ingestion.ExampleCounts(spark, str(tmp_path / "counts"))
    table.start(make_df(spark, INITIAL_CLICKS))
    return table


def read_stored_counts(counts) -> list[tuple]:
    return rows_of(counts.read().select("ip", "click_count", "change_type"))


def test_merge_deduplicates_by_file_name_in_any_order(spark, counts):
    shards = list(SHARDS.items())
    for batch in (shards[1:2] * 2, shards[::-1], shards):
        counts.merge_texts(make_df(spark, batch, FILES_SCHEMA))
    counts.start(make_df(spark, INITIAL_CLICKS))
    assert read_stored_counts(counts) == EXPECTED_MERGED_ROWS


def test_merge_folder_ingests_each_file_once(counts, tmp_path):
    folder = tmp_path / "shards {new}"
    folder.mkdir()
    for name, text in SHARDS.items():
        (folder / name).write_text(text)
        counts.merge_folder(str(folder))
    counts.merge_folder(str(folder))
    assert read_stored_counts(counts) == EXPECTED_MERGED_ROWS


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, counts, monkeypatch
):
    rows_before = read_stored_counts(counts)
    files = make_df(spark, SHARDS.items(), FILES_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "append", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            counts.merge_texts(files)
    assert read_stored_counts(counts) == rows_before
    counts.merge_texts(files)
    assert read_stored_counts(counts) == EXPECTED_MERGED_ROWS


def test_merge_across_all_time_slots_does_not_rewrite_existing_files(spark, counts):
    files_before = set(counts.read().inputFiles())
    batch_df = make_df(
        spark,
        [("week.csv", to_csv_text([make_click(hours=h) for h in range(168)]))],
        FILES_SCHEMA,
    )
    counts.merge_texts(batch_df)
    files_after = set(counts.read().inputFiles())
    assert files_before < files_after
    assert spark.read.parquet(*files_after - files_before).count() == 168
    counts.merge_texts(batch_df)
    assert set(counts.read().inputFiles()) == files_after


def test_merge_fails_on_concurrent_commit_without_losing_updates(
    spark, counts, monkeypatch
):
    first_df, second_df = (
        make_df(spark, [shard], FILES_SCHEMA) for shard in list(SHARDS.items())[:2]
    )

    def inject_concurrent_merge(files):
        monkeypatch.undo()
        counts.merge_texts(second_df)
        return text_blocks(files)

    monkeypatch.setattr(ingestion, "text_blocks", inject_concurrent_merge)
    with pytest.raises(FileExistsError):
        counts.merge_texts(first_df)
    counts.merge_texts(make_df(spark, SHARDS.items(), FILES_SCHEMA))
    assert read_stored_counts(counts) == EXPECTED_MERGED_ROWS


def test_compaction_merges_only_small_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(updatable_table, "MAX_FOLDERS", 2)
    table = updatable_table.UpdatableTable(spark, f"{tmp_path}/[t]", "id int", ["id"])
    for ids in (range(50), [0, 50], [50, 51], [51], [52]):
        table.insert_new(make_df(spark, zip(ids), "id int"))
    assert rows_of(table.read()) == list(zip(range(53)))
    version, manifest = table.latest()
    assert (version, list(manifest["sizes"].values())) == (4, [50, 2, 1])
    matched_df = table.read_matching(make_df(spark, [(7,), (99,)], "id int"))
    assert "In(id, [7,99])" in matched_df._jdf.queryExecution().sparkPlan().toString()
    assert rows_of(matched_df) == [(7,)]


def test_finds_latest_commit_without_directory_listing(spark, tmp_path, monkeypatch):
    log = CommitLog(spark, str(tmp_path))
    log.append({"number": 1}, log.latest())
    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "names_in", None)
        for version in range(2, 20):
            assert log.append({"number": version}, log.latest()).version == version
    (tmp_path / "commits" / "0000000001.json").unlink()
    assert log.latest() == (19, {"number": 19})


def test_every_line_is_either_ingested_or_quarantined(spark, tmp_path):
    clicks_path = str(tmp_path / "clicks")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        blocks = text_blocks(make_df(spark, SHARDS.items(), FILES_SCHEMA))
        quarantined_df = ingestion.quarantine_lines(
            blocks, clicks_path, quarantine_path
        )
    assert rows_of(quarantined_df) == [
        ("a.csv", 5, "6,1,1,1,1,,,0", "click_time", "missing")
    ]
    assert rows_of(spark.read.parquet(clicks_path).select("ip")) == [
        (1,),
        *[(5,)] * 4,
        *[(7,)] * 2,
    ]


def test_write_examples_overwrites_existing_table(spark, tmp_path):
    path = str(tmp_path / "examples")
    ingestion.write_examples(make_df(spark, INITIAL_CLICKS), CLUSTERS, path)
    output_df = ingestion.write_examples(
        make_df(spark, [make_click(9, hours=20)]), CLUSTERS, path
    )
    assert rows_of(output_df) == [(9, 1, 1, 1, 1, 0, 20, 2, 0)]
    assert Path(path, "_SUCCESS").exists()
