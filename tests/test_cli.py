from pathlib import Path

import pytest

from clickscore.cli import main
from clickscore.sources.scratch import get_scratch_root
from tests.samples import read_csv_output, to_csv_text, example_rows, noisy_clicks

CLICKS = noisy_clicks(300)


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "clicks").mkdir()
    (tmp_path / "clicks" / "log.csv").write_text(to_csv_text(CLICKS))
    return tmp_path


def run(folder, command: str, *extra_args: str) -> None:
    main([*(arg.replace("@", f"{folder}/") for arg in command.split()), *extra_args])


def test_train_then_score(folder, capsys):
    settings = '{"RF": {"numTrees": 3}}'
    run(folder, "train @clicks --store @m --reports @r --model RF --settings", settings)
    run(folder, "score @clicks/log.csv --store @m --model RF --output @each --keep-ids")
    run(folder, "score-folder @clicks --store @m --model RF --output @by-file")
    assert len(read_csv_output(folder / "each")) == len(CLICKS)
    assert f"|RF        |0   |{len(example_rows(CLICKS))}" in capsys.readouterr().out


def test_quarantine_and_merge(folder, capsys):
    run(folder, "quarantine @clicks --clicks @typed --quarantine @failed")
    run(folder, "merge @clicks --table @counts")
    stdout = capsys.readouterr().out
    assert (
        "bad_label" in stdout and f"|inserted   |{len(example_rows(CLICKS))}" in stdout
    )


def test_resume_and_evaluate_without_clustering_leave_no_scratch_table(
    spark, folder, capsys
):
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"), "clickscore")
    initial_paths = set(scratch_dir.glob("*"))
    run(folder, "resume @clicks --store @m --no-clustering")
    accuracy = capsys.readouterr().out.split("|trained|")[1].split("|")[1].strip()
    run(folder, "evaluate @clicks --store @m")
    assert f"|{accuracy}" in capsys.readouterr().out
    assert set(scratch_dir.glob("*")) == initial_paths


def test_watch_processes_available_files_and_stops(folder, capsys):
    run(folder, "watch @clicks --table @examples --checkpoint @progress")
    positive_count = sum(row[-1] for row in example_rows(CLICKS))
    assert f"|1            |{positive_count} " in capsys.readouterr().out


def test_import_and_list_models(folder, tiny, capsys):
    run(folder, "import-models --store @m", tiny.folder, "stopped")
    assert "|GBDT      |8           |100" in capsys.readouterr().out


def test_unknown_model_exits_with_usage_error(folder):
    with pytest.raises(SystemExit):
        run(folder, "score @clicks --store @m --model Bayes --output @out")
