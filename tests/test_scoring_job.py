from datetime import datetime
from pathlib import Path

import pytest

from clickscore.operators.admission import admission_decisions
from clickscore.operators.prediction import Scorer
from clickscore.operators.validation import InvalidClicksError
from clickscore.plans import scoring, uploads
from clickscore.schema import SCORE_CLICKS_SCHEMA, UPLOADS_SCHEMA
from clickscore.sources.model_store import ModelNotFoundError
from clickscore.sources.outputs import write_predictions
from tests.samples import (
    APP_OVER_CHANNEL,
    CLUSTERS,
    MONDAY,
    SCORE_HEADER,
    read_csv_output,
    to_csv_text,
    make_df,
    sort_rows,
    rows_of,
)

CLICK_TIME = datetime(2024, 3, 10, 2, 30)
CLICKS = [
    (1, 7, 5, 1, 1, 4, CLICK_TIME),
    (1, 7, 5, 1, 1, 4, CLICK_TIME),
    (None, 7, 5, 1, 1, 4, CLICK_TIME.replace(day=17, minute=59)),
    (2, 2**40, 4, -1, 1, 4, MONDAY),
    (3, 7, None, 1, 1, 4, CLICK_TIME),
    (None,) * 7,
]
CLICKS_CSV = to_csv_text(CLICKS, SCORE_HEADER)
EXPECTED_PREDICTIONS = [(7, 5, 1, 1, 4, 6, 2, 0, 1), (2**40, 4, -1, 1, 4, 0, 0, 0, 0)]


@pytest.fixture
def deployed(store):
    store.save(CLUSTERS)
    store.save(APP_OVER_CHANNEL)
    return store


@pytest.fixture
def csv_file(tmp_path) -> str:
    (tmp_path / "clicks.csv").write_text(CLICKS_CSV)
    return str(tmp_path / "clicks.csv")


def outputs(output_dir: Path) -> dict[str, int]:
    """Return the row count of each output partition, keyed by its readable name."""
    row_counts = {
        path.name: len(read_csv_output(path)) for path in output_dir.glob("output=*")
    }
    return {
        name.removeprefix("output=").rpartition("-")[0]: count
        for name, count in row_counts.items()
    }


def test_score_files_overwrites_output_as_csv_with_header(
    spark, deployed, csv_file, tmp_path
):
    output_dir = tmp_path / "predicted"
    for _ in range(2):
        assert (
            rows_of(scoring.score_files(spark, csv_file, deployed, str(output_dir)))
            == EXPECTED_PREDICTIONS
        )
    written_rows = read_csv_output(output_dir)
    assert len(written_rows) == 2
    assert (
        ",".join(written_rows[0])
        == "ip,app,device,os,channel,weekday,hour,kmeans_feature,result"
    )


def test_keep_ids_returns_one_row_per_click(spark, deployed, csv_file, tmp_path):
    scored_df = scoring.score_files(
        spark, csv_file, deployed, str(tmp_path / "out"), keep_ids=True
    )
    results = [1, 1, 1, 0, None, None]
    expected = ((*row, result) for row, result in zip(CLICKS, results, strict=True))
    assert rows_of(scored_df) == sort_rows(expected)


def test_output_preserves_fractional_seconds(spark, deployed, tmp_path):
    clicks_df = make_df(
        spark,
        [(1, 7, 5, 1, 1, 4, CLICK_TIME.replace(microsecond=120_034))],
        SCORE_CLICKS_SCHEMA,
    )
    scored_df = scoring.score_each_click(clicks_df, Scorer.load(deployed))
    assert rows_of(write_predictions(scored_df, str(tmp_path / "out"))) == rows_of(
        scored_df
    )


def test_invalid_request_raises_before_reading_input(spark, deployed, tmp_path):
    args = spark, str(tmp_path / "absent.csv"), deployed, str(tmp_path / "out")
    with pytest.raises(ValueError, match="unknown model type"):
        scoring.score_files(*args, "lrlbfgs")
    with pytest.raises(ModelNotFoundError):
        scoring.score_files(*args, "RF")
    with pytest.raises(ValueError, match="clustering off"):
        scoring.score_files(*args, clustering=False)


@pytest.mark.parametrize("keep_ids", [False, True])
def test_strict_mode_raises_on_invalid_clicks(
    spark, deployed, csv_file, tmp_path, keep_ids
):
    output_dir = tmp_path / "out"
    with pytest.raises(InvalidClicksError, match="null_app: 1, null_ip: 1"):
        scoring.score_files(
            spark, csv_file, deployed, str(output_dir), keep_ids=keep_ids, strict=True
        )
    assert not output_dir.exists()


def test_writes_separate_output_per_model(tiny, tmp_path):
    scored_df = scoring.score_with_classifiers(
        tiny.score_clicks, tiny.store(), str(tmp_path), ["RF", "SVM"]
    )
    for name in ("RF", "SVM"):
        expected_df = scoring.score_profiles(
            tiny.score_clicks, Scorer.load(tiny.store(), name)
        )
        written_rows = sorted(
            tuple(map(int, row.values())) for row in read_csv_output(tmp_path / name)
        )
        assert (
            written_rows
            == rows_of(expected_df)
            == rows_of(scored_df.select(*expected_df.columns[:-1], name))
        )


def test_admission_reports_first_rejection_reason_and_keeps_latest_upload(spark):
    later = CLICK_TIME.replace(hour=5)
    requests = [
        (1, later, "a.csv", "RF", CLICKS_CSV),
        (2, CLICK_TIME, "a.csv", "RF", CLICKS_CSV),
        (0, later, "a.csv", "RF", f"\r\n\n{SCORE_HEADER}\r\n"),
        (3, later, "a.csv", "SVM", '"ip","app",os,device,click_time,channel'),
        (4, later, ".CSV", "RF", CLICKS_CSV),
        (5, later, None, "Bayes", CLICKS_CSV),
        (6, later, "", "RF", None),
        (7, later, "", "Bayes", ""),
        (8, later, "csv", None, CLICKS_CSV),
        (9, later, "a.csv\n", "RF", CLICKS_CSV),
        (10, later, "a.csv", None, ""),
        (11, later, "a.csv", "RF ", CLICKS_CSV),
        (12, later, "a.csv", "RF", ""),
        (13, later, "a.csv", "RF", CLICKS_CSV.replace(",os,", ", os,")),
    ]
    rejection_reasons = ["no_file"] * 2 + ["no_name"] + ["bad_extension"] * 2
    rejection_reasons += ["unknown_model"] * 2 + ["missing_columns"] * 2
    assert rows_of(admission_decisions(make_df(spark, requests, UPLOADS_SCHEMA))) == [
        (0, "accepted", "a.csv_RF_predicted.csv", 1),
        (1, "accepted", "a.csv_RF_predicted.csv", None),
        (2, "accepted", "a.csv_RF_predicted.csv", 1),
        (3, "accepted", "a.csv_SVM_predicted.csv", None),
        (4, "accepted", ".CSV_RF_predicted.csv", None),
        *(
            (upload_id, status, None, None)
            for upload_id, status in enumerate(rejection_reasons, 5)
        ),
    ]


def test_unsafe_file_names_cannot_escape_output_dir(spark, deployed, tmp_path):
    # These malicious file names are synthetic test data.
    names = [
        "../../escape.csv",
        "/abs.csv",
        "a=50%,b.csv",
        "霧.csv",
        "灯.csv",
        "x" * 400 + ".csv",
    ]
    requests = [
        (upload_id, CLICK_TIME, name, "LRlbfgs", CLICKS_CSV)
        for upload_id, name in enumerate([*names, "A.csv", "a.csv"])
    ]
    requests.append((99, CLICK_TIME, "unserved.csv", "RF", CLICKS_CSV))
    output_dir = tmp_path / "deep" / "er" / "out"
    scored_rows = rows_of(
        uploads.score_uploads(
            make_df(spark, requests, UPLOADS_SCHEMA), deployed, str(output_dir)
        )
    )

    assert scored_rows == [
        (upload_id, f"{name}_LRlbfgs_predicted.csv", *row)
        for upload_id, _, name, *_ in requests[:-1]
        for row in EXPECTED_PREDICTIONS
    ]
    assert [len(read_csv_output(path)) for path in output_dir.glob("output=*")] == [
        2
    ] * 8
    assert all(
        output_dir in path.parents for path in (tmp_path / "deep").rglob("*.csv")
    )


def test_new_upload_overwrites_only_its_partition_even_when_empty(
    spark, deployed, tmp_path
):
    first_batch = [
        (1, CLICK_TIME, "a.csv", "LRlbfgs", CLICKS_CSV),
        (2, CLICK_TIME, "b.csv", "LRlbfgs", CLICKS_CSV),
    ]
    second_batch = [(3, CLICK_TIME, "a.csv", "LRlbfgs", SCORE_HEADER)]
    for requests in (first_batch, second_batch):
        uploads.score_uploads(
            make_df(spark, requests, UPLOADS_SCHEMA), deployed, str(tmp_path / "out")
        )
    assert outputs(tmp_path / "out") == {
        "a.csv_LRlbfgs_predicted.csv": 0,
        "b.csv_LRlbfgs_predicted.csv": 2,
    }


def test_landing_folder_is_scored_per_file(spark, deployed, tmp_path):
    landing_dir = tmp_path / "landing [1]"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    files = {
        "a.csv": CLICKS_CSV,
        "_B.CSV": CLICKS_CSV,
        "c.txt": CLICKS_CSV,
        "empty.csv": "",
        "odd.csv": "x\n1\n2",
    }
    for name, text in files.items():
        (landing_dir / name).write_text(text)
    for _ in range(2):
        summary_df = uploads.score_landing_folder(
            spark, str(landing_dir), deployed, str(output_dir)
        )
        assert rows_of(summary_df) == [
            ("_B.CSV", 6, 2, 1),
            ("a.csv", 6, 2, 1),
            ("empty.csv", 0, 0, 0),
            ("odd.csv", 2, 0, 0),
        ]
        assert sorted(outputs(output_dir).values()) == [0, 0, 2, 2]
    with pytest.raises(ValueError, match="outside the landing folder"):
        uploads.score_landing_folder(
            spark, str(landing_dir), deployed, str(landing_dir / "out")
        )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (CLICKS_CSV.replace("channel", "chan"), "bad.csv has no column 'channel'"),
        (CLICKS_CSV.replace(" ", "T"), "none of the 6 data lines"),
        ("", "no file of the input has a header"),
    ],
    ids=["column", "lines", "empty"],
)
def test_invalid_input_preserves_previous_output(
    spark, deployed, csv_file, tmp_path, text, complaint
):
    output_dir = str(tmp_path / "out")
    bad_file = tmp_path / "bad.csv"
    previous_df = scoring.score_files(spark, csv_file, deployed, output_dir)
    bad_file.write_text(text)
    with pytest.raises(InvalidClicksError, match=complaint):
        scoring.score_files(spark, str(bad_file), deployed, output_dir)
    assert rows_of(previous_df) == EXPECTED_PREDICTIONS


def test_lenient_mode_accepts_iso_timestamps(spark, deployed, csv_file, tmp_path):
    Path(csv_file).write_text(CLICKS_CSV.replace(" ", "T"))
    scored_df = scoring.score_files(
        spark, csv_file, deployed, str(tmp_path / "out"), lenient=True
    )
    assert rows_of(scored_df) == EXPECTED_PREDICTIONS
