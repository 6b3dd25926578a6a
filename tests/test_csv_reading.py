import gzip
import random
from datetime import datetime

import pytest

from clickscore.operators.file_checks import validate_training_lines, infer_column_types
from clickscore.plans.uploads import read_landing_blocks
from clickscore.schema import TRAIN_CLICKS_SCHEMA
from clickscore.sources import csv_blocks
from clickscore.sources.click_csv import parse_clicks, parse_lines, read_clicks
from clickscore.sources.csv_files import list_files
from tests.samples import (
    TRAIN_HEADER,
    make_df,
    sort_rows,
    parse_csv_lines,
    parse_value,
    rows_of,
)

VALID_LINE = "7,1,2,3,4,2024-03-10 02:30:00,,1"

# Synthetic test files, most of them intentionally malformed.
EDGE_CASE_FILES = {
    "plain.csv": f"{TRAIN_HEADER}\n{VALID_LINE}\n{VALID_LINE}\n",
    "reordered.csv": (
        "is_attributed,click_time,channel,os,device,app,ip\n1,2024-03-01 10:00:00,4,3,2,1,7"
    ),
    "crlf and gaps.csv": f"\r\n\n{TRAIN_HEADER}\r\n\r\n{VALID_LINE}\r\n \r\n{VALID_LINE}",
    "März 霧+50%=[x].csv": f'remark,{TRAIN_HEADER}\n"a, ""b"", ü",{VALID_LINE}\n"open,{VALID_LINE}\n,{VALID_LINE},9,9',
    "twice.csv": f'ip,{TRAIN_HEADER}\n8,{VALID_LINE}\nip,{TRAIN_HEADER}\n"9"',
    "headerless.csv": f"{VALID_LINE}\n{VALID_LINE}\n",
    "header only.csv": TRAIN_HEADER,
    "blank.csv": "\n\r\n",
    "empty.csv": "",
    "marked.csv": f"\ufeff{TRAIN_HEADER}\n{VALID_LINE}\n{VALID_LINE}\n",
    "mark alone.csv": f"\ufeff\r\n{TRAIN_HEADER}\n{VALID_LINE}\n{VALID_LINE}\n",
    "cut after CR.csv": f"{TRAIN_HEADER}\r\n{VALID_LINE}\r\n{VALID_LINE}\r",
    "long header.csv": f"{'x' * 9000},{TRAIN_HEADER}\n,{VALID_LINE}\n",
    "long field.csv": f'remark,{TRAIN_HEADER}\n"{'a,""' * 20_000}",{VALID_LINE}\n',
}

EDGE_CASE_FIELDS = [
    *[
        "",
        " 1",
        "1 ",
        "+1",
        "-0",
        "007",
        "1.0",
        "1e3",
        "0x1f",
        "٣",
        "NULL",
        '"5"',
        '""',
        '"1,2"',
    ],
    *[
        "-",
        "--1",
        "-+1",
        "1-1",
        "1 1",
        ".1",
        "1.",
        "1L",
        "\t1",
        "\x7f1",
        "1\x7f",
        "1_0",
        "- 1",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *[
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
        "2024-03-05 24:00:00",
        "2024-03-05 10:00:60",
    ],
    *[
        "0000-01-01 00:00:00",
        "2024-3-5 1:02:03",
        "2024-03-05T10:00:00",
        "2024-03-05 10:00:00.5",
    ],
    *['"2024-03-05 10:00:00"', "2024-03-05", '"7', '"7"8', '7"8', "1 ", "0", "1"],
]


def random_files(count: int) -> dict[str, str]:
    rng = random.Random(5)
    files = {}
    for i in range(count):
        header = rng.sample(
            [*TRAIN_CLICKS_SCHEMA.names, "remark", "ip", "IP"], rng.randint(1, 11)
        )
        lines = [
            ",".join(rng.choices(EDGE_CASE_FIELDS, k=rng.randint(0, 12)))
            for _ in range(40)
        ]
        files[f"random {i}.csv"] = rng.choice(["\n", "\r\n"]).join(
            [",".join(header), *lines]
        )
    return files


FILES = EDGE_CASE_FILES | random_files(30)
EXPECTED_ROWS = sort_rows(
    (
        name,
        line_no,
        line,
        *(parse_value(col, fields.get(col)) for col in TRAIN_CLICKS_SCHEMA.names),
    )
    for name, text in FILES.items()
    for line_no, line, fields in parse_csv_lines(text)
)


def numbered(blocks) -> list[tuple]:
    lines = parse_lines(blocks, TRAIN_CLICKS_SCHEMA).where("line IS NOT NULL")
    return rows_of(
        lines.select("file_name", "line_no", "line", *TRAIN_CLICKS_SCHEMA.names)
    )


def make_text_blocks(spark, files: dict[str, str]):
    return csv_blocks.text_blocks(
        make_df(spark, files.items(), "file_name string, file_text string")
    )


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def test_text_column_parsing_matches_csv_module(spark, monkeypatch):
    monkeypatch.setattr(csv_blocks, "BLOCK_LINES", 7)
    assert numbered(make_text_blocks(spark, FILES)) == EXPECTED_ROWS


def listed_blocks(spark, folder, **options):
    return csv_blocks.read_file_blocks(spark, list_files(spark, str(folder)), **options)


def drop_line_numbers(rows) -> list[tuple]:
    return sort_rows((name.removeprefix("."), *values) for name, _, *values in rows)


def test_small_file_parsing_matches_csv_module(spark, folder):
    assert numbered(listed_blocks(spark, folder)) == EXPECTED_ROWS


def test_file_splits_preserve_headers_and_line_numbers(
    spark, folder, monkeypatch, configure
):
    monkeypatch.setattr(csv_blocks, "WHOLE_FILE_BYTES", 1)
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    numbered_blocks, unnumbered_blocks = (
        listed_blocks(spark, folder, numbered=flag) for flag in (True, False)
    )
    configure({"spark.sql.files.maxPartitionBytes": "999"})
    assert numbered(numbered_blocks) == EXPECTED_ROWS
    assert drop_line_numbers(numbered(unnumbered_blocks)) == drop_line_numbers(
        EXPECTED_ROWS
    )


def test_large_file_is_scanned_once(spark, folder, monkeypatch):
    monkeypatch.setattr(csv_blocks, "WHOLE_FILE_BYTES", 1)
    monkeypatch.setattr(csv_blocks, "materialise", None)
    clicks = read_clicks(spark, str(folder / "plain.csv"), TRAIN_CLICKS_SCHEMA)
    assert clicks._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    assert clicks.count() == 2


@pytest.mark.parametrize("whole_file_bytes", [1, 10_000])
def test_lenient_parsing_is_consistent_across_read_paths(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_blocks, "WHOLE_FILE_BYTES", whole_file_bytes)
    content = f"\ufeff{TRAIN_HEADER}\n 7,+1,2.0,3.5,x,2024-03-01T10:00:00,,1\r".encode()
    names = ["_a.csv", "_b.csv.gz", "c.csv", "d.csv.gz"]
    for name in names:
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
    expected_values = (7, 1, 2, None, None, datetime(2024, 3, 1, 10), None, 1)
    lenient_df = read_clicks(spark, str(tmp_path), TRAIN_CLICKS_SCHEMA, lenient=True)
    strict_df = read_clicks(spark, str(tmp_path), TRAIN_CLICKS_SCHEMA)
    assert rows_of(lenient_df) == [(name, *expected_values) for name in names]
    assert rows_of(strict_df.select("ip", "app", "click_time")) == [(None,) * 3] * 4


def test_directory_read_skips_only_metadata_and_temporary_files(spark, tmp_path):
    data_files = [".c.csv", "_b.csv", "a.csv", "day=1/d.csv"]
    for name in [
        *data_files,
        "_SUCCESS",
        ".gone.csv.crc",
        "e.csv._COPYING_",
        "_temporary/f.csv",
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{TRAIN_HEADER}\n{VALID_LINE}\n")
    clicks = read_clicks(spark, str(tmp_path), TRAIN_CLICKS_SCHEMA)
    assert rows_of(clicks.select("file_name")) == [
        (name.split("/")[-1],) for name in data_files
    ]
    assert (
        read_clicks(spark, str(tmp_path / "_b.csv"), TRAIN_CLICKS_SCHEMA).count() == 1
    )
    with pytest.raises(FileNotFoundError):
        read_clicks(spark, str(tmp_path / "absent.csv"), TRAIN_CLICKS_SCHEMA)


def test_reads_multiple_paths_into_one_dataframe(spark, folder):
    (folder / "packed.csv.gz").write_bytes(
        gzip.compress(EDGE_CASE_FILES["plain.csv"].encode())
    )
    paths = [
        str(folder / name) for name in ("plain.csv", "reordered.csv", "packed.csv.gz")
    ]
    clicks = read_clicks(spark, paths, TRAIN_CLICKS_SCHEMA)
    assert (
        rows_of(clicks.select("ip", "app", "device", "os", "channel"))
        == [(7, 1, 2, 3, 4)] * 5
    )


def test_landing_directory_includes_hidden_and_empty_files(spark, tmp_path):
    csv_names = ["a.csv", "B.CSV", "_c.csv", ".d.Csv", ".csv", "_e=1.csv", "_ü %41.csv"]
    for name in [*csv_names, "c.txt", "csv", "_f.csv.bak", "g.csv "]:
        (tmp_path / name).write_text(f"{TRAIN_HEADER}\n{VALID_LINE}\n")
    for name in ("empty.csv", "_empty.csv"):
        (tmp_path / name).touch()
    blocks = read_landing_blocks(spark, str(tmp_path))
    assert {row.file_name for row in blocks.collect()} == {
        *csv_names,
        "empty.csv",
        "_empty.csv",
    }
    clicks = parse_clicks(blocks, TRAIN_CLICKS_SCHEMA).collect()
    assert sorted(row.file_name for row in clicks) == sorted(csv_names)


@pytest.mark.parametrize("piece_bytes", [31, 700])
def test_chunked_read_of_hidden_files_returns_each_line_once(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(csv_blocks, "WHOLE_FILE_BYTES", piece_bytes)
    for name, text in FILES.items():
        (tmp_path / f".{name}").write_bytes(text.encode())
    assert drop_line_numbers(
        numbered(read_landing_blocks(spark, str(tmp_path)))
    ) == drop_line_numbers(EXPECTED_ROWS)
    expected = sort_rows((f".{name}", *values) for name, *values in EXPECTED_ROWS)
    assert numbered(listed_blocks(spark, tmp_path, numbered=True)) == expected


def test_invalid_line_reports_first_validation_error(spark):
    lines = [
        VALID_LINE,
        "",
        "7,,x",
        "7,1,x,,4",
        VALID_LINE[:-1] + "9",
        VALID_LINE.replace(",,", ",junk,"),
        "7,1,2",
    ]
    files = {"a": "\n".join([TRAIN_HEADER, *lines]), "b": "ip,device\n1,2"}
    validated_df = validate_training_lines(make_text_blocks(spark, files))
    assert rows_of(
        validated_df.select("file_name", "line_no", "column_name", "reason")
    ) == [
        ("a", 2, None, None),
        ("a", 4, "app", "missing"),
        ("a", 5, "device", "unreadable"),
        ("a", 6, "is_attributed", "bad_label"),
        ("a", 7, None, None),
        ("a", 8, "os", "missing"),
        ("b", 2, "app", "not_in_header"),
    ]


def test_schema_inference_picks_narrowest_compatible_type(spark):
    timestamp = "2024-03-05 10:00:00"
    text = f'a,b,c,d,"e,f",,a\n1,1,1.5,{timestamp},1,,x\n"-2",3000000000,{"9" * 30},,{timestamp}\n,,,{timestamp},,,,8'
    inferred_types = infer_column_types(
        make_text_blocks(spark, {"f": text, "g": "only", "h": "\n"})
    )
    assert rows_of(inferred_types) == [
        ("f", 1, "a", 2, "int"),
        ("f", 2, "b", 2, "bigint"),
        ("f", 3, "c", 2, "double"),
        ("f", 4, "d", 2, "timestamp"),
        ("f", 5, "e,f", 2, "string"),
        ("f", 6, "", 0, "string"),
        ("f", 7, "a", 1, "string"),
        ("g", 1, "only", 0, "string"),
    ]
