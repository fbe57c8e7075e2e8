"""Test the feed file parsers against the standard library's csv and json modules."""

import csv
import json
import re
from datetime import date
from decimal import Decimal

import pytest

from candlemill.plans.raw_layer import load_feed_files
from candlemill.schemas import FEED_FILES, PRICE_COLUMNS, REQUIRED_COLUMNS
from candlemill.sources.datasets import read_dataset, read_feed_folder
from candlemill.sources.feed_files import check_columns
from tests.support import collect_by_key, column, create_df, records

HEADER = ",".join(REQUIRED_COLUMNS)
LINE = "A,2025-06-02,1,2,0.5,1.5,10"
RECORD = dict(zip(REQUIRED_COLUMNS, ["A", "2025-06-02", 1, 2.25, 5e-1, 1e22, 10]))

# Synthetic file contents; many are intentionally malformed.
CSV_TEXTS = [
    None,
    "",
    "\r\n\n",
    HEADER,
    '"ticker","date","op',
    f"\n\r\n{HEADER}\r\n{LINE}\r\n\r\n{LINE}",
    f'"ticker",{HEADER[7:]},sector,close\n{LINE},"Food, ""fine""",ignored\n{LINE},"",\n',
    f'{HEADER},source\n{LINE},a 5" disk\n é ,,,,,,, \n',
    f"{HEADER}\nA,2025-06-02,+1.,.5,-2E-1,1e2,-9007199254740993.9\n",
    f"{HEADER.title()}\n{LINE}\n",
    f"{HEADER}\n{LINE}\n{LINE},surplus\n",
    f"{HEADER}\n{LINE}\nA,2025-06",
    f'{HEADER},sector\n{LINE},"cut of',
    *(
        f"{HEADER}\n{LINE[:-2]}{volume}\n"
        for volume in (" 10", "NaN", "1d", "0x1", '"1,000"')
    ),
    f"{HEADER}\n{LINE.replace('06-02', '02-30')}\n",
    f"{HEADER}\n{LINE[:-2]}0.{'9' * 20}\n",
    *(f"{HEADER}\n{LINE[:-2]}{volume}\n" for volume in ("0e50", "-.0129e3", "7e-99")),
]
JSON_TEXTS = [
    None,
    "",
    "[]",
    "[1]",
    "null",
    json.dumps(RECORD),
    json.dumps([RECORD])[:-2] + ', "x": {"a": 1, "a": 2}}]',
    json.dumps([RECORD])[:-2] + ', "sector": {"a": 1, "a": 2}}]',
    json.dumps(
        [RECORD, RECORD | {"ticker": 'é\n"', "sector": "null", "x": [{}]}], indent=2
    ),
    json.dumps([dict.fromkeys(REQUIRED_COLUMNS), RECORD | {"volume": 2**63 - 1}]),
    json.dumps([RECORD | {"volume": -7.9, "source": None}]),
    json.dumps([[RECORD]]),
    *(
        json.dumps([RECORD, element, RECORD])
        for element in (None, 1, "", "text", [], {}, True)
    ),
    json.dumps([RECORD, {"ticker": "A", "Close": 1}]),
    json.dumps([RECORD])[:-1],
    json.dumps([RECORD]) + "]",
    json.dumps([RECORD]) + ", []",
    str([RECORD]),
    *(
        json.dumps([RECORD | invalid_field])
        for invalid_field in (
            {"close": "1"},
            {"open": True},
            {"ticker": 7},
            {"date": "2025-6-2"},
        )
    ),
]


def parse_raw_records(file):
    """Return a file's (column names, records), with records set to None if parsing fails."""
    text = file["file_text"] or ""
    if file["file_format"] == "csv":
        lines = [line for line in re.split("\r?\n", text) if line]
        column_names = next(csv.reader(lines[:1]), [])
        try:
            reader = csv.reader(lines[1:], strict=True)
            rows = [list(zip(column_names, row, strict=True)) for row in reader]
        except (csv.Error, ValueError):
            return column_names, None
        has_required_columns = set(REQUIRED_COLUMNS) <= set(column_names)
        return column_names, (
            [{k: v or None for k, v in row[::-1]} for row in rows]
            if has_required_columns
            else None
        )
    try:
        objects = (
            json.loads(text, parse_float=Decimal)
            if file["file_format"] == "json"
            else None
        )
    except ValueError:
        objects = None
    if not isinstance(objects, list) or not all(
        isinstance(obj, dict) for obj in objects
    ):
        return [], None
    return [key for obj in objects for key in obj], objects


def cast_record(record, file_format):
    def parse_number(name, cast):
        if record[name] is None:
            return None
        is_quoted = file_format == "json" and isinstance(record[name], str)
        if is_quoted or set(str(record[name])) - set("0123456789+-.eE"):
            raise ValueError(name)
        return cast(Decimal(record[name]))

    string_fields = {name: record.get(name) for name in ("sector", "source")} | {
        "ticker": record["ticker"]
    }
    parsed_date = None if record["date"] is None else date.fromisoformat(record["date"])
    are_strings = all(isinstance(value, str | None) for value in string_fields.values())
    if str(parsed_date) != str(record["date"]) or not are_strings:
        raise ValueError(record)
    prices = {name: parse_number(name, float) for name in PRICE_COLUMNS}
    return (
        string_fields
        | prices
        | {"date": parsed_date, "volume": parse_number("volume", int)}
    )


def expected_records(file):
    """Return a file's typed records, or None if the file should be rejected."""
    try:
        return [
            {"file_id": file["file_id"], "record_no": record_no}
            | cast_record(record, file["file_format"])
            for record_no, record in enumerate(parse_raw_records(file)[1], start=1)
        ]
    except (ArithmeticError, KeyError, TypeError, ValueError):
        return None


@pytest.fixture(scope="module", params=["odd", "sample"])
def files(request, spark, data_root):
    if request.param == "sample":
        return read_dataset(spark, str(data_root / "sf0.1"), "feed_files")
    texts = [("csv", text) for text in CSV_TEXTS] + [
        ("json", text) for text in JSON_TEXTS
    ]
    rows = [
        {"file_id": file_id, "file_format": file_format, "file_text": text}
        for file_id, (file_format, text) in enumerate(
            [*texts, ("CSV", HEADER), (None, HEADER)]
        )
    ]
    return create_df(spark, rows, FEED_FILES)


def test_file_is_fully_loaded_or_rejected_with_reason(files, tmp_path):
    supported_files = records(files.filter("file_format in ('csv', 'json')"), "file_id")
    expected = {file["file_id"]: expected_records(file) for file in supported_files}
    accepted_df, rejected_df = load_feed_files(files, str(tmp_path))
    valid_records = [record for rows in expected.values() for record in rows or []]
    assert records(accepted_df, "file_id", "record_no") == valid_records
    assert column(rejected_df, "file_id") == [
        file_id for file_id, rows in expected.items() if rows is None
    ]
    assert all(column(rejected_df, "reason"))


def test_columns_are_checked_by_exact_name(files):
    results = collect_by_key(check_columns(files), "file_id")
    for file in records(files):
        column_names = parse_raw_records(file)[0]
        missing = [name for name in REQUIRED_COLUMNS if name not in column_names]
        expected = [file["file_id"], len(set(column_names)), missing, not missing]
        assert list(results[file["file_id"]].values()) == expected


def test_loads_feed_files_from_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "good.json").write_text(json.dumps([RECORD]))
    (landing_dir / "bad.csv").write_text(f"{HEADER}\n{LINE}\n{LINE}x\n")
    accepted_df, rejected_df = load_feed_files(
        read_feed_folder(spark, str(landing_dir)), str(tmp_path)
    )
    assert column(accepted_df, "high") == [2.25]
    assert (
        collect_by_key(rejected_df, "file_name")["bad.csv"]["reason"]
        == "record 2: invalid volume: 10x"
    )
