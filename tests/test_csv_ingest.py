"""Raw CSV ingestion: parsing, loading into the lake, appending by name and the end-to-end batch pipeline."""

import csv
import io
import random

import pytest

from commentmill import schemas
from commentmill.jobs.datasets import folder_to_training_sets
from commentmill.jobs.ingest import ingest_files, ingest_folder, read_csv_folder
from commentmill.operators.csv_records import NULL_MARKERS, parse_csv
from commentmill.runtime import storage
from commentmill.runtime.session import session_settings
from commentmill.runtime.sizing import create_local_df
from tests.support import assert_rows

HEADER = "comment_text,labels\n"


def write_landing_folder(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


@pytest.mark.parametrize("lines_per_block", [1, 3, 1000])
def test_parsing_is_independent_of_block_boundaries(spark, lines_per_block):
    rng = random.Random(lines_per_block)
    fragments = ['"', ",", "\n", "\n\n", "\r\n", " ", "\\", "é", "word", "NA"]
    lines, expected = [], []
    for name, line_ending in (("lf.csv", "\n"), ("crlf.csv", "\r\n")):
        records = [
            ("".join(rng.choices(fragments, k=rng.randrange(9))), label)
            for label in range(300)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [("comment_text", "labels"), *records]
        )
        lines += [
            (name, line_no, line)
            for line_no, line in enumerate(buffer.getvalue().split("\n")[:-1], start=1)
        ]
        expected += [
            (name, None if text in NULL_MARKERS else text, label)
            for text, label in records
        ]
    rng.shuffle(lines)
    lines_df = create_local_df(spark, lines, schemas.TEXT_LINE)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_per_block)}
    ):
        assert_rows(
            parse_csv(lines_df, lines_per_block).typed(schemas.COMMENT), expected
        )


def test_ingest_does_not_checkpoint_raw_text(spark, tmp_path):
    checkpoint_root = storage.get_checkpoint_folder(spark)
    existing_checkpoints = set(storage.glob(spark, checkpoint_root, "*"))
    one_megabyte_csv = {"a.csv": HEADER + f"{'x' * 999},1\n" * 999}
    parsed = read_csv_folder(
        spark, write_landing_folder(tmp_path / "drop", one_megabyte_csv)
    )
    ingest_files(parsed, str(tmp_path / "lake"))
    new_checkpoints = (
        set(storage.glob(spark, checkpoint_root, "*")) - existing_checkpoints
    )
    assert (
        sum(
            storage.get_size_in_bytes(spark, f"{checkpoint_root}/{folder}")
            for folder in new_checkpoints
        )
        < 50_000
    )


def test_parses_edge_cases_and_reports_malformed_files(spark, tmp_path):
    # Synthetic files, deliberately malformed for this test.
    files = {
        "swapped.csv": '\ufeff\r\nticket,labels,"comment_text"\r\n7, +1 , a \r\n\r\n8,1.0,"NA"\r\n9\r\n',
        "unlabelled.csv": 'comment_text\n""\nnull\nNULL\n',
        "range.csv": HEADER
        + "a,9223372036854775807\nb,9223372036854775808\nc,\t1\nd,١\n",
        "unclosed.csv": HEADER + 'fine,1\n"never closed,0\nlost,1\n',
        "overlong.csv": HEADER + "fine,1\nthree,1,fields\n",
        "inches.csv": HEADER + 'a 5" nail,1\nplain,0\na 7" nail,0\n',
        "nothing.csv": "",
        "upper.CSV": HEADER + "ignored,1\n",
    }
    parsed = read_csv_folder(spark, write_landing_folder(tmp_path, files))
    swapped_rows = [
        ("swapped.csv", " a ", 1),
        ("swapped.csv", None, None),
        ("swapped.csv", None, None),
    ]
    unlabelled_rows = [("unlabelled.csv", text, None) for text in (None, None, "NULL")]
    range_rows = [
        ("range.csv", "a", 2**63 - 1),
        *(("range.csv", text, None) for text in "bcd"),
    ]
    assert_rows(
        parsed.typed(schemas.COMMENT), swapped_rows + unlabelled_rows + range_rows
    )
    assert_rows(
        parsed.files.filter("problem IS NOT NULL").select("file_name", "problem"),
        [
            ("unclosed.csv", "unclosed quote"),
            ("overlong.csv", "record with more fields than the header"),
            ("inches.csv", "quote inside an unquoted field"),
            ("nothing.csv", "empty file"),
        ],
    )


def test_ingest_of_empty_folder_returns_empty_report(spark, tmp_path):
    assert (
        ingest_folder(
            spark, write_landing_folder(tmp_path / "drop", {}), str(tmp_path / "lake")
        ).count()
        == 0
    )
