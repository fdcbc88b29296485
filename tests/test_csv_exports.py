"""Tests that CSV export parsing matches Python's ``csv`` module. All file contents are synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytotally.plans.delivery import Delivery
from cytotally.schema import EXPORT_COLUMNS
from cytotally.sources.csv_exports import ExportFolder, parse_exports
from cytotally.sources.deliveries import restore_deliveries
from cytotally.sources.tables import read_table
from cytotally.workspace import create_local_table
from tests.awkward_study import HEADER
from tests.support import assert_same_rows, create_cluster_like_session, collect_rows

VALID_RECORD = "p1,s1,melanoma,50,M,miraclib,yes,t1,PBMC,0,1,2,3,4,5"
FILES_SCHEMA = "file_id bigint, file_name string, content string"
TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "é", "𝔱", " ", ",", '"', "\\", "\n", "\r\n"]), max_size=4
).map("".join)
EXPORT_STRATEGY = st.tuples(
    st.lists(
        st.sampled_from([*EXPORT_COLUMNS, "Sample", "notes"]), min_size=1, max_size=6
    ),
    st.lists(st.lists(TEXT_STRATEGY, min_size=1, max_size=7), max_size=4),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n", "\n\r\n"]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(exports=st.lists(EXPORT_STRATEGY, min_size=10, max_size=20))
def test_csv_records_round_trip(spark, exports):
    files, expected = [], []
    for file_id, (header, records, quoting, line_ending) in enumerate(exports):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header, *records]
        )
        files.append((file_id, "export.csv", buffer.getvalue()))
        for record_no, record in enumerate(records, start=1):
            fields = dict(reversed(list(zip(header, record + [None] * len(header)))))
            expected.append(
                (
                    file_id,
                    record_no,
                    *map(fields.get, EXPORT_COLUMNS),
                    len(record) > len(header),
                )
            )

    parsed_df = parse_exports(
        create_local_table(spark, files, FILES_SCHEMA), whole_file_bytes=60
    )
    assert_same_rows(
        parsed_df.filter("record_no > 0").drop("file_name", "absent", "flaw"), expected
    )


@pytest.fixture
def splitting(spark):
    """Return a session that splits even tiny files into multiple input partitions."""
    session = create_cluster_like_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return session


def test_split_reads_match_whole_file_reads(spark, splitting, awkward, tmp_path):
    export_folder = restore_deliveries(
        read_table(spark, awkward, "count_files"), str(tmp_path)
    )
    split_df = ExportFolder(
        splitting, export_folder.location, whole_file_bytes=200
    ).records()
    assert_same_rows(split_df, collect_rows(export_folder.records()))


def test_records_and_rejection_reasons_do_not_depend_on_file_splitting(
    spark, splitting, tmp_path
):
    valid_csv = f"{HEADER}\n{VALID_RECORD}\n"
    contents = {
        "1.csv": valid_csv.encode(),
        "lab2/1.csv": valid_csv.encode(),
        "2.csv.gz": gzip.compress(valid_csv.encode()),
        "3.csv": valid_csv.replace("\n", "\r").encode(),
        "4.csv": b"\n\r\n" * 300,
        "5.csv": (
            valid_csv + VALID_RECORD.replace("t1", '5" tube') + f"\n{VALID_RECORD}" * 30
        ).encode(),
        "6.csv": b"",
        "_unfinished.csv": valid_csv.encode(),
    }
    (tmp_path / "lab2").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    unsplit = ExportFolder(spark, str(tmp_path))
    split = ExportFolder(splitting, str(tmp_path), whole_file_bytes=0)
    assert_same_rows(split.records(), collect_rows(unsplit.records()))

    delivery = Delivery(unsplit)
    assert (delivery.files, delivery.bad_files, delivery.sample_count) == (7, 5, 2)
    assert sorted(
        collect_rows(delivery.rejected_files().select("file_name", "records", "reason"))
    ) == [
        ("2.csv.gz", 0, "the file is compressed"),
        ("3.csv", 0, "the header lacks monocyte"),
        ("4.csv", 0, f"the header lacks {', '.join(EXPORT_COLUMNS)}"),
        ("5.csv", 32, "the quotes do not balance"),
        ("6.csv", 0, "the file is empty"),
    ]


def test_no_data_loss_with_unbalanced_quotes_or_multi_block_records(
    splitting, tmp_path
):
    long_field = "a line\n" * 500
    (tmp_path / "1.csv").write_text(f'sample\n"{long_field}"\nlast')
    (tmp_path / "2.csv").write_text('sample\n"5 tube\nnext\n')
    records_df = (
        ExportFolder(splitting, str(tmp_path), whole_file_bytes=0)
        .records()
        .filter("record_no > 0")
    )
    expected = [(1, 1, long_field), (1, 2, "last"), (2, 1, '"5 tube'), (2, 2, "next")]
    assert_same_rows(records_df.select("file_id", "record_no", "sample"), expected)


def test_long_fields_are_not_truncated(spark):
    long_field = 'a "quoted" line,\n' * 50_000
    content = 'sample,project\n"' + long_field.replace('"', '""') + '",p1'
    files_df = create_local_table(spark, [(1, "long.csv", content)], FILES_SCHEMA)
    assert collect_rows(
        parse_exports(files_df).filter("record_no = 1").select("sample", "project")
    ) == [(long_field, "p1")]


def test_file_id_and_name_are_parsed_from_path(spark, tmp_path):
    export_dir = tmp_path / "lab [1]"
    export_dir.mkdir()
    for name, content in {
        "10 größe+5%.csv": HEADER,
        "counts.csv": HEADER,
        "7_empty.csv": "",
        "_notes": "x",
    }.items():
        (export_dir / name).write_text(content)
    files_df = (
        ExportFolder(spark, str(export_dir)).records().select("file_id", "file_name")
    )
    assert_same_rows(
        files_df, [(10, "10 größe+5%.csv"), (0, "counts.csv"), (7, "7_empty.csv")]
    )


def test_restore_prevents_path_traversal_and_reports_original_file_name(
    spark, tmp_path
):
    name = f"../{'long ' * 80}größe.gz"
    export_folder = restore_deliveries(
        create_local_table(spark, [(3, name, "text")], FILES_SCHEMA),
        str(tmp_path / "landing"),
    )
    assert collect_rows(
        Delivery(export_folder).rejected_files().select("file_id", "file_name")
    ) == [(3, name)]
    written_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert [
        (path.parent.name, path.suffix, path.read_text()) for path in written_files
    ] == [("landing", ".csv", "text")]
