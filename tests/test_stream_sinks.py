"""Test streaming code paths that are only reached by long runs or large files. All data is synthetic."""

import shutil

import pytest
from pyspark.sql.types import StructType

from cytotally.jobs import streams
from cytotally.plans.delivery import Delivery
from cytotally.plans.loading import audit_study
from cytotally.sources import store as store_module
from cytotally.sources.csv_exports import ExportFolder
from cytotally.sources.store import TableStore
from cytotally.sources.tables import open_study
from cytotally.streaming.file_load import build_file_load_job
from cytotally.streaming.runner import (
    CheckpointMismatch,
    append_to_folder,
    deduplicate_messages,
    read_feed,
)
from cytotally.streaming.upserts import KeyedTable
from cytotally.workspace import create_local_table
from tests.awkward_study import HEADER, generate_edge_case_tables
from tests.support import assert_same_rows, collect_rows, write_tables


def test_redelivered_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    first_message, second_message, *_ = generate_edge_case_tables()["sample_feed"]
    data_dir = write_tables(
        tmp_path / "data", {"sample_feed": [first_message] * 30_000 + [second_message]}
    )
    messages_df = deduplicate_messages(
        read_feed(spark, f"{data_dir}/sample_feed.parquet")
    )
    query = (
        append_to_folder(messages_df, str(tmp_path), "messages")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/messages"), [first_message, second_message]
    )
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_compaction_keeps_latest_version_per_key(spark, tmp_path):
    schema = StructType.fromDDL("key string, version int")
    table = KeyedTable("rows", schema, ["key"], ["version"], compact_after=2)
    store = TableStore(spark, str(tmp_path))
    for batch in (
        [("a", 5), ("b", 1)],
        [("a", 2)],
        [("b", 3), ("c", None)],
        [("a", 4), ("c", 0)],
    ):
        store.commit(table.upsert(create_local_table(spark, batch, schema), store))
    assert_same_rows(table.read(store), [("a", 5), ("b", 3), ("c", 0)])
    assert sum(len(store.folders(name)) for name in store.tables) == 3


def test_late_arriving_file_with_lower_id_updates_subjects(spark, tmp_path):
    landing_dir = tmp_path / "landing [a]"
    store_path = str(tmp_path / "store")
    landing_dir.mkdir()

    def write_and_ingest(files):
        for name, content in files.items():
            (landing_dir / name).write_text(content)
        subjects_df = build_file_load_job(
            ExportFolder(spark, str(landing_dir), whole_file_bytes=250), store_path
        ).catch_up()
        return collect_rows(
            subjects_df.select(
                "patient_id", "project", "response", "first_file_id", "sample_count"
            )
        )

    later_csv = f"{HEADER}\nsecond,s1,melanoma,50,M,miraclib,yes,t9,PBMC,7,1,2,3,4,5\n"
    assert write_and_ingest({"9.csv": later_csv, "8.csv": ""}) == [
        (1, "second", "yes", 9, 1)
    ]
    large_csv = (
        HEADER + '\nfirst,s1,melanoma,50,M,miraclib,,"t\n1",PBMC,0,1,2,3,4,5' * 4
    )
    assert write_and_ingest({"2 large.csv": large_csv, "3.csv": f"{later_csv},s2"}) == [
        (1, "first", "unknown", 2, 5)
    ]

    store = TableStore(spark, store_path)
    assert_same_rows(
        store.read("rejected_files").select("file_name"), [("3.csv",), ("8.csv",)]
    )
    assert_same_rows(store.read("treatments").select("treatment_id"), zip(range(1, 6)))


def test_stream_continues_from_batch_load(spark, tmp_path):
    record_template = "\n{},{},melanoma,50,M,miraclib,yes,tube,PBMC,0,1,2,3,4,5"
    (tmp_path / "first.csv").write_text(HEADER + record_template.format("loaded", "s1"))
    store = TableStore(spark, str(tmp_path / "store"))
    Delivery(ExportFolder(spark, str(tmp_path / "first.csv"))).load(store)

    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "1.csv").write_text(
        HEADER
        + record_template.format("landed", "s1")
        + record_template.format("landed", "s2")
    )
    subjects_df = build_file_load_job(
        ExportFolder(spark, str(tmp_path / "landing")), store.location
    ).catch_up()
    assert_same_rows(
        subjects_df.select("patient_id", "project", "sample_count"),
        [(1, "loaded", 2), (2, "landed", 1)],
    )
    audit_study(open_study(spark, store.location).tables())


def test_micro_batches_process_every_file_with_bounded_folder_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    session = spark.newSession()
    landing_dir = tmp_path / "landing"
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    for i in range(4):
        (landing_dir / f"lab{i}").mkdir(parents=True)
        record = f"p1,s{i},melanoma,50,M,miraclib,yes,tube,PBMC,0,1,2,3,4,5"
        (landing_dir / f"lab{i}" / "1.csv").write_text(f"{HEADER}\n{record}" * (i != 1))
    build_file_load_job(
        ExportFolder(session, str(landing_dir)),
        str(tmp_path / "store"),
        files_per_batch=1,
    ).catch_up()

    store = TableStore(spark, str(tmp_path / "store"))
    assert (
        store.version == 4
        and max(len(store.folders(name)) for name in store.tables) == 2
    )
    assert collect_rows(store.read("rejected_files").select("file_name", "reason")) == [
        ("lab1/1.csv", "the file is empty")
    ]
    samples_df = open_study(spark, store.location).flat_samples()
    assert_same_rows(
        samples_df.select("patient_id", "treatment_id"), [(1, 1), (2, 2), (3, 3)]
    )


def test_rejects_output_with_missing_checkpoint_or_from_another_job(
    spark, awkward, tmp_path
):
    for job in (streams.stream_population_summary, streams.stream_daily_intake):
        output_dir = tmp_path / job.__name__
        job(spark, awkward, str(output_dir))
        output_without_checkpoint = shutil.copytree(
            output_dir,
            f"{output_dir}-copy",
            ignore=shutil.ignore_patterns("checkpoints"),
        )
        with pytest.raises(CheckpointMismatch):
            job(spark, awkward, output_without_checkpoint)
    with pytest.raises(CheckpointMismatch, match="stream intake"):
        streams.stream_baseline_breakdown(spark, awkward, str(output_dir))


def test_count_overflow_does_not_fail_streams(spark, tmp_path):
    tables = generate_edge_case_tables()
    timestamp = tables["sample_feed"][0][1]
    b_cell_counts = {1: 6, 2: 2**63 - 1}
    feed = [
        (message_id, timestamp, timestamp, "hot", "tube", "PBMC", 0, count, 1, 1, 1, 1)
        for message_id, count in b_cell_counts.items()
    ]
    data_dir = write_tables(tmp_path / "data", {**tables, "sample_feed": feed})

    summary_df = streams.stream_population_summary(
        spark, data_dir, str(tmp_path / "summary")
    )
    assert collect_rows(summary_df.select("message_id").distinct()) == [(1,)]
    quarantine_df = spark.read.parquet(str(tmp_path / "summary" / "quarantine"))
    assert collect_rows(quarantine_df.select("message_id", "reason")) == [
        (2, "the counts are too large to add")
    ]
    assert collect_rows(
        streams.stream_daily_intake(spark, data_dir).select("messages", "zero_total")
    ) == [(2, 0)]
    assert streams.stream_response_comparison(spark, data_dir).first().responder_n == 1
    assert (
        streams.stream_subject_progress(spark, data_dir)
        .filter("baseline_percentage = 60")
        .count()
        == 1
    )
    assert (
        streams.stream_outlier_alerts(spark, data_dir)
        .filter("message_id = 2")
        .isEmpty()
    )
