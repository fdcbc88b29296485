"""Test that loads and updates are atomic, idempotent and never modify existing files. All data is synthetic."""

import shutil
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import PySparkException

from cytotally.jobs.loading import merge_export
from cytotally.operators import joins
from cytotally.plans import curation, loading, updates
from cytotally.schema import SCHEMAS, STUDY_TABLES
from cytotally.sources import store as store_module
from cytotally.sources.store import Changes, Revision, TableStore
from cytotally.sources.tables import locate_study_tables, open_study
from cytotally.workspace import create_local_table
from tests.support import assert_same_rows, get_file_mtimes, collect_rows, write_tables

STUDY = {
    "projects": [("s1", "old"), ("s2", "old")],
    "patients": [
        (5, "s1", "melanoma", 40, "F", "miraclib", "unknown"),
        (9, "s2", "healthy", 30, "M", "none", "no"),
    ],
    "treatments": [
        (11, "s1", "t1", "PBMC", 0, 9, 9, 9, 9, 9),
        (12, "s1", "t1", "PBMC", 0, 8, 8, 8, 8, 8),
        (20, "s2", "t2", "PBMC", 0, 7, 7, 7, 7, 7),
    ],
}
CLEAN_LINES = [
    "new,s3,melanoma,50,M,miraclib,,t3,PBMC,0,1,2,3,4,5",
    "new,s1,melanoma,41,F,miraclib,yes,t1,PBMC,0,1,1,1,1,1",
    ",s3,,,,,yes,t4,PBMC,7,5.0,4,3,2,1",
]
DIRTY_LINES = [
    *CLEAN_LINES,
    "new,s3,melanoma,50,M,miraclib,,NA,PBMC,0,12.5,2,3,4,5",
    "new,s4,melanoma,old,M,miraclib,no,t5,PBMC,0,1,2,3,4,5",
    "new,s4,melanoma,60,M,miraclib,no,t6,PBMC,7,1,2,3,4,5",
]
EXPECTED_QUARANTINE_REASONS = [
    (3, "missing sample; invalid b_cell"),
    (4, "invalid age"),
    (5, "invalid age"),
]


def make_export_df(spark, lines):
    return create_local_table(
        spark,
        [(source_order, *line.split(",")) for source_order, line in enumerate(lines)],
        SCHEMAS["cell_counts"],
    )


def reopen_store(store):
    return TableStore(store.spark, store.location)


def read_store_contents(store):
    return {
        name: sorted(collect_rows(reopen_store(store).read(name)))
        for name in STUDY_TABLES
    }


def read_quarantine_reasons(store):
    return sorted(
        collect_rows(
            reopen_store(store).read("quarantine").select("source_order", "reason")
        )
    )


@pytest.fixture
def store(spark, tmp_path):
    """Return a store seeded with ``STUDY``."""
    seeded_store = TableStore(spark, str(tmp_path / "store"))
    seeded_store.adopt(
        locate_study_tables(spark, write_tables(tmp_path / "study", STUDY))
    )
    return seeded_store


def test_load_overwrites_tables_and_quarantines_invalid_rows(spark, store):
    loading.load_export(store, make_export_df(spark, DIRTY_LINES))
    assert read_store_contents(store) == {
        "projects": [("s1", "new"), ("s3", "new")],
        "patients": [
            (1, "s3", "melanoma", 50, "M", "miraclib", "unknown"),
            (2, "s1", "melanoma", 41, "F", "miraclib", "yes"),
        ],
        "treatments": [
            (1, "s3", "t3", "PBMC", 0, 1, 2, 3, 4, 5),
            (2, "s1", "t1", "PBMC", 0, 1, 1, 1, 1, 1),
            (3, "s3", "t4", "PBMC", 7, 5, 4, 3, 2, 1),
        ],
    }
    assert read_quarantine_reasons(store) == EXPECTED_QUARANTINE_REASONS


def test_partial_write_is_not_visible_to_readers(store):
    failing_df = store.read("treatments").selectExpr(
        "raise_error(sample) IS NULL AS failed"
    )
    with pytest.raises(PySparkException):
        store.rebuild(
            {"projects": store.read("projects").limit(1), "treatments": failing_df}
        )
    assert read_store_contents(store) == STUDY
    assert any("/data/projects/" in folder for folder in store.unused_folders())


def test_audit_reports_all_constraint_violations(spark, store):
    invalid_study = {
        "projects": [("s1", "old"), ("s1", "again")],
        "patients": [(5, "s1", "melanoma", None, "F", "miraclib", "yes")],
        "treatments": STUDY["treatments"],
    }
    tables = {
        name: create_local_table(spark, rows, SCHEMAS[name])
        for name, rows in invalid_study.items()
    }
    with pytest.raises(loading.ConstraintViolation) as exc_info:
        store.rebuild(tables, audit=loading.audit_study)
    assert (
        str(exc_info.value)
        == "1 x null in patients; 1 x repeated projects.subject_id; 1 x subject without a project"
    )
    assert read_store_contents(store) == STUDY


def test_concurrent_commit_fails_without_losing_first_commit(store):
    concurrent_store = reopen_store(store)
    store.commit(Changes(), applied={"first": 0})
    with pytest.raises(FileExistsError):
        concurrent_store.commit(Changes(), applied={"second": 0})
    assert reopen_store(store).has_applied("first") and not reopen_store(
        store
    ).has_applied("second")


def test_reopened_store_finds_latest_version(store):
    for version in range(2, 11):
        store.commit(Changes())
        assert reopen_store(store).version == version


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.rebuild({name: store.read(name) for name in STUDY_TABLES})
    copied_study = open_study(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy [2]"))
    )
    assert all(
        "copy" in path.removeprefix(tmp_path.as_uri())
        for path in copied_study.treatments.inputFiles()
    )
    assert_same_rows(copied_study.sql("SELECT * FROM treatments"), STUDY["treatments"])


def test_strict_load_accepts_only_fully_valid_export(spark, store, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    report_df = loading.load_export_strictly(store, make_export_df(spark, DIRTY_LINES))
    assert collect_rows(report_df) == [
        ("projects", 3, 0, "", False),
        ("patients", 3, 1, "invalid age", False),
        ("treatments", 6, 1, "missing sample; invalid b_cell", False),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert all(
        row.loaded
        for row in loading.load_export_strictly(
            store, make_export_df(spark, CLEAN_LINES)
        ).collect()
    )
    assert_same_rows(
        loading.table_sizes(store),
        [("projects", 2), ("patients", 2), ("treatments", 3)],
    )


def test_ensure_loaded_loads_only_once(spark, tmp_path):
    load = partial(loading.load_export, export=make_export_df(spark, CLEAN_LINES))
    assert loading.ensure_loaded(TableStore(spark, str(tmp_path)), load)
    mtimes_after_load = get_file_mtimes(tmp_path)
    assert not loading.ensure_loaded(TableStore(spark, str(tmp_path)), load)
    assert get_file_mtimes(tmp_path) == mtimes_after_load


def test_append_is_idempotent(spark, store, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    expected = [(21, 0, "s3", "t3"), (22, 1, "s1", "t1"), (23, 2, "s3", "t4")]
    assert_same_rows(
        updates.append(store, make_export_df(spark, DIRTY_LINES)), expected
    )
    assert read_store_contents(store)["patients"] == [
        *STUDY["patients"],
        (10, "s3", "melanoma", 50, "M", "miraclib", "unknown"),
    ]

    mtimes_after_append = get_file_mtimes(tmp_path)
    assert_same_rows(
        updates.append(
            reopen_store(store), make_export_df(spark, DIRTY_LINES).repartition(3)
        ),
        expected,
    )
    assert (
        mtimes_before.items() <= mtimes_after_append.items()
        and get_file_mtimes(tmp_path) == mtimes_after_append
    )
    assert read_quarantine_reasons(store) == EXPECTED_QUARANTINE_REASONS


def test_merge_writes_only_changed_rows_and_is_idempotent(spark, store):
    unaffected_row = (30, "s2", "t9", "tumor", 7, 1, 1, 1, 1, 1)
    store.commit(
        Changes(
            append={
                "treatments": create_local_table(
                    spark, [unaffected_row], SCHEMAS["treatments"]
                )
            }
        )
    )
    folders_before = {name: set(store.folders(name)) for name in STUDY_TABLES}
    actions_df = updates.merge(store, make_export_df(spark, DIRTY_LINES))
    assert_same_rows(actions_df, [(11, "replaced"), (31, "inserted"), (32, "inserted")])
    merged = read_store_contents(store)
    assert merged["projects"] == [("s1", "new"), ("s2", "old"), ("s3", "new")]
    assert merged["patients"][:2] == [
        (5, "s1", "melanoma", 41, "F", "miraclib", "yes"),
        STUDY["patients"][1],
    ]
    assert merged["treatments"][:3] == [
        (11, "s1", "t1", "PBMC", 0, 1, 1, 1, 1, 1),
        STUDY["treatments"][2],
        unaffected_row,
    ]
    for name, folders in folders_before.items():
        assert folders < set(store.folders(name))
        assert (
            spark.read.parquet(*set(store.folders(name)) - folders)
            .filter("subject_id = 's2'")
            .isEmpty()
        )

    updates.merge(reopen_store(store), make_export_df(spark, DIRTY_LINES))
    assert (
        read_store_contents(store) == merged
        and read_quarantine_reasons(store) == EXPECTED_QUARANTINE_REASONS
    )


def count_shuffled_rows(plan, column):
    """Count the shuffle records written by exchanges that include ``column`` in an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan(), column)
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan(), column)
    children = plan.children()
    child_row_count = sum(
        count_shuffled_rows(children.apply(index), column)
        for index in range(children.size())
    )
    if plan.nodeName() == "Exchange" and column in plan.schema().fieldNames():
        return child_row_count + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_row_count


def test_collecting_merge_result_shuffles_samples_once(
    cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    unaffected_rows = [
        (100 + i, "s2", f"u{i}", "PBMC", 7, 1, 1, 1, 1, 1) for i in range(1000)
    ]
    export_rows = [
        (source_order, *line.split(","))
        for source_order, line in enumerate(CLEAN_LINES)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            **STUDY,
            "treatments": STUDY["treatments"] + unaffected_rows,
            "cell_counts": export_rows,
        },
    )
    merged_df = merge_export(cluster_like, data_dir)
    assert Counter(row.action for row in merged_df.collect()) == {
        "kept": 1001,
        "replaced": 1,
        "inserted": 2,
    }
    assert (
        1000
        < count_shuffled_rows(merged_df._jdf.queryExecution().executedPlan(), "b_cell")
        < 1100
    )


def test_merge_after_append_quarantines_each_invalid_row_once(spark, store):
    export_df = make_export_df(
        spark, [*DIRTY_LINES, "old,s2,healthy,thirty,M,none,no,t7,PBMC,0,1,2,3,4,5"]
    )
    updates.append(store, export_df)
    assert read_quarantine_reasons(store) == EXPECTED_QUARANTINE_REASONS
    updates.merge(store, export_df)
    assert read_quarantine_reasons(store) == [
        *EXPECTED_QUARANTINE_REASONS,
        (6, "invalid age"),
    ]
    loading.audit_study(open_study(spark, store.location).tables())


def test_compaction_preserves_rows_and_metadata_and_releases_old_folders(spark, store):
    inserted_row = (30, "s2", "t9", "tumor", 7, 1, 1, 1, 1, 1)
    updated_row = (11, "s1", "t1", "PBMC", 0, 5, 5, 5, 5, 5)
    deleted_ids_df = create_local_table(spark, [(12,), (20,)], "treatment_id bigint")
    changes = Changes(
        append={
            "treatments": create_local_table(
                spark, [inserted_row], SCHEMAS["treatments"]
            )
        },
        revise={
            "treatments": Revision(
                "treatment_id",
                create_local_table(spark, [updated_row], SCHEMAS["treatments"]),
                deleted_ids_df,
            )
        },
        next_ids={"treatments": 99},
    )
    store.commit(changes, applied={"export": 0})
    written_folders = sorted(store.folders("treatments")[1:])
    store.compact()
    assert read_store_contents(store) == {
        **STUDY,
        "treatments": [updated_row, inserted_row],
    }
    assert store.unused_folders() == written_folders and reopen_store(
        store
    ).has_applied("export")
    assert loading.next_ids(reopen_store(store)) == {"patients": 10, "treatments": 99}


def test_auto_compaction_bounds_folders_and_revisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 4)
    store = TableStore(spark, str(tmp_path))

    def append_row_and_update_previous(row_id):
        new_df = create_local_table(spark, [(row_id, "new")], "id int, state string")
        updated_df = create_local_table(spark, [(row_id - 1, "old")], new_df.schema)
        store.commit(
            Changes(
                append={"rows": new_df},
                revise={"rows": Revision("id", updated_df)} if row_id else {},
            )
        )

    for row_id in range(9):
        append_row_and_update_previous(row_id)
        assert len(store.folders("rows")) <= 5
    monkeypatch.setattr(store_module, "_FEW_REVISED_BYTES", 0)
    append_row_and_update_previous(9)
    assert store.tables["rows"].revisions is None
    assert_same_rows(
        reopen_store(store).read("rows"),
        [*((row_id, "old") for row_id in range(9)), (9, "new")],
    )


def test_archiving_recovers_from_failure_between_commits(
    spark, store, tmp_path, monkeypatch
):
    archive = TableStore(spark, str(tmp_path / "archive"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "commit", lambda changes: 1 / 0)
        curation.archive_projects(["old"], store, archive)
    assert read_store_contents(store) == read_store_contents(archive) == STUDY

    for _ in range(2):
        curation.archive_projects(["old"], reopen_store(store), reopen_store(archive))
    assert read_store_contents(archive) == STUDY and not any(
        read_store_contents(store).values()
    )
    assert loading.next_ids(reopen_store(store)) == {"patients": 10, "treatments": 21}


def test_curation_is_idempotent(spark, awkward, tmp_path):
    curated_once, curated_twice = (
        TableStore(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    curation.curate(open_study(spark, awkward), curated_once)
    curation.curate(open_study(spark, curated_once.location), curated_twice)
    assert (
        read_store_contents(curated_twice) == read_store_contents(curated_once)
        and curated_twice.read("set_aside").isEmpty()
    )


def test_backfill_updates_only_unknown_responses_and_is_idempotent(spark, store):
    export_df = make_export_df(
        spark, [*CLEAN_LINES, "old,s2,healthy,30,M,none,yes,t2,PBMC,0,7,7,7,7,7"]
    )
    updates.backfill(store, export_df)
    backfilled_row = (*STUDY["patients"][0][:-1], "yes")
    assert read_store_contents(store) == {
        **STUDY,
        "patients": [backfilled_row, STUDY["patients"][1]],
    }

    version = store.version
    updates.backfill(store, export_df)
    assert reopen_store(store).version == version
