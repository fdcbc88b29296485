"""End-to-end CLI tests from CSV input to report files, using synthetic data and hand-calculated results."""

import csv
import io
import shutil

import pytest
from pyspark.errors import PySparkException

from cytotally import cli
from cytotally.jobs import reports, reports_sql, responses
from cytotally.sources.sinks import ReportFolder
from cytotally.sources.tables import open_study
from cytotally.workspace import create_local_table
from tests.awkward_study import HEADER
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    read_report_parts,
    collect_rows,
)

# Edge cases: conflicting attributes (s1), zero total count (s2), response missing from the first row (s3),
# duplicate sample name (s6) and inconsistent casing of the condition (s7).
EXPORT_CSV = f"""{HEADER}
prj1,s1,melanoma,50,M,miraclib,yes,a01,PBMC,0,10,20,30,15,25
prj2,s1,melanoma,,M,miraclib,no,a02,PBMC,7,40,40,80,20,20
prj1,s1,melanoma,50,M,miraclib,yes,a03,PBMC,0,30,20,20,20,10
prj3,s2,melanoma,60,F,miraclib,no,a04,PBMC,0,20,30,20,15,15
prj3,s2,melanoma,60,F,miraclib,no,a05,PBMC,7,0,0,0,0,0
prj1,s3,melanoma,45,M,miraclib,,a06,PBMC,0,5,5,5,5,5
prj1,s3,melanoma,45,M,miraclib,yes,a07,PBMC,7,1,2,0,0,0
prj2,s4,melanoma,70,M,comparator,yes,a08,WB,0,61,10,10,10,9
prj2,s5,healthy,30,F,none,NA,a09,PBMC,0,1,1,1,1,1
prj3,s6,melanoma,55,M,miraclib,partial,a10,PBMC,0,2,2,2,2,2
prj3,s6,melanoma,55,M,miraclib,partial,a10,PBMC,0,4,4,4,4,4
prj1,s7,Melanoma,40,M,miraclib,yes,a11,PBMC,0,9,9,9,9,9
"""


def read_report_lines(folder, name):
    return "".join(read_report_parts(folder.path(name))).splitlines()


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    """Run the pipeline once and return the folder containing ``exports``, ``store`` and ``reports``."""
    root = tmp_path_factory.mktemp("work")
    (root / "exports").mkdir()
    for name, content in {
        "1.csv": EXPORT_CSV,
        "2.csv": EXPORT_CSV.replace(",61,", ",6.1,"),
        "3.csv": "",
        "4.csv": "x",
    }.items():
        (root / "exports" / name).write_text(content)
    cli.main(
        [
            "run",
            f"{root}/exports",
            f"{root}/store",
            f"{root}/reports",
            "--save",
            f"{root}/outcome",
        ]
    )
    return root


def test_dashboard_writes_formatted_metrics_without_modifying_store(spark, work):
    mtimes_before = get_file_mtimes(work / "store")
    cli.main(["load", f"{work}/exports", f"{work}/store", "--if-absent"])
    cli.main(["dashboard", f"{work}/store", f"{work}/dashboard"])
    assert get_file_mtimes(work / "store") == mtimes_before

    dashboard = ReportFolder(spark, f"{work}/dashboard")
    # cd8_t_cell ties with cd4_t_cell and is selected because it is declared first.
    assert (
        read_report_lines(dashboard, "headline")[1] == "60,6,cd8_t_cell,-10.00,33.67,3"
    )
    assert read_report_lines(dashboard, "response_comparison")[:2] == [
        "population,responder mean,responder std,non-responder mean,non-responder std,mean difference",
        "b_cell,20.00,10.00,20.00,,+0.00",
    ]
    assert read_report_lines(dashboard, "baseline_by_response")[1:] == [
        "Non-responder,1",
        "partial,1",
        "unknown,1",
        "Responder,1",
    ]
    assert (
        read_report_lines(dashboard, "box_stats")[1]
        == "b_cell,Responder,3,12.5,20.0,27.5,10.0,30.0,0"
    )


@pytest.mark.parametrize(
    ("command", "content", "reason"),
    [
        (
            "load",
            EXPORT_CSV.replace("prj1,s1,melanoma,50", "prj1,s1,melanoma,", 1),
            "record 1: missing age",
        ),
        ("run", EXPORT_CSV.replace(",61,", ",abc,"), "record 8: invalid b_cell"),
        ("merge", EXPORT_CSV.replace(",sex,", ",gender,"), "the header lacks sex"),
    ],
    ids=["load", "run", "merge"],
)
def test_rejected_file_fails_command_without_modifying_store(
    work, tmp_path, capsys, command, content, reason
):
    (tmp_path / "bad.csv").write_text(content)
    mtimes_before = get_file_mtimes(work)
    with pytest.raises(SystemExit, match="Nothing was loaded"):
        cli.main(
            [
                command,
                f"{tmp_path}/bad.csv",
                f"{work}/store",
                *[f"{work}/reports"] * (command == "run"),
            ]
        )
    assert reason in capsys.readouterr().out and get_file_mtimes(work) == mtimes_before


def test_strict_load_fails_if_any_file_is_invalid(work):
    mtimes_before = get_file_mtimes(work)
    with pytest.raises(SystemExit, match="3 of the 4 files"):
        cli.main(["load", f"{work}/exports", f"{work}/store", "--strict"])
    assert get_file_mtimes(work) == mtimes_before


def test_csv_files_can_be_appended_and_merged(spark, work, tmp_path):
    store_path = str(shutil.copytree(work / "store", tmp_path / "store"))
    record_template = "prj4,s8,melanoma,33,F,miraclib,no,a12,PBMC,0,{},1,1,1,1"
    for command, counts in {"append": [7, "seven"], "merge": [70]}.items():
        (tmp_path / f"{command}.csv").write_text(
            "\n".join([HEADER, *map(record_template.format, counts)])
        )
        cli.main([command, f"{tmp_path}/{command}.csv", store_path])
        added_df = (
            open_study(spark, store_path).flat_samples().filter("treatment_id > 12")
        )
        assert collect_rows(
            added_df.select("treatment_id", "patient_id", "b_cell")
        ) == [(13, 8, counts[0])]


def test_rerun_completes_reports_after_partial_failure(
    spark, awkward, tmp_path, monkeypatch
):
    paths = {"output": f"{tmp_path}/reports", "store": f"{tmp_path}/store"}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ReportFolder, "write_key_values", lambda *_: 1 / 0)
        reports.csv_to_report(spark, awkward, **paths)
    assert_matches_sql(
        reports.csv_to_report(spark, awkward, **paths),
        awkward,
        reports_sql.LOADED_COMPARISON,
    )
    assert len(list(tmp_path.glob("reports/[a-z]*/_SUCCESS"))) == 8


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["findings", "STORE"], "|33.67     |3           |"),
        (["sql", "STORE", "SELECT count(*) AS subjects FROM projects"], "|7       |"),
        (
            [
                "job",
                "cohort_mean",
                "STORE",
                "--options",
                '{"cohort": {"condition": "healthy"}}',
            ],
            "|1.0       |1  ",
        ),
        (["unused", "STORE"], "+------+\n+------+"),
    ],
    ids=["findings", "sql", "job", "unused"],
)
def test_commands_print_their_results(work, capsys, command, expected):
    cli.main([f"{work}/store" if arg == "STORE" else arg for arg in command])
    assert expected in capsys.readouterr().out


def test_frequencies_are_sorted_by_population_name(cluster_like, awkward):
    populations = (
        responses.response_frequencies(cluster_like, awkward)
        .toArrow()["population"]
        .to_pylist()
    )
    assert populations == sorted(populations)


def test_report_overwrite_is_atomic(spark, tmp_path):
    folder = ReportFolder(spark, str(tmp_path))
    for mean in (1.5, None):
        folder.write_key_values(
            "figures", create_local_table(spark, [(mean, 485)], "mean double, n bigint")
        )
    with pytest.raises(PySparkException):
        folder.write_lines(
            "figures", spark.range(1).selectExpr("STRING(raise_error(STRING(id)))")
        )
    assert read_report_lines(folder, "figures") == ["mean=", "n=485"]
    assert spark.read.text(f"{tmp_path}/figures", recursiveFileLookup=True).count() == 2
    assert len(folder.unused_folders()) == 2
    with pytest.raises(LookupError):
        folder.path("never written")


def test_numbers_are_written_without_scientific_notation(spark, tmp_path):
    folder = ReportFolder(spark, str(tmp_path))
    rows = [(2500000001.5, -1e7, 0.00025)]
    folder.write_key_values(
        "figures", create_local_table(spark, rows, "a double, b double, c double")
    )
    assert read_report_lines(folder, "figures") == [
        "a=2500000001.5",
        "b=-10000000.0",
        "c=0.00025",
    ]
