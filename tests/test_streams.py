"""Test that streaming jobs match the batch result regardless of input order, batching, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cytotally.jobs import streams, streams_sql
from tests.awkward_study import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    run_selected_cases,
    query_pandas,
    write_tables,
)

REFERENCE_QUERIES = {
    streams.stream_file_load: streams_sql.LOADED_SUBJECTS,
    streams.stream_upsert_recounts: streams_sql.CURRENT_MEASUREMENTS,
    streams.stream_population_summary: streams_sql.MESSAGE_SUMMARIES,
    streams.stream_outlier_alerts: streams_sql.OUTLIER_ALERTS,
    streams.stream_subject_progress: streams_sql.SUBJECT_PROGRESS,
    streams.stream_response_comparison: streams_sql.FEED_COMPARISON,
    streams.stream_baseline_breakdown: streams_sql.FEED_ENROLMENT,
    streams.stream_daily_intake: streams_sql.DAILY_INTAKE,
}
JOBS_WITH_QUARANTINE = (
    streams.stream_upsert_recounts,
    streams.stream_population_summary,
)
STREAMING_TABLES = ("sample_feed", "count_files")

INCOMPLETE_MESSAGES_SQL = """
SELECT DISTINCT message_id FROM sample_feed
WHERE subject_id || sample || sample_type IS NULL
   OR time_from_treatment_start + b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte IS NULL
"""


def simulate_crash_before_checkpoint_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


def run_in_two_deliveries(job, spark, root):
    tables = generate_edge_case_tables()
    data_dir = root / "data"
    output_dir = root / "output"
    write_tables(data_dir, tables, skip=STREAMING_TABLES)
    for delivery in range(2):
        for name in STREAMING_TABLES:
            shuffled_rows = random.Random(0).sample(tables[name], len(tables[name]))
            (data_dir / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, shuffled_rows[delivery::2]),
                data_dir / f"{name}.parquet" / f"{delivery}.parquet",
            )
        assert_matches_sql(
            job(spark, str(data_dir), str(output_dir)),
            str(data_dir),
            REFERENCE_QUERIES[job],
        )
        simulate_crash_before_checkpoint_commit(output_dir)

    if job in JOBS_WITH_QUARANTINE:
        quarantined_ids = (
            spark.read.parquet(str(output_dir / "quarantine"))
            .toArrow()["message_id"]
            .to_pylist()
        )
        assert sorted(quarantined_ids) == sorted(
            query_pandas(str(data_dir), INCOMPLETE_MESSAGES_SQL).message_id
        )


@pytest.fixture(scope="module")
def outcomes(request, tmp_path_factory):
    job_dirs = {job: tmp_path_factory.mktemp(job.__name__) for job in REFERENCE_QUERIES}
    yield from run_selected_cases(
        request, lambda job, spark, _: run_in_two_deliveries(job, spark, job_dirs[job])
    )


@pytest.mark.parametrize("dataset", ["awkward"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_stream_resumes_without_data_loss_or_duplicates(outcomes, job, dataset):
    outcomes[job, dataset].result()
