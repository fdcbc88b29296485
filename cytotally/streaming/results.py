"""Per-sample and per-subject views of the instrument feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from cytotally.functions.sql import NamedExpressions, to_aliased_columns
from cytotally.operators.boxplot import find_outliers, box_fences
from cytotally.operators.reshape import stack_populations, to_percentages
from cytotally.plans.longitudinal import get_percentages_by_day
from cytotally.plans.summary import summarize_samples
from cytotally.schema import POPULATIONS, SAMPLE_COLUMNS, SAMPLE_KEY
from cytotally.sources.store import TableStore
from cytotally.streaming.runner import (
    StreamJob,
    append_to_folder,
    commit_batches,
    deduplicate_messages,
)
from cytotally.streaming.upserts import KeyedTable
from cytotally.workspace import measure_stored_table

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in SAMPLE_COLUMNS)
# A corrupt message must not fail the stream, so check totals for overflow as decimals before summing as BIGINT.
DECIMAL_TOTAL_EXPR = " + ".join(
    f"CAST({name} AS DECIMAL(20, 0))" for name in POPULATIONS
)
_ABS_COUNT_EXPRS = [
    f"abs(CAST(coalesce({name}, 0) AS DECIMAL(20, 0)))" for name in POPULATIONS
]
_MAY_OVERFLOW = f"{' + '.join(_ABS_COUNT_EXPRS)} > {2**63 - 1}"
_IS_VALID = f"{IS_COMPLETE} AND NOT ({_MAY_OVERFLOW})"


def nullify_overflowing_counts(feed: DataFrame) -> DataFrame:
    """Set counts to null where their total could overflow BIGINT, so those messages produce no percentages."""
    return feed.withColumns(
        {name: expr(f"IF({_MAY_OVERFLOW}, NULL, {name})") for name in POPULATIONS}
    )


def _build_quarantine_writer(feed: DataFrame, location: str) -> DataStreamWriter:
    null_checks = [
        f"IF({name} IS NULL, 'missing {name}', NULL)" for name in SAMPLE_COLUMNS
    ]
    reason = f"concat_ws('; ', {', '.join(null_checks)}, IF({_MAY_OVERFLOW}, 'the counts are too large to add', NULL))"
    invalid_messages = deduplicate_messages(feed.filter(f"NOT ({_IS_VALID})"))
    return append_to_folder(
        invalid_messages.selectExpr("*", f"{reason} AS reason"), location, "quarantine"
    )


def _build_upsert_writer(
    df: DataFrame, location: str, table: KeyedTable
) -> DataStreamWriter:
    return commit_batches(
        df, location, table.name, lambda batch, store: table.upsert(batch.rows, store)
    )


def _build_append_job(
    df: DataFrame, location: str, name: str, *extra_writers: DataStreamWriter
) -> StreamJob:
    spark = df.sparkSession
    writers = [append_to_folder(df, location, name), *extra_writers]
    return StreamJob(
        spark,
        writers,
        lambda: spark.read.schema(df.schema).parquet(f"{location}/{name}"),
    )


def build_sample_summary_job(feed: DataFrame, location: str) -> StreamJob:
    """Build a job that appends percentages to ``population_summary`` and invalid messages to ``quarantine``."""
    messages = deduplicate_messages(
        feed.filter(_IS_VALID).select("message_id", "sample", *POPULATIONS)
    )
    summary = summarize_samples(messages, ["message_id"])
    return _build_append_job(
        summary,
        location,
        "population_summary",
        _build_quarantine_writer(feed, location),
    )


def build_outlier_alert_job(
    feed: DataFrame, stored_samples: DataFrame, location: str
) -> StreamJob:
    """Build a job that appends percentages outside their sample type's box-plot fences to ``alerts``.

    The fences are computed from the stored samples and saved on the first run, so a restarted job uses the same
    thresholds. Only alerts are kept in the deduplication state.
    """
    group_keys = ["sample_type"]
    store = TableStore(feed.sparkSession, location)
    if not store.is_complete:
        store.rebuild(
            {"fences": box_fences(to_percentages(stored_samples), group_keys)}
        )

    fences = measure_stored_table(store.read("fences"))
    outliers = find_outliers(
        to_percentages(nullify_overflowing_counts(feed)),
        fences,
        group_keys,
        ["message_id", *SAMPLE_KEY],
    )
    alerts = outliers.selectExpr(
        "message_id",
        "population",
        *SAMPLE_KEY,
        "percentage",
        "low AS fence_low",
        "high AS fence_high",
    )
    return _build_append_job(
        deduplicate_messages(alerts, "population"), location, "alerts"
    )


def build_current_measurements_job(
    feed: DataFrame, stored_samples: DataFrame, location: str
) -> StreamJob:
    """Build a job that upserts the latest measurement per subject and sample and quarantines invalid messages.

    The table is seeded with the stored samples. Rows are ranked by ``measured_at``, then ``message_id``, and any
    message supersedes a stored row. This is a total order, so redeliveries and late arrivals need no streaming state.
    """
    spark = feed.sparkSession
    valid_messages = feed.filter(_IS_VALID)
    messages = valid_messages.selectExpr(
        *SAMPLE_COLUMNS, "measured_at", "message_id", "BIGINT(NULL) AS treatment_id"
    )
    table = KeyedTable(
        "measurements",
        messages.schema,
        SAMPLE_KEY,
        ["measured_at", "message_id", "treatment_id"],
    )
    store = TableStore(spark, location)
    if not store.is_complete:
        initial_rows = stored_samples.selectExpr(
            "*", "TIMESTAMP(NULL) AS measured_at", "BIGINT(NULL) AS message_id"
        )
        store.rebuild({table.name: table.winners(initial_rows)})

    return StreamJob(
        spark,
        [
            _build_upsert_writer(messages, location, table),
            _build_quarantine_writer(feed, location),
        ],
        lambda: table.read(TableStore(spark, location)).select(
            *SAMPLE_COLUMNS, "message_id"
        ),
    )


def build_subject_progress_job(
    feed: DataFrame, location: str, sample_type: str = "PBMC"
) -> StreamJob:
    """Build a job that tracks each subject's day-0 and latest-day percentages, regardless of arrival order.

    The state holds two visits per subject, which redeliveries cannot change. Each batch upserts only the subjects
    it contains, using the message count as the row version.
    """
    spark = feed.sparkSession
    visits = get_percentages_by_day(
        nullify_overflowing_counts(feed).filter(col("sample_type") == sample_type)
    )
    latest_visit = f"max(struct(day, message_id, {', '.join(POPULATIONS)}))"
    aggregates = to_aliased_columns(
        baseline=f"{latest_visit} FILTER (WHERE day = 0)",
        latest=f"{latest_visit} FILTER (WHERE day > 0)",
        messages="count(*)",
    )
    subjects = (
        visits.filter("subject_id IS NOT NULL AND day >= 0")
        .groupBy("subject_id")
        .agg(*aggregates)
    )
    table = KeyedTable("progress", subjects.schema, ["subject_id"], ["messages"])

    def build_progress_exprs(name: str) -> NamedExpressions:
        return {
            "baseline_percentage": f"baseline.{name}",
            "latest_day": "latest.day",
            "latest_percentage": f"latest.{name}",
            "ratio": f"try_divide(latest.{name}, baseline.{name})",
        }

    return StreamJob(
        spark,
        [_build_upsert_writer(subjects, location, table).outputMode("update")],
        lambda: stack_populations(
            table.read(TableStore(spark, location)),
            ["subject_id"],
            build_progress_exprs,
        ),
    )
