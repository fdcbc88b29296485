"""Running aggregates of the instrument feed, published after every micro-batch.

Redelivered messages are deduplicated in streaming state. Each micro-batch is then aggregated with the batch operators,
whose joins handle skewed keys (unlike a stream-static join), and merged into the published summary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cytotally.functions.sql import NamedExpressions, to_aliased_columns
from cytotally.operators.joins import join_lookups
from cytotally.operators.reshape import aggregate_populations, per_population
from cytotally.plans.cohorts import (
    BASELINE,
    RESPONSE,
    Cohort,
    cohort_percentages,
    with_cohort_attributes,
)
from cytotally.plans.comparison import per_response_group, with_mean_difference
from cytotally.plans.enrolment import BREAKDOWNS
from cytotally.schema import DAY, POPULATIONS
from cytotally.sources.store import Changes, TableStore
from cytotally.sources.tables import Study
from cytotally.streaming.results import (
    IS_COMPLETE,
    DECIMAL_TOTAL_EXPR,
    nullify_overflowing_counts,
)
from cytotally.streaming.runner import (
    MicroBatch,
    BatchHandler,
    StreamJob,
    commit_batches,
    deduplicate_messages,
)
from cytotally.workspace import checkpoint, create_local_table

_SECONDS_PER_DAY = 86_400
_MICROSECONDS_PER_HOUR = 3_600 * 10**6


def _build_monitor_job(
    messages: DataFrame,
    location: str,
    name: str,
    merge_batch: BatchHandler,
    *extra_keys: str,
) -> StreamJob:
    """Build a job that publishes the table ``name``. Until the first commit, it returns an empty batch's summary."""
    spark = messages.sparkSession

    def read_result() -> DataFrame:
        store = TableStore(spark, location)
        if store.is_complete:
            return store.read(name)
        return merge_batch(
            MicroBatch(create_local_table(spark, [], messages.schema), 0), store
        ).replace[name]

    return StreamJob(
        spark,
        [
            commit_batches(
                deduplicate_messages(messages, *extra_keys), location, name, merge_batch
            )
        ],
        read_result,
    )


def _merge_counts(
    store: TableStore, name: str, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the published table with a batch's counts added."""
    sums = [
        F.sum(column).alias(column) for column in counts.columns if column not in keys
    ]
    return store.read(name, counts.schema).unionByName(counts).groupBy(*keys).agg(*sums)


def _compute_moments(percentages: DataFrame) -> DataFrame:
    """Compute ``n`` and each population's ``_mean`` and ``_variance`` (ddof=0) per response."""
    return percentages.groupBy("response").agg(
        count("*").alias("n"),
        *per_population(lambda name: f"avg({name})", "_mean"),
        *per_population(lambda name: f"var_pop({name})", "_variance"),
    )


def _merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge :func:`_compute_moments` results. Unlike running sums of squares, this is numerically stable."""

    def overall_mean_sql(name: str) -> str:
        return f"sum(n * {name}_mean) OVER (PARTITION BY response) / sum(n) OVER (PARTITION BY response)"

    def overall_variance_sql(name: str) -> str:
        return f"sum(n * ({name}_variance + pow({name}_mean - {name}_overall, 2))) / sum(n)"

    return (
        partial_moments.select("*", *per_population(overall_mean_sql, "_overall"))
        .groupBy("response")
        .agg(
            F.sum("n").alias("n"),
            *per_population(lambda name: f"max({name}_overall)", "_mean"),
            *per_population(overall_variance_sql, "_variance"),
        )
    )


def _compare_responses(moments: DataFrame) -> DataFrame:
    def build_group_stats(name: str) -> NamedExpressions:
        sizes = {
            alias: f"coalesce({size}, 0)"
            for alias, size in per_response_group(n="max(n)").items()
        }
        return sizes | per_response_group(
            mean=f"max({name}_mean)",
            std=f"max(sqrt(try_divide({name}_variance * n, n - 1)))",
        )

    return with_mean_difference(aggregate_populations(moments, [], build_group_stats))


def response_comparison(
    feed: DataFrame, patients: DataFrame, location: str, cohort: Cohort = RESPONSE
) -> StreamJob:
    """Build a job that incrementally updates the responder comparison in the table ``comparison``."""

    def merge_batch(batch: MicroBatch, store: TableStore) -> Changes:
        batch_moments = _compute_moments(
            cohort_percentages(
                Study.of(treatments=batch.rows, patients=patients), cohort
            )
        )
        moments = checkpoint(
            _merge_moments(
                store.read("moments", batch_moments.schema).unionByName(batch_moments)
            )
        )
        return Changes(
            replace={"moments": moments, "comparison": _compare_responses(moments)}
        )

    cohort_feed = nullify_overflowing_counts(feed).filter(cohort.sample_test())
    messages = cohort_feed.select(
        "message_id", "subject_id", "sample_type", DAY, *POPULATIONS
    )
    return _build_monitor_job(
        messages.dropna(subset=["subject_id", *POPULATIONS]),
        location,
        "comparison",
        merge_batch,
    )


def build_baseline_enrolment_job(
    feed: DataFrame, study: Study, location: str, cohort: Cohort = BASELINE
) -> StreamJob:
    """Build a job that maintains exact sample and distinct subject counts per project, response and sex.

    The output table is ``enrolment``. Each message also emits a subject marker row with a null message id. Stateful
    deduplication keeps only each subject's first marker, so no batch has to look up the subjects of earlier batches.
    """
    keys = list(BREAKDOWNS)

    def merge_batch(batch: MicroBatch, store: TableStore) -> Changes:
        aggregates = to_aliased_columns(
            sample_count="count(message_id)",
            subject_count="count_if(message_id IS NULL)",
        )
        subjects = with_cohort_attributes(
            batch.rows.groupBy("subject_id").agg(*aggregates), study, cohort, keys
        )
        counts = subjects.select(*keys, "sample_count", "subject_count")
        return Changes(
            replace={"enrolment": _merge_counts(store, "enrolment", counts, keys)}
        )

    messages = feed.filter(cohort.sample_test()).filter("subject_id IS NOT NULL")
    messages_with_markers = messages.selectExpr(
        "explode(array(message_id, NULL)) AS message_id", "subject_id"
    )
    return _build_monitor_job(
        messages_with_markers, location, "enrolment", merge_batch, "subject_id"
    )


def build_daily_intake_job(
    feed: DataFrame, projects: DataFrame, location: str, late_after_hours: int = 24
) -> StreamJob:
    """Build a job that counts messages per UTC measurement date and project in the table ``intake``.

    Dates are never finalised, so late-arriving messages update the published counts.
    """
    keys = ["measured_on", "project"]

    def merge_batch(batch: MicroBatch, store: TableStore) -> Changes:
        flags = (
            f"IF({flag}, 1L, 0L) AS {flag}"
            for flag in ("late", "incomplete", "zero_total")
        )
        counts = join_lookups(
            batch.rows, projects, on="subject_id", how="left"
        ).selectExpr(*keys, "1L AS messages", *flags)
        return Changes(replace={"intake": _merge_counts(store, "intake", counts, keys)})

    # Counting days from the epoch gives the UTC date regardless of the session time zone.
    epoch_day = (
        f"floor(unix_seconds(coalesce(measured_at, sent_at)) / {_SECONDS_PER_DAY})"
    )
    messages = feed.select(
        "message_id",
        "subject_id",
        *to_aliased_columns(
            measured_on=f"date_from_unix_date(INT({epoch_day}))",
            late=f"unix_micros(sent_at) - unix_micros(measured_at) > {late_after_hours * _MICROSECONDS_PER_HOUR}",
            incomplete=f"NOT ({IS_COMPLETE})",
            zero_total=f"{DECIMAL_TOTAL_EXPR} = 0",
        ),
    )
    return _build_monitor_job(messages, location, "intake", merge_batch)
