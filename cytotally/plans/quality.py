"""Data quality checks on exports and the store, for issues that would fail a load or distort an analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    least,
    lit,
    min_by,
    struct,
)

from cytotally.functions.categories import normalize_spelling
from cytotally.functions.composition import row_total
from cytotally.functions.parsing import parse_integer
from cytotally.functions.sql import NamedExpressions, to_aliased_columns
from cytotally.operators.components import connected_components
from cytotally.operators.constraints import (
    find_orphan_keys,
    find_duplicate_candidates,
    find_duplicate_keys,
)
from cytotally.operators.dedup import keep_first
from cytotally.operators.joins import join_lookups
from cytotally.operators.quantiles import exact_quantiles
from cytotally.operators.reshape import (
    aggregate_populations,
    aggregate_to_rows,
    emit_rows,
    to_percentages,
    union_all,
)
from cytotally.plans import faults
from cytotally.plans.cohorts import BASELINE
from cytotally.plans.exports import clean_text, conform_to_schema, summarise_faults
from cytotally.schema import (
    POPULATIONS,
    SAMPLE_COLUMNS,
    SAMPLE_KEY,
    SUBJECT_ATTRIBUTES,
    UNKNOWN_RESPONSE,
)
from cytotally.sources.tables import Study
from cytotally.workspace import checkpoint

# Expected range of most sample totals. Only used to speed up the median search.
_EXPECTED_TOTAL_RANGE = (0.0, 500_000.0)


def build_required_value_report(export: DataFrame) -> DataFrame:
    """Count missing and invalid values per required column. Attributes are checked only on a subject's first row."""

    def build_check(
        column: str, count_col: str, first_row_col: str
    ) -> NamedExpressions:
        def count_violations(mask: int) -> str:
            return f"coalesce(sum({count_col}) FILTER (WHERE {faults.has_any_fault(mask)}), 0)"

        is_violated = (
            f"{count_col} > 0 AND {faults.has_any_fault(faults.fault_mask(column))}"
        )
        return {
            "column_name": f"'{column}'",
            "checked_rows": f"coalesce(sum({count_col}), 0)",
            "missing_rows": count_violations(faults.missing_bit(column)),
            "invalid_rows": count_violations(faults.invalid_bit(column)),
            "first_violation": f"min({first_row_col}) FILTER (WHERE {is_violated})",
        }

    is_subject_missing = faults.has_any_fault(faults.missing_bit("subject"))
    fault_summary = summarise_faults(export).withColumn(
        "subjects", expr(f"IF({is_subject_missing}, 0, subjects)")
    )
    sample_checks = [
        build_check(column, "row_count", "first_row")
        for column in faults.REQUIRED_ON_SAMPLES
    ]
    subject_checks = [
        build_check(column, "subjects", "first_opening")
        for column in faults.REQUIRED_ATTRIBUTES
    ]
    return aggregate_to_rows(fault_summary, [], sample_checks + subject_checks)


def build_duplicate_key_report(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate key values. ``keys`` maps each key name to a single-column DataFrame."""
    return union_all(
        find_duplicate_keys(values.toDF("key"), "key").select(
            lit(name).alias("key_name"),
            col("key").cast("string").alias("key_value"),
            "occurrences",
        )
        for name, values in keys.items()
    )


def build_orphan_report(
    projects: DataFrame, child_tables: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Report subjects missing from ``projects``. ``child_tables`` maps a table name to its rows and id column."""
    child_rows = union_all(
        table.select(
            lit(name).alias("table_name"), "subject_id", col(id_col).alias("row_id")
        )
        for name, (table, id_col) in child_tables.items()
    )
    orphans = find_orphan_keys(
        child_rows,
        projects,
        "subject_id",
        F.min("row_id").alias("first_id"),
        by=["table_name"],
    )
    return orphans.select("table_name", "subject_id", "orphan_rows", "first_id")


def classify_sample_changes(export: DataFrame, treatments: DataFrame) -> DataFrame:
    """Classify each sample of the export's subjects as ``added``, ``dropped``, ``changed`` or ``same``.

    Both sides are counted per distinct row, so duplicates are compared by count without collecting or pairing them.
    """
    incoming = conform_to_schema(export).dropna(subset=list(SAMPLE_KEY))
    stored = join_lookups(
        treatments,
        incoming.select("subject_id").distinct(),
        on="subject_id",
        how="semi",
    )
    combined = stored.selectExpr(*SAMPLE_COLUMNS, "true AS stored").union(
        incoming.selectExpr(*SAMPLE_COLUMNS, "false")
    )
    versions = combined.groupBy(*SAMPLE_COLUMNS).agg(
        *to_aliased_columns(before="count_if(stored)", after="count_if(NOT stored)")
    )
    return versions.groupBy(*SAMPLE_KEY).agg(
        *to_aliased_columns(
            stored_rows="sum(before)",
            export_rows="sum(after)",
            status="""CASE WHEN sum(before) = 0 THEN 'added' WHEN sum(after) = 0 THEN 'dropped'
                           WHEN every(before = after) THEN 'same' ELSE 'changed' END""",
        )
    )


def compute_drift(export: DataFrame, treatments: DataFrame) -> DataFrame:
    """Compute the drift in mean percentage from the store, per exported sample type and population.

    ``shift`` is in standard deviations of the stored percentages. Export rows need a type and five valid counts.
    """

    def build_drift_metrics(population: str) -> NamedExpressions:
        stored_filter = "FILTER (WHERE stored)"
        export_filter = "FILTER (WHERE NOT stored)"
        return {
            "stored_n": f"count(*) {stored_filter}",
            "export_n": f"count(*) {export_filter}",
            "stored_mean": f"avg({population}) {stored_filter}",
            "export_mean": f"avg({population}) {export_filter}",
            "spread": f"IF(min({population}) {stored_filter} < max({population}) {stored_filter}, stddev_samp({population}) {stored_filter}, NULL)",
        }

    columns = ("sample_type", *POPULATIONS)
    incoming = (
        conform_to_schema(export)
        .dropna(subset=list(columns))
        .selectExpr(*columns, "false AS stored")
    )
    combined = to_percentages(incoming.union(treatments.selectExpr(*columns, "true")))
    metrics = aggregate_populations(
        combined, ["sample_type"], build_drift_metrics
    ).filter("export_n > 0")
    return metrics.selectExpr(
        "* EXCEPT (spread)", "(export_mean - stored_mean) / spread AS shift"
    )


def find_attribute_conflicts(export: DataFrame) -> DataFrame:
    """Find export rows that conflict with their subject's first row, per attribute. Ages are compared as numbers."""
    cleaned = clean_text(export).filter("subject_id IS NOT NULL")
    rows = cleaned.select(
        "subject_id", "source_order", struct(*SUBJECT_ATTRIBUTES).alias("stated")
    )
    first_rows = keep_first(rows, ["subject_id"], ["source_order"]).selectExpr(
        "subject_id", "stated AS kept"
    )
    mismatches = join_lookups(rows, first_rows, on="subject_id").filter(
        "stated != kept"
    )

    def build_comparison(attribute: str) -> NamedExpressions:
        return {
            "attribute": f"'{attribute}'",
            "kept_value": f"kept.{attribute}",
            "value": f"stated.{attribute}",
        }

    values = emit_rows(
        mismatches,
        ["subject_id", "source_order"],
        map(build_comparison, SUBJECT_ATTRIBUTES),
    )
    same_age = (col("attribute") == "age") & (
        parse_integer("value") == parse_integer("kept_value")
    )
    conflicts = values.filter("value IS NOT NULL AND NOT value <=> kept_value").filter(
        ~same_age.eqNullSafe(True)
    )
    return conflicts.groupBy("subject_id", "attribute", "kept_value").agg(
        min_by("value", "source_order").alias("other_value"),
        F.min("source_order").alias("first_conflict"),
        count("*").alias("conflict_rows"),
    )


def find_duplicate_samples(treatments: DataFrame) -> DataFrame:
    """Classify duplicate sample names as ``copy``, ``rerun`` (different values) or ``shared`` (multiple subjects)."""
    versions = (
        find_duplicate_candidates(treatments, "sample")
        .groupBy(*SAMPLE_COLUMNS)
        .agg(
            *to_aliased_columns(
                copies="count(*)",
                first_id="min(treatment_id)",
                last_id="max(treatment_id)",
            )
        )
    )
    sample_stats = versions.groupBy("sample").agg(
        *to_aliased_columns(
            row_count="sum(copies)",
            subject_count="count(DISTINCT subject_id)",
            version_count="count(*)",
            first_id="min(first_id)",
            last_id="max(last_id)",
        )
    )
    kind = "CASE WHEN subject_count > 1 THEN 'shared' WHEN version_count = 1 THEN 'copy' ELSE 'rerun' END"
    return sample_stats.filter("row_count > 1").withColumn("kind", expr(kind))


def find_connected_subjects(treatments: DataFrame) -> DataFrame:
    """Find subjects transitively connected by shared sample names, with their ``group_id`` and ``group_size``.

    Each subject is linked to the minimum subject id of the sample name, so the edge count is linear, not quadratic.
    """
    candidates = checkpoint(
        find_duplicate_candidates(treatments.select("sample", "subject_id"), "sample")
    )
    anchors = candidates.groupBy("sample").agg(F.min("subject_id").alias("anchor"))
    members = connected_components(
        join_lookups(candidates, anchors, on="sample").select("subject_id", "anchor")
    )
    groups = members.groupBy("component").agg(
        *to_aliased_columns(group_id="min(node)", group_size="count(*)")
    )
    return join_lookups(members, groups, on="component").selectExpr(
        "node AS subject_id", "group_id", "group_size"
    )


def find_spelling_variants(study: Study) -> DataFrame:
    """Find category values that differ from a more common one only in surrounding spaces or ASCII case."""
    patients = study.patients.unpivot(
        [], ["condition", "sex", "treatment", "response"], "column_name", "value"
    )
    samples = study.treatments.unpivot([], ["sample_type"], "column_name", "value")
    counts = (
        patients.union(samples)
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    window = Window.partitionBy("column_name", normalize_spelling("value")).orderBy(
        desc("row_count"), "value"
    )
    most_common = {
        "usual_value": first("value").over(window),
        "usual_count": first("row_count").over(window),
    }
    return counts.withColumns(most_common).filter("value != usual_value")


def build_quality_scorecard(study: Study) -> DataFrame:
    """Count, per project, the subjects and samples that would distort or be excluded from the analyses."""
    flagged = study.treatments.select(
        "subject_id",
        row_total().alias("total"),
        (least(*POPULATIONS) < 0).alias("negative"),
        BASELINE.sample_test().alias("baseline"),
    )
    samples = checkpoint(
        join_lookups(flagged, study.projects, on="subject_id").selectExpr(
            "project",
            "total",
            "negative",
            "IF(baseline, subject_id, NULL) AS baseline_subject",
        )
    )
    count_exprs = {
        "with_baseline": "count(DISTINCT baseline_subject)",
        "samples": "count(*)",
        "zero_total": "count_if(total = 0)",
        "negative_count": "count_if(negative)",
    }
    sample_counts = samples.groupBy("project").agg(*to_aliased_columns(**count_exprs))
    medians = exact_quantiles(
        samples, ["project"], ["total"], {"median": 0.5}, span=_EXPECTED_TOTAL_RANGE
    )
    subject_counts = (
        study.projects.join(study.patients, "subject_id", "left")
        .groupBy("project")
        .agg(
            *to_aliased_columns(
                subjects="count(*)",
                unknown_response=f"count_if(response = '{UNKNOWN_RESPONSE}')",
            )
        )
    )
    projects = (
        subject_counts.join(sample_counts, "project", "left")
        .fillna(0, list(count_exprs))
        .join(medians, "project", "left")
    )
    return projects.selectExpr(
        *subject_counts.columns,
        "subjects - with_baseline AS without_baseline",
        "samples",
        "zero_total",
        "negative_count",
        "total.median AS median_total",
    )
