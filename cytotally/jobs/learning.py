"""Machine learning jobs: response models, immune profile clustering, batch effects and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cytotally.models import clusters, covariance, effects, response
from cytotally.operators.joins import join_lookups
from cytotally.operators.neighbours import nearest_neighbours
from cytotally.operators.reshape import to_percentages
from cytotally.plans.cohorts import (
    BASELINE,
    BASELINE_RESPONSE,
    ALL_SUBJECTS,
    Cohort,
    cohort_percentages,
    mean_percentages,
    samples_of_type,
    subject_profiles,
)
from cytotally.plans.exports import validate_export
from cytotally.schema import POPULATIONS, RESPONSE_LABELS
from cytotally.sources.sinks import ReportFolder
from cytotally.sources.tables import Study, open_study, read_table
from cytotally.workspace import checkpoint_and_measure

RESPONSE_MODEL = "response_model"
CLUSTER_CENTRES = "cluster_centres"


def _read_export_as_study(spark: SparkSession, data_dir: str) -> Study:
    """Return the flat export's valid rows as a ``Study`` without loading them into a store."""
    validated = validate_export(read_table(spark, data_dir, "cell_counts"))
    return Study.of(patients=validated.subjects, treatments=validated.samples)


def response_model_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cohort: Cohort = BASELINE_RESPONSE,
) -> DataFrame:
    """Fit and save a response model on baseline cell composition, age and sex, and return its odds ratios."""
    model = response.fit_model(
        response.build_examples(open_study(spark, data_dir), cohort)
    )
    ReportFolder(spark, output).write_parquet(RESPONSE_MODEL, model.coalesce(1))
    return model.selectExpr("term", "exp(coefficient) AS odds_ratio", "subjects")


def response_model_validation(
    spark: SparkSession, data_dir: str, cohort: Cohort = BASELINE_RESPONSE
) -> DataFrame:
    """Select the response model's regularization penalty by cross-validating on held-out projects."""
    return response.validate_by_project(
        response.build_examples(open_study(spark, data_dir), cohort, ["project"])
    )


def response_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cohort: Cohort = BASELINE,
) -> DataFrame:
    """Predict each patient's out-of-fold response probability, and save a model."""
    predictions, model = response.cross_fit(
        response.build_examples(open_study(spark, data_dir), cohort)
    )
    ReportFolder(spark, output).write_parquet(RESPONSE_MODEL, model.coalesce(1))
    return predictions.select("subject_id", "response", "probability")


def export_response_scores(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    cohort: Cohort = BASELINE,
) -> DataFrame:
    """Score the flat export's patients with the model in ``models``; if omitted, fit one on the study first."""
    folder = ReportFolder(spark, models)
    if models is None:
        response_model_fit(spark, data_dir, folder.location, cohort)
    patients = response.build_examples(_read_export_as_study(spark, data_dir), cohort)
    return response.score(patients, folder.read_parquet(RESPONSE_MODEL)).select(
        "subject_id", "response", "probability"
    )


def immune_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 4,
    sample_type: str = "PBMC",
) -> DataFrame:
    """Cluster subjects into immune types by baseline cell composition, and save the cluster centres."""
    profiles = mean_percentages(
        samples_of_type(open_study(spark, data_dir), sample_type, day=0)
    )
    clustered, centres = clusters.cluster_profiles(profiles, k)
    ReportFolder(spark, output).write_parquet(CLUSTER_CENTRES, centres.coalesce(1))
    return clustered


def export_immune_types(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    sample_type: str = "PBMC",
) -> DataFrame:
    """Assign the flat export's subjects to the clusters saved in ``models``; if omitted, cluster the study first."""
    folder = ReportFolder(spark, models)
    if models is None:
        immune_profile_clusters(
            spark, data_dir, folder.location, sample_type=sample_type
        )
    profiles = mean_percentages(
        samples_of_type(_read_export_as_study(spark, data_dir), sample_type, day=0)
    )
    return clusters.assign_clusters(profiles, folder.read_parquet(CLUSTER_CENTRES))


def similar_patients(
    spark: SparkSession, data_dir: str, cohort: Cohort = BASELINE, k: int = 5
) -> DataFrame:
    """Return each patient's ``k`` nearest labelled neighbours by baseline cell composition, with their responses."""
    profiles = checkpoint_and_measure(
        subject_profiles(open_study(spark, data_dir), cohort)
    )
    labelled = profiles.filter(col("response").isin(*RESPONSE_LABELS))
    neighbours = nearest_neighbours(
        profiles.rows, labelled.rows, "subject_id", POPULATIONS, k
    )
    outcomes = labelled.select(
        col("subject_id").alias("neighbour_id"),
        col("response").alias("neighbour_response"),
    )
    return join_lookups(neighbours, outcomes, on="neighbour_id").select(
        "subject_id", "position", "neighbour_id", "neighbour_response", "distance"
    )


def composition_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sample_type: str = "PBMC",
) -> DataFrame:
    """Compute the principal components of cell composition, and write each sample's component scores."""
    percentages = to_percentages(
        samples_of_type(open_study(spark, data_dir), sample_type)
    )
    components, scores = covariance.principal_components(percentages)
    ReportFolder(spark, output).write_parquet("component_scores", scores)
    return components


def unusual_samples(
    spark: SparkSession, data_dir: str, threshold: float = covariance.OUTLIER_THRESHOLD
) -> DataFrame:
    """Find multivariate outliers in cell composition by Mahalanobis distance within each sample type."""
    percentages = to_percentages(open_study(spark, data_dir).treatments)
    outliers = covariance.find_mahalanobis_outliers(
        percentages, ["sample_type"], threshold
    )
    return outliers.select(
        "treatment_id", "subject_id", "sample", "sample_type", "distance_squared"
    )


def project_batch_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's batch effect, adjusting for condition, treatment and sample type."""
    attributes = ["project", "condition", "treatment"]
    percentages = cohort_percentages(
        open_study(spark, data_dir), ALL_SUBJECTS, attributes
    )
    return effects.adjusted_means(percentages, [*attributes, "sample_type"])
