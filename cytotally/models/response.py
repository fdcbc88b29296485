"""Penalised logistic models that predict response from a subject's baseline cell composition, age and sex."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cytotally.functions.sql import to_aliased_columns
from cytotally.models.logistic import (
    LOG_LOSS,
    PROBABILITY,
    Trainer,
    ModelSpec,
    with_logit,
)
from cytotally.operators.joins import join_lookups
from cytotally.operators.ordering import number_rows
from cytotally.plans.cohorts import Cohort, subject_profiles
from cytotally.schema import POPULATIONS
from cytotally.sources.tables import Study
from cytotally.workspace import checkpoint, create_local_table, checkpoint_and_measure

# The last percentage is omitted because it is determined by the others.
FEATURES = (*POPULATIONS[:-1], "age", "male")
TERMS = ("intercept", *FEATURES)


def build_examples(
    study: Study, cohort: Cohort, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per subject with features, ``extra_columns`` and a ``label`` (1 for yes, 0 for no, else null)."""
    profiles = subject_profiles(
        study, cohort, ["response", "age", "sex", *extra_columns]
    )
    return profiles.selectExpr(
        "* EXCEPT (sex)",
        "IF(sex = 'M', 1, 0) AS male",
        "CASE response WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label",
    )


def _model_table(
    spark: SparkSession, weights: Sequence[float], n_subjects: int
) -> DataFrame:
    """Build the coefficient table that is saved as the model and passed to :func:`score`."""
    rows = [(term, weight, n_subjects) for term, weight in zip(TERMS, weights)]
    return create_local_table(
        spark, rows, "term string, coefficient double, subjects bigint"
    )


def fit_model(examples: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit one ``coefficient`` per ``term`` to :func:`build_examples` output; return no rows unless both labels occur."""
    trainer = Trainer(
        checkpoint(examples.selectExpr("0 AS fold", "label", *FEATURES)), FEATURES
    )
    weights = trainer.fit([ModelSpec(penalty)]).get(ModelSpec(penalty), [])
    return _model_table(examples.sparkSession, weights, trainer.training_size())


def _with_probability(
    examples: DataFrame, weights_by_fold: Mapping[int, Sequence[float]]
) -> DataFrame:
    models = create_local_table(
        examples.sparkSession,
        weights_by_fold.items(),
        "fold int, weights array<double>",
    )
    scored = with_logit(join_lookups(examples, models, on="fold", how="left"), FEATURES)
    return scored.selectExpr(
        "* EXCEPT (fold, weights, logit)", f"{PROBABILITY} AS probability"
    )


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add a saved model's response ``probability`` to :func:`build_examples` output; null if the model is empty."""
    coefficients = dict(model.select("term", "coefficient").collect())
    weights = {0: [coefficients[term] for term in TERMS]} if coefficients else {}
    return _with_probability(examples.withColumn("fold", lit(0)), weights)


def cross_fit(
    examples: DataFrame, n_folds: int = 10, penalty: float = 1.0
) -> tuple[DataFrame, DataFrame]:
    """Return out-of-fold predictions for every subject, and the model fitted on all subjects."""
    with_folds = checkpoint(
        examples.withColumn(
            "fold", pmod(xxhash64("subject_id"), lit(n_folds)).cast("int")
        )
    )
    trainer = Trainer(with_folds, FEATURES)
    fitted = trainer.fit(
        [ModelSpec(penalty, held_out) for held_out in (None, *range(n_folds))]
    )
    full_model = _model_table(
        examples.sparkSession,
        fitted.pop(ModelSpec(penalty), []),
        trainer.training_size(),
    )
    return (
        _with_probability(
            with_folds, {spec.held_out: weights for spec, weights in fitted.items()}
        ),
        full_model,
    )


def _assign_folds_by_project(examples: DataFrame, n_folds: int) -> DataFrame:
    """Assign whole projects to folds round-robin, in name order."""
    projects = number_rows(
        examples.select("project").distinct(), ["project"], "place", start=0
    )
    lookup = checkpoint_and_measure(
        projects.select("project", (col("place") % n_folds).cast("int").alias("fold"))
    )
    return join_lookups(examples, lookup, on="project").drop("project")


def validate_by_project(
    examples: DataFrame, penalties: Sequence[int] = (1, 100, 10_000), n_folds: int = 5
) -> DataFrame:
    """Cross-validate by project, returning the held-out ``log_loss`` per penalty and fold."""
    labelled = checkpoint(
        examples.filter("label IS NOT NULL").select("project", "label", *FEATURES)
    )
    with_folds = checkpoint(_assign_folds_by_project(labelled, n_folds))
    trainer = Trainer(with_folds, FEATURES)
    fitted = trainer.fit(
        [ModelSpec(penalty, fold) for penalty in penalties for fold in trainer.folds]
    )
    models = create_local_table(
        examples.sparkSession,
        [
            (penalty, fold, trainer.training_size(fold), weights)
            for (penalty, fold), weights in fitted.items()
        ],
        "penalty int, fold int, train_subjects bigint, weights array<double>",
    )
    return (
        with_logit(join_lookups(with_folds, models, on="fold"), FEATURES)
        .groupBy("penalty", "fold", "train_subjects")
        .agg(*to_aliased_columns(test_subjects="count(*)", log_loss=f"avg({LOG_LOSS})"))
    )
