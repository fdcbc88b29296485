"""Cohort definitions and queries for their samples and subjects."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from cytotally.functions.categories import matches_all
from cytotally.operators.reshape import per_population, to_percentages
from cytotally.schema import DAY, RESPONSE_LABELS
from cytotally.sources.tables import Study


@dataclass(frozen=True)
class Cohort:
    """Exact-match filter criteria for a sample and its patient. ``None`` matches any value."""

    condition: str | None = None
    treatment: str | None = None
    sample_type: str | None = None
    day: int | None = None
    sex: str | None = None
    responses: tuple[str, ...] | None = None

    def with_clear_response(self) -> "Cohort":
        """Return a copy restricted to responders and non-responders, as required for response comparisons."""
        allowed = RESPONSE_LABELS if self.responses is None else self.responses
        return replace(
            self, responses=tuple(code for code in RESPONSE_LABELS if code in allowed)
        )

    def patient_test(self) -> Column:
        """Return the filter predicate for patient rows."""
        return matches_all(
            {
                "condition": self.condition,
                "treatment": self.treatment,
                "sex": self.sex,
                "response": self.responses,
            }
        )

    def sample_test(self) -> Column:
        """Return the filter predicate for sample rows."""
        return matches_all({"sample_type": self.sample_type, DAY: self.day})


ALL_SUBJECTS = Cohort()
# Blood (PBMC) samples from melanoma patients on miraclib: all visits for those with a yes/no response, or day 0.
RESPONSE = Cohort("melanoma", "miraclib", "PBMC", responses=("yes", "no"))
BASELINE = Cohort("melanoma", "miraclib", "PBMC", day=0)
BASELINE_RESPONSE = replace(RESPONSE, day=0)
# Day-0 samples from male melanoma patients, for any treatment and sample type.
MALES = Cohort("melanoma", day=0, sex="M")
MALE_RESPONDERS = replace(MALES, responses=("yes",))


def samples_of_type(
    study: Study, sample_type: str, day: int | None = None
) -> DataFrame:
    """Filter stored samples by type and optionally by day, including samples with no matching patient."""
    return study.treatments.filter(
        Cohort(sample_type=sample_type, day=day).sample_test()
    )


def _subject_tables(
    study: Study, cohort: Cohort, attributes: Sequence[str]
) -> list[DataFrame]:
    patient_cols = [name for name in attributes if name != "project"]
    patients = study.patients.filter(cohort.patient_test()).select(
        "subject_id", *patient_cols
    )
    return [patients, study.projects] if "project" in attributes else [patients]


def cohort_samples(
    study: Study, cohort: Cohort, attributes: Sequence[str] = ("response",)
) -> DataFrame:
    """Return the cohort's samples with subject ``attributes``. Requesting ``project`` drops subjects without one."""
    samples = study.treatments.filter(cohort.sample_test())
    return study.with_subjects(samples, *_subject_tables(study, cohort, attributes))


def cohort_percentages(
    study: Study, cohort: Cohort, attributes: Sequence[str] = ("response",)
) -> DataFrame:
    """Return :func:`cohort_samples` with counts converted to percentages, dropping rows with a zero total."""
    return to_percentages(cohort_samples(study, cohort, attributes))


def with_cohort_attributes(
    subjects: DataFrame,
    study: Study,
    cohort: Cohort,
    attributes: Sequence[str] = ("response",),
) -> DataFrame:
    """Filter ``subjects`` to the cohort's patients and add their ``attributes``.

    The input has one row per subject, so there is no key skew and the joins reuse the upstream aggregate's partitioning.
    """
    for table in _subject_tables(study, cohort, attributes):
        subjects = subjects.join(table, "subject_id")
    return subjects


def mean_percentages(samples: DataFrame) -> DataFrame:
    """Return one row per subject with the mean percentage of each population."""
    return (
        to_percentages(samples)
        .groupBy("subject_id")
        .agg(*per_population(lambda name: f"avg({name})"))
    )


def subject_profiles(
    study: Study, cohort: Cohort, attributes: Sequence[str] = ("response",)
) -> DataFrame:
    """Return mean percentages per cohort subject, so subjects are weighted equally regardless of sample count."""
    means = mean_percentages(study.treatments.filter(cohort.sample_test()))
    return with_cohort_attributes(means, study, cohort, attributes)
