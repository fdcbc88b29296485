"""Reference implementations, in pandas and NumPy, of jobs that cannot be expressed in SQL. Each takes a data folder."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd

from tests.support import query_pandas

POPULATION_NAMES = ["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"]
FEATURES = [*POPULATION_NAMES[:4], "age", "male"]

PBMC_FILTER = "sample_type = 'PBMC'"
TREATED_FILTER = f"{PBMC_FILTER} AND condition = 'melanoma' AND treatment = 'miraclib'"
LABELLED_FILTER = f"{TREATED_FILTER} AND response IN ('yes', 'no')"

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(400)


def percentages(folder: str, where: str = "true") -> pd.DataFrame:
    """Load stored samples that have a non-zero total, with their percentages, ``day`` and subject attributes."""
    total = " + ".join(POPULATION_NAMES)
    percentage_exprs = ", ".join(
        f"100 * {name}::DOUBLE / ({total}) AS {name}" for name in POPULATION_NAMES
    )
    return query_pandas(
        folder,
        f"""SELECT * REPLACE ({percentage_exprs}), time_from_treatment_start AS day
            FROM treatments LEFT JOIN patients USING (subject_id) LEFT JOIN projects USING (subject_id)
            WHERE {total} <> 0 AND {where}""",
    )


def load_subject_profiles(folder: str, where: str) -> pd.DataFrame:
    """Return each subject's mean percentages and attributes, indexed by ``subject_id``."""
    attributes = dict.fromkeys(["project", "response", "age", "sex"], "first")
    subjects = (
        percentages(folder, where)
        .groupby("subject_id")
        .agg(dict.fromkeys(POPULATION_NAMES, "mean") | attributes)
    )
    return subjects.assign(male=subjects.sex == "M")


def split_by_response(df: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        df.loc[df.response == response, column].to_numpy() for response in ("yes", "no")
    )


def student_t_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value by integrating the density over angles from 0 to ``atan(sqrt(dof) / |t|)``."""
    max_angle = math.atan2(math.sqrt(dof), abs(t))
    nodes = (_NODES + 1) / 2
    integral = _WEIGHTS @ (
        np.sin(max_angle * nodes**2) ** (dof - 1) * max_angle * nodes
    )
    return float(
        2
        * integral
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )


def _welch_test(yes: np.ndarray, no: np.ndarray) -> tuple:
    mean_diff = yes.mean() - no.mean() if len(yes) and len(no) else None
    if min(len(yes), len(no)) < 2 or np.ptp(yes) == np.ptp(no) == 0:
        return len(yes), len(no), mean_diff, None, None, None
    a = yes.var(ddof=1) / len(yes)
    b = no.var(ddof=1) / len(no)
    t = mean_diff / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a**2 / (len(yes) - 1) + b**2 / (len(no) - 1))
    return len(yes), len(no), mean_diff, t, dof, student_t_p_value(t, dof)


def welch_tests(folder: str) -> list[tuple]:
    subjects = load_subject_profiles(folder, LABELLED_FILTER)
    return [
        (name, *_welch_test(*split_by_response(subjects, name)))
        for name in POPULATION_NAMES
    ]


def change_tests(folder: str) -> Iterator[tuple]:
    samples = percentages(folder, LABELLED_FILTER)

    def get_nearest_visits(day: int, window: int) -> pd.DataFrame:
        candidates = (
            samples.assign(off=abs(samples.day - day))
            .query("off <= @window")
            .sort_values(["off", "day", "treatment_id"])
        )
        return candidates.groupby(["subject_id", "response"])[POPULATION_NAMES].first()

    for day in (7, 14, 28):
        changes = (
            (get_nearest_visits(day, 3) - get_nearest_visits(0, 0))
            .dropna()
            .reset_index()
        )
        yield from (
            (day, name, *_welch_test(*split_by_response(changes, name)))
            for name in POPULATION_NAMES
            if len(changes)
        )


def screened_projects(folder: str) -> list[tuple]:
    projects = load_subject_profiles(folder, LABELLED_FILTER).groupby("project")
    tests = [
        (project, name, *_welch_test(*split_by_response(subjects, name)))
        for project, subjects in projects
        for name in POPULATION_NAMES
    ]
    tests = sorted(
        (test for test in tests if test[-1] is not None), key=lambda test: test[-1]
    )
    scaled_p_values = [
        test[-1] * len(tests) / rank for rank, test in enumerate(tests, start=1)
    ]
    return [
        (*test, min(1.0, *scaled_p_values[index:])) for index, test in enumerate(tests)
    ]


def rank_tests(folder: str) -> Iterator[tuple]:
    samples = percentages(folder, LABELLED_FILTER)
    for name in POPULATION_NAMES:
        yes, no = split_by_response(samples, name)
        n, num_pairs = len(samples), len(yes) * len(no)
        if not num_pairs:
            yield name, len(yes), len(no), None, None, None, None
            continue
        u = (yes[:, None] > no).sum() + (yes[:, None] == no).sum() / 2
        tie_counts = samples[name].value_counts().to_numpy()
        z = (u - num_pairs / 2) / math.sqrt(
            num_pairs
            / 12
            * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
        )
        yield name, len(yes), len(no), u, u / num_pairs, z, math.erfc(
            abs(z) / math.sqrt(2)
        )


def trim_outliers(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Remove box-plot outliers until none remain. Return the inliers and the number of iterations that removed any."""
    q1, q3 = np.quantile(values, [0.25, 0.75])
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    if len(inliers) == len(values):
        return inliers, 0
    inliers, iterations = trim_outliers(inliers)
    return inliers, iterations + 1


def trimmed_means(folder: str) -> Iterator[tuple]:
    for response, samples in percentages(folder, LABELLED_FILTER).groupby("response"):
        for name in POPULATION_NAMES:
            inliers, iterations = trim_outliers(samples[name].to_numpy())
            std = inliers.std(ddof=1) if len(inliers) > 1 else None
            yield name, response, len(inliers), len(samples) - len(
                inliers
            ), iterations, inliers.mean(), std


def _build_design_matrix(subjects: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(subjects)), subjects[FEATURES].to_numpy(float)])


def predict_probabilities(subjects: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_build_design_matrix(subjects) @ weights))


def fit_logistic_regression(subjects: pd.DataFrame, penalty: float = 1.0) -> np.ndarray:
    x = _build_design_matrix(subjects)
    y = (subjects.response == "yes").to_numpy()
    weights = np.zeros(x.shape[1])
    ridge = np.diag([0.0] + [penalty] * len(FEATURES))
    for _ in range(50):
        p = predict_probabilities(subjects, weights)
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ weights
        )
    return weights


def odds_ratios(folder: str) -> list[tuple]:
    subjects = load_subject_profiles(folder, f"{LABELLED_FILTER} AND day = 0")
    weights = (
        fit_logistic_regression(subjects) if subjects.response.nunique() == 2 else []
    )
    return [
        (term, math.exp(weight), len(subjects))
        for term, weight in zip(["intercept", *FEATURES], weights)
    ]


def held_out_losses(folder: str) -> Iterator[tuple]:
    subjects = load_subject_profiles(
        folder, f"{LABELLED_FILTER} AND day = 0 AND project IS NOT NULL"
    )
    folds = subjects.project.map(
        {
            project: index % 5
            for index, project in enumerate(sorted(set(subjects.project)))
        }
    )
    for fold, test in subjects.groupby(folds):
        train = subjects[folds != fold]
        if train.response.nunique() < 2:
            continue
        for penalty in (1, 100, 10_000):
            margins = (
                _build_design_matrix(test)
                @ fit_logistic_regression(train, penalty)
                * np.where(test.response == "yes", 1, -1)
            )
            yield penalty, fold, len(train), len(test), np.logaddexp(0, -margins).mean()


def components(folder: str) -> Iterator[tuple]:
    values = percentages(folder, PBMC_FILTER)[POPULATION_NAMES].to_numpy()
    if len(values) > 1:
        _, singular_values, axes = np.linalg.svd(
            values - values.mean(axis=0), full_matrices=False
        )
        variances = singular_values**2 / (len(values) - 1)
        for component, variance, axis in zip(
            range(1, 5), variances[variances > 1e-9], axes
        ):
            yield component, variance, variance / variances.sum(), *(
                axis * np.sign(max(axis, key=abs))
            )


def distant_samples(folder: str) -> Iterator[tuple]:
    for _, samples in percentages(folder).groupby("sample_type"):
        centred = (
            samples[POPULATION_NAMES[:4]] - samples[POPULATION_NAMES[:4]].mean()
        ).to_numpy()
        if len(samples) >= 5 and np.linalg.eigvalsh(np.cov(centred.T)).min() >= 1e-9:
            distances = np.sum(
                centred @ np.linalg.inv(np.cov(centred.T)) * centred, axis=1
            )
            scored_samples = samples[
                ["treatment_id", "subject_id", "sample", "sample_type"]
            ].assign(distance=distances)
            yield from scored_samples[distances > 18.467].itertuples(index=False)


def adjusted_means(folder: str) -> Iterator[tuple]:
    samples = percentages(folder, "project IS NOT NULL AND patient_id IS NOT NULL")
    factors = ("project", "condition", "treatment", "sample_type")
    levels = [
        (factor, level) for factor in factors for level in samples[factor].unique()
    ]
    if levels:
        x = np.column_stack(
            [samples[factor] == level for factor, level in levels]
        ).astype(float)
        means = samples[POPULATION_NAMES].mean().to_numpy()
        effects = np.linalg.solve(
            x.T @ x + np.eye(len(levels)),
            x.T @ (samples[POPULATION_NAMES].to_numpy() - means),
        )
        for level, n, adjusted in zip(levels, x.sum(axis=0), effects + means):
            yield from (
                (name, *level, int(n), value)
                for name, value in zip(POPULATION_NAMES, adjusted)
            )


def _fit_mixed_model(df: pd.DataFrame, name: str) -> tuple:
    """Fit a random-intercept model by least squares on quasi-demeaned data, grid-searching the variance ratio."""
    is_responder = (df.response == "yes") * 1.0
    model_frame = pd.DataFrame(
        {
            "one": 1.0,
            "r": is_responder,
            "day": df.day,
            "both": is_responder * df.day,
            "y": df[name],
        }
    )
    subjects = model_frame.groupby(df.subject_id)
    values = model_frame.to_numpy()
    means = subjects.transform("mean").to_numpy()
    sizes = subjects.y.transform("size").to_numpy()

    def fit(ratio: float) -> tuple:
        whitened = values - (1 - (1 + sizes * ratio) ** -0.5)[:, None] * means
        effects, (rss,), *_ = np.linalg.lstsq(whitened[:, :4], whitened[:, 4])
        deviance = len(df) * math.log(rss) + np.sum(np.log1p(sizes * ratio) / sizes)
        return deviance, *effects, ratio * rss / len(df), rss / len(df)

    low, high = 0.0, 100.0
    for _ in range(12):
        grid = np.linspace(low, high, 17)
        best_index = int(np.argmin([fit(ratio)[0] for ratio in grid]))
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, 16)]
    return name, len(df), subjects.ngroups, *fit(low)[1:]


def mixed_models(folder: str) -> list[tuple]:
    samples = percentages(folder, f"{LABELLED_FILTER} AND day >= 0")
    return [
        _fit_mixed_model(samples, name)
        for name in POPULATION_NAMES
        if samples.subject_id.duplicated().any()
    ]


def compute_best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest sum of squared distances across ten converged runs of Lloyd's algorithm."""
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        prev_centroids = None
        while not np.array_equal(centroids, prev_centroids):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            prev_centroids = centroids
            centroids = (
                pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)
