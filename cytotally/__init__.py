"""Cohort analytics over immune-cell counts, built on Apache Spark."""

from cytotally.plans.cohorts import Cohort
from cytotally.session import create_session
from cytotally.sources.store import TableStore
from cytotally.sources.tables import Study, open_study

__all__ = ["Cohort", "Study", "TableStore", "create_session", "open_study"]
