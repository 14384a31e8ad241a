"""Quantification of data-independent acquisition (DIA) proteomics experiments on Spark."""

import sys

from pyspark import cloudpickle

from ionloom.session import build_session
from ionloom.settings import (
    Boosting,
    Cutoffs,
    Estimator,
    Extraction,
    Intake,
    Learning,
    Refit,
)

__all__ = [
    "Boosting",
    "Cutoffs",
    "Estimator",
    "Extraction",
    "Intake",
    "Learning",
    "Refit",
    "build_session",
]

# Pickle the few functions that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
