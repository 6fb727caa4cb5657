"""Analyse A/B experiments on Spark: from daily exports to test results and verdicts."""

import sys

from pyspark import cloudpickle

from armwise.operators.metrics import MessageMetric, Metric
from armwise.operators.significance import SignificanceTest
from armwise.plans.analysis import (
    analyse,
    analyse_activity,
    analyse_folder,
    export_figures,
)
from armwise.plans.incremental import load_new_files
from armwise.plans.loading import load_folder
from armwise.plans.study import Study
from armwise.settings import CLASSIC, CORRECTED, Settings
from armwise.sources.exports import read_folder
from armwise.sources.store import Store
from armwise.sources.tables import ParquetTables, StreamingTables, Tables

__all__ = [
    "CLASSIC",
    "CORRECTED",
    "MessageMetric",
    "Metric",
    "ParquetTables",
    "Settings",
    "SignificanceTest",
    "Store",
    "StreamingTables",
    "Study",
    "Tables",
    "analyse",
    "analyse_activity",
    "analyse_folder",
    "export_figures",
    "load_folder",
    "load_new_files",
    "read_folder",
]

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
