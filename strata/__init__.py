"""A layered store for genetic variant calls on Apache Spark: CSV files to RAW, INT and FINAL."""

from strata.errors import (
    BadNumberError,
    ConcurrentWriteError,
    RefusedFileError,
    StoreError,
)
from strata.plans.layers import Lineage
from strata.plans.loading import load_history
from strata.plans.weekly import run_backlog, run_weekly
from strata.session import build_session
from strata.sources.deliveries import Delivery
from strata.sources.store import Store

__all__ = [
    "BadNumberError",
    "ConcurrentWriteError",
    "Delivery",
    "Lineage",
    "RefusedFileError",
    "Store",
    "StoreError",
    "build_session",
    "load_history",
    "run_backlog",
    "run_weekly",
]
