"""Spark jobs to load, maintain and analyse daily exchange rates in a time-series store."""

from ratebook.config import DRAFT_INDEX, FX_INDEX, RateIndex
from ratebook.session import build_session
from ratebook.sources.dataset import Dataset
from ratebook.sources.table import ConcurrentWriteError, Table

__all__ = [
    "DRAFT_INDEX",
    "FX_INDEX",
    "ConcurrentWriteError",
    "Dataset",
    "RateIndex",
    "Table",
    "build_session",
]
