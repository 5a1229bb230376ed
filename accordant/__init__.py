"""Reconcile messy tables from many sources into one audited dataset, on Spark."""

from accordant.config import Config
from accordant.operators.validation import validate
from accordant.plans.harmonization import Harmonization, harmonize_table
from accordant.session import build_session
from accordant.sources.entities import iso_countries, load_entities
from accordant.sources.source import Source

__version__ = "0.2.0"

__all__ = [
    "Config",
    "Harmonization",
    "Source",
    "build_session",
    "harmonize_table",
    "iso_countries",
    "load_entities",
    "validate",
]
