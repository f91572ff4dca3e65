"""Spark operations warehouse: ingest raw records and reports, apply schemas, and publish KPIs."""

from tallyhouse.models import Model, Tables
from tallyhouse.session import build_session
from tallyhouse.settings import Settings
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["Model", "Settings", "Tables", "Warehouse", "build_session"]
