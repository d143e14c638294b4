"""Spark jobs that turn flat HR records into a normalized database, maintain it and report on it."""

from crewledger.session import build_session
from crewledger.sources.database import Database

__all__ = ["Database", "build_session"]
