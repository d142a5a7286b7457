"""Validated ingest, snapshots and reports for hiring data, on Apache Spark."""

from hireledger.schemas import DEPARTMENTS, HIRES, JOBS
from hireledger.session import build_session
from hireledger.storage.store import Store

__all__ = ["DEPARTMENTS", "HIRES", "JOBS", "Store", "build_session"]
__version__ = "0.1.0"
