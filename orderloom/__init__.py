"""Reports, maintenance jobs and change feeds for order-entry data, on Apache Spark."""

from orderloom.session import build_session
from orderloom.sources.tables import Tables
from orderloom.sources.warehouse import Warehouse

__all__ = ["Tables", "Warehouse", "build_session"]
