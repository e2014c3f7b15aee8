"""Sales ledger, comparable-day report, audits and analytics for retail point-of-sale data."""

from tillbook.config import Mode, ReportConfig
from tillbook.session import build_session
from tillbook.sources import Sources, Warehouse

__all__ = ["Mode", "ReportConfig", "Sources", "Warehouse", "build_session"]
