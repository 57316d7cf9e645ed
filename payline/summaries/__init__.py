"""Summary tables of staging, scoring and reconciliation runs."""

from payline.summaries import reports

__all__ = ["reports"]
