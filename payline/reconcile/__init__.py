"""Reconciliation of the scores with the legacy workbook's results."""

from payline.reconcile import answer_keys, promoter, supervisor

__all__ = ["answer_keys", "promoter", "supervisor"]
