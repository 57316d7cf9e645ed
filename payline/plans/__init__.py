"""Scoring plans of the four sales roles: promoter, supervisor, HID and CF developers."""

from payline.plans import developer, promoter, supervisor

__all__ = ["developer", "promoter", "supervisor"]
