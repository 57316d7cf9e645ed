"""Column expressions: text cleaning, number parsing and scoring rules."""

from payline.functions import scoring, text

__all__ = ["scoring", "text"]
