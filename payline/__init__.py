"""payline: sales-incentive scoring and reconciliation on Apache Spark.

Raw spreadsheet extracts are staged into keyed tables, routes and supervisors
are scored against weighted KPI targets with adherence gates and payout
ladders, and the scores are reconciled with a legacy workbook's results.
"""

__version__ = "0.1.0"
