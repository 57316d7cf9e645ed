"""Staging jobs: raw extracts to typed, keyed tables."""

from payline.staging.tables import (
    ROUTE_ROSTER_COLUMNS,
    SUPERVISOR_KPIS,
    monthly_red_of,
    plan_ladder,
    promoter_agents,
    route_dimension,
    route_roster_rows,
    stage_actuals,
    stage_adherence,
    stage_agents,
    stage_ladder,
    stage_monthly_red,
    stage_route_roster,
    stage_route_weights,
    stage_supervisor_roster,
    stage_supervisor_weights,
    stage_targets,
    supervisor_roster_rows,
)

__all__ = [
    "ROUTE_ROSTER_COLUMNS",
    "SUPERVISOR_KPIS",
    "monthly_red_of",
    "plan_ladder",
    "promoter_agents",
    "route_dimension",
    "route_roster_rows",
    "stage_actuals",
    "stage_adherence",
    "stage_agents",
    "stage_ladder",
    "stage_monthly_red",
    "stage_route_roster",
    "stage_route_weights",
    "stage_supervisor_roster",
    "stage_supervisor_weights",
    "stage_targets",
    "supervisor_roster_rows",
]
