"""Look up plans by name and load their equivalent SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame

from fleetgauge.plans.graph import queries as graph
from fleetgauge.plans.live import queries as live
from fleetgauge.plans.meters import queries as meters
from fleetgauge.plans.models import queries as models
from fleetgauge.plans.security import queries as security
from fleetgauge.plans.traffic import queries as traffic
from fleetgauge.plans.upkeep import queries as upkeep

Plan = Callable[..., DataFrame]


def all_plans() -> dict[str, Plan]:
    return {
        name: plan
        for module in (meters, traffic, graph, security, upkeep, live, models)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql(plan: Plan) -> str | None:
    """Return the DuckDB SQL equivalent to a plan with default parameters, or None if it has none.

    The query expects views named after the input tables.
    """
    sql_path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    if not sql_path.is_file():
        return None
    shared_ctes = (files(__package__) / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
