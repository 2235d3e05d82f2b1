"""Table configuration for the staged load. Adding a table only requires a target and an entry in the control list."""

import logging

from pyspark.sql import DataFrame

from clinicmart.functions.text import fold_literal
from clinicmart.sources.warehouse import Warehouse

# The HR system stages these every night, whether or not they are being loaded.
DEFAULT_STAGED_TABLES = ("employees", "pay_summary")

_log = logging.getLogger(__name__)


def get_load_modes(warehouse: Warehouse) -> dict[str, str]:
    """Return the load mode of each table in ``load_control``. Entries without a target are logged and skipped."""
    modes: dict[str, str] = {}
    for entry in warehouse.codes.settings("load_control"):
        modes.setdefault(
            fold_literal(entry.label or ""), fold_literal(entry.mapped or "")
        )
    for name in list(modes):
        # The name becomes part of a path, so anything other than a valid identifier is treated as unknown.
        if not (name.isidentifier() and warehouse.has_table(name)):
            _log.warning(
                "List load_control names %r, but there is no such table to load", name
            )
            del modes[name]
    return modes


def list_staged_tables(warehouse: Warehouse, all_listed: bool) -> list[str]:
    """List the tables expected in shared staging: the defaults, plus other configured ones if ``all_listed`` is set."""
    configured = (
        [
            name
            for name in get_load_modes(warehouse)
            if read_dedicated_staging(warehouse, name) is None
        ]
        if all_listed
        else []
    )
    return list(dict.fromkeys([*DEFAULT_STAGED_TABLES, *configured]))


def read_dedicated_staging(warehouse: Warehouse, name: str) -> DataFrame | None:
    """Read ``stage_<name>``, which holds a single batch for that target, or return None if it does not exist."""
    staging_table = f"stage_{name}"
    return (
        warehouse.as_stored(staging_table)
        if warehouse.has_table(staging_table)
        else None
    )
