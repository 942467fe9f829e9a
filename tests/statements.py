"""Map jobs to their reference SQL, the ``<JOB>_SQL`` constants defined in the adjacent ``*_sql`` modules."""

import importlib
import pkgutil

from airledger import plans, streaming
from airledger.cli import get_jobs

JOBS = get_jobs()

_CONSTANTS = {
    name: value
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if module.name.endswith("_sql")
    for name, value in vars(importlib.import_module(module.name)).items()
}
SQL = {
    job: _CONSTANTS[f"{job.upper()}_SQL"]
    for job in JOBS
    if f"{job.upper()}_SQL" in _CONSTANTS
}
SQL["report_incremental_refresh"] = SQL["hourly_report"]
