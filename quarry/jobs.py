"""Every batch job by name, for the command line and for scheduling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import analysis, attribution, exports, geography, quality, statistics, versions

Job = Callable[[SparkSession, str], DataFrame]

# Job modules, each contributing its public (spark, data_dir) functions;
# functions named read_* or load_* there are table readers, not jobs.
_MODULES = (quality, analysis, statistics, geography, versions, attribution, exports)


def _collect() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name in getattr(module, "__dict__"):
            fn = getattr(module, name)
            if name.startswith(("_", "read_", "load_")):
                continue
            if (callable(fn) and getattr(fn, "__module__", "")
                    == module.__name__ and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
                    and fn.__code__.co_argcount >= 2):
                jobs[name] = fn
    return dict(sorted(jobs.items()))


JOBS: dict[str, Job] = _collect()
