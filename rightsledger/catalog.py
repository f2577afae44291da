"""Registry of the package's jobs and reports by name, used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rightsledger import models, plans, streaming


@dataclass(frozen=True)
class Job:
    """A public function of ``(spark, source)`` and its equivalent SQL query, if any."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def jobs() -> dict[str, Job]:
    registry = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                takes_source = list(inspect.signature(function).parameters)[1:2] == [
                    "source"
                ]
                if takes_source and function.__module__ == module.__name__:
                    registry[name] = Job(
                        function, getattr(module, f"{name.upper()}_SQL", None)
                    )
    return registry
