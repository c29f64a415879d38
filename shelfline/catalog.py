"""Registry of all jobs, queries, streams and models, keyed by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "queries", "streaming", "models")


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Collect the functions exported via ``__all__`` by each module in ``_PACKAGES``."""
    entry_points = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"shelfline.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            entry_points |= {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
    return entry_points
