"""Registry of built-in jobs by name, containing every public function in the job modules."""

import inspect

from accordant.queries import (
    cleaning,
    datasets,
    jobs,
    labels,
    merging,
    models,
    providers,
    quality,
    runs,
    streams,
    uploads,
    workspaces,
)

MODULES = (
    runs,
    cleaning,
    merging,
    quality,
    uploads,
    jobs,
    workspaces,
    datasets,
    labels,
    providers,
    streams,
    models,
)

JOBS = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
