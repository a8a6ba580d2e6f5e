"""Make functions defined in this package runnable on Python workers.

Python workers import pickled functions by module name; when the package is
not installed on the executors that import fails.  Registering the package
for pickling by value ships its code with each task instead.
"""

from __future__ import annotations

_done = False


def ship_package() -> None:
    global _done
    if _done:
        return
    from pyspark import cloudpickle

    import rillet

    try:
        cloudpickle.register_pickle_by_value(rillet)
    except ValueError:
        pass
    _done = True
