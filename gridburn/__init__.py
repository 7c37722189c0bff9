"""Weighted infrastructure rasters from tagged map features, built on Spark."""

import sys

from pyspark import cloudpickle

from gridburn.grid import FINE_GRID, SMALL_TILE_GRID, STANDARD_GRID, Grid

# Pickle the few Python helpers that run inside tasks by value, so that
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["FINE_GRID", "SMALL_TILE_GRID", "STANDARD_GRID", "Grid"]
