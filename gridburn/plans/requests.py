"""Jobs that process the `run_requests` table."""

from pyspark.sql import DataFrame, SparkSession

from gridburn.grid import STANDARD_GRID
from gridburn.operators import requests
from gridburn.plans.common import load_totals
from gridburn.sources.tables import load


def snap_request_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's settings and snap its bounds outward to the shared pixel grid."""
    edge_by_bound = dict(
        zip(requests.BOUNDS_COLUMNS, ("west", "south", "east", "north"))
    )
    return requests.snap_to_grid(
        requests.validate_requests(load(spark, data_dir, "run_requests"))
    ).selectExpr(
        "request_id",
        "problem IS NULL AS is_valid",
        *(
            f"IF(problem IS NULL, round({edge}, 9), NULL) AS {bound}"
            for bound, edge in edge_by_bound.items()
        ),
        *(
            f"IF(problem IS NULL, {size_col}, NULL) AS {size_col}"
            for size_col in ("width", "height", "res_m")
        ),
    )


def make_request_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid request's area into pixel-aligned tiles, each of which is one unit of work."""
    return requests.make_tiles(
        requests.snap_to_grid(
            requests.filter_valid_requests(load(spark, data_dir, "run_requests"))
        )
    )


def request_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zonal statistics for each requested area from the existing global raster, without a new run."""
    valid_requests = requests.filter_valid_requests(
        load(spark, data_dir, "run_requests")
    )
    return requests.compute_area_stats(
        load_totals(spark, data_dir), valid_requests, STANDARD_GRID
    )
