"""Select and name the raster assets to publish. An asset with a null `tag` is a yearly total."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.grid import CELL_KEY

CATALOG_ROOT = "catalog/infra"
TOTAL_PREFIX = "infra"


def list_yearly_assets(cells: DataFrame) -> DataFrame:
    """Return one asset for each year and tag that has cells, plus a total for each of those years."""
    layers = cells.select("snapshot_year", "tag").distinct()
    return layers.selectExpr(
        "snapshot_year", "explode(array(NULL, tag)) AS tag"
    ).distinct()


def file_name(tag: Column, res_m: Column) -> Column:
    """Build the raster file name of a tag layer, or of the total, for the row's `snapshot_year`."""
    return F.concat(_file_stem(tag, res_m), F.lit(".tif"))


def _file_stem(tag: Column, res_m: Column) -> Column:
    prefix = F.coalesce(
        F.concat(names.layer_name(tag), F.lit("_global")), F.lit(TOTAL_PREFIX)
    )
    return F.format_string("%s_%d_%dm", prefix, "snapshot_year", res_m)


def with_asset_names(assets: DataFrame, root: str = CATALOG_ROOT) -> DataFrame:
    """Add `file_name`, `collection_id` and `asset_id` to rows with `snapshot_year`, `tag` and `res_m`.

    A total goes directly in its year's folder; tag layers go in a collection within that folder.
    """
    tag, res_m = F.col("tag"), F.col("res_m")
    year_folder = F.format_string("%s/%d", F.lit(root), "snapshot_year")
    collection = F.when(
        tag.isNotNull(),
        F.format_string("%s/tags_%d_%dm", year_folder, "snapshot_year", res_m),
    )
    return assets.withColumns(
        {
            "file_name": file_name(tag, res_m),
            "collection_id": collection,
            "asset_id": F.concat_ws(
                "/",
                F.coalesce(collection, year_folder),
                names.ascii_stem(_file_stem(tag, res_m)),
            ),
        }
    )


def list_request_assets(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the assets that each valid request publishes, with their names and `upload_order`."""
    requested_assets = requests.join(list_yearly_assets(cells), "snapshot_year").where(
        "tag IS NULL OR NOT merged_only"
    )
    window = Window.partitionBy("request_id").orderBy(
        F.isnotnull("tag"), "file_name", "tag"
    )
    return with_asset_names(requested_assets).withColumn(
        "upload_order", F.row_number().over(window)
    )


def filter_unpublished(assets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the assets whose `asset_id` has no exact match in the catalog."""
    return assets.join(catalog, "asset_id", "left_anti")


def deduplicate_by_asset_id(assets: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys` and `asset_id`, keeping the smallest tag when several normalize to the same id."""
    rank = F.row_number().over(Window.partitionBy(*keys, "asset_id").orderBy("tag"))
    return assets.withColumn("rank", rank).where("rank = 1").drop("rank")


def select_assets_to_publish(
    assets: DataFrame, catalog: DataFrame, merged_only: bool
) -> DataFrame:
    """Return the unpublished assets, deduplicated by id. With `merged_only`, return only the totals."""
    return deduplicate_by_asset_id(
        filter_unpublished(
            assets.where("tag IS NULL") if merged_only else assets, catalog
        )
    )


def union_asset_cells(layers: DataFrame, totals: DataFrame) -> DataFrame:
    """Union the cells of tag layers and totals into one DataFrame with a common `value` column."""
    return layers.selectExpr(
        "snapshot_year", "tag", *CELL_KEY, "layer_value AS value"
    ).union(totals.selectExpr("snapshot_year", "NULL", *CELL_KEY, "total"))
