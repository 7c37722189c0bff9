"""The JSON weight configuration: `{"osm_categories": {"weights": {"key=value": weight}}}`."""

from pyspark.sql import DataFrame, SparkSession

from gridburn.functions import names
from gridburn.operators.features import parse_weight_table

_DOCUMENT_SCHEMA = "osm_categories struct<weights: map<string, int>>"


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read the `tag`, `tag_key`, `tag_value`, `weight` and `layer` of each entry with a valid tag.

    A document without the weights section yields no rows. Malformed JSON raises an error.
    """
    document = spark.read.json(
        path, schema=_DOCUMENT_SCHEMA, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )
    entries = document.selectExpr("explode(osm_categories.weights) AS (tag, weight)")
    return parse_weight_table(entries).withColumn("layer", names.layer_name("tag"))
