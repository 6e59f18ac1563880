"""Region boundary documents: features keyed by region name.

Geometry is carried through the read but never interpreted; regional
results join to the feature names only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.functions.regions import region_names
from canvass.sources.schemas import BOUNDARY_FEATURE_SCHEMA

BOUNDARY_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(BOUNDARY_FEATURE_SCHEMA)),
    ]
)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files (one document each) keeping only feature properties."""
    return spark.read.schema(BOUNDARY_DOCUMENT_SCHEMA).option("multiLine", "true").json(path)


def feature_names(documents: DataFrame) -> DataFrame:
    """One row per feature of every document: geo_name = properties.REGION."""
    features = documents.select(F.explode("features").alias("feature"))
    return features.select(F.col("feature.properties.REGION").alias("geo_name"))


def region_features(
    documents: DataFrame, lookup: DataFrame, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """Features with the region code whose boundary name matches exactly (else NULL)."""
    names = feature_names(documents)
    codes = region_names(lookup).select("region_code", "geo_name")
    return names.join(codes, "geo_name", "left").select("geo_name", "region_code")
