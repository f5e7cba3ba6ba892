"""Load the social graph into storage and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.operators.social.graph import SocialGraph, validate_links
from junctura.session import run_concurrently
from junctura.sources import files
from junctura.sources.outputs import VersionedFolder
from junctura.sources.tables import SCHEMAS


def load_graph(
    spark: SparkSession, users_path: str, links_path: str, graph_dir: str
) -> DataFrame:
    """Overwrite the stored graph with the users and links from two Parquet inputs.

    The users (with all their properties), relationships and quarantine tables are replaced
    atomically. Returns every link with its ``outcome``, read back from the relationships and
    quarantine tables.
    """
    files.require_input(spark, users_path, "user input")
    files.require_input(spark, links_path, "link input")
    users_df = spark.read.parquet(users_path)
    links_df = spark.read.schema(SCHEMAS["social_links"]).parquet(links_path)
    store = VersionedFolder(spark, graph_dir)
    validated_df = validate_links(users_df, links_df).selectExpr(
        "*", "if(outcome = 'loaded', 'relationships', 'quarantine') AS table"
    )
    with store.replace() as path:
        run_concurrently(
            spark,
            [
                lambda: users_df.write.parquet(f"{path}/users"),
                lambda: validated_df.write.partitionBy("table").parquet(
                    f"{path}/links"
                ),
            ],
        )
    return (
        spark.read.schema(validated_df.schema)
        .parquet(f"{store.current()}/links")
        .drop("table")
    )


def open_graph(spark: SparkSession, graph_dir: str) -> SocialGraph:
    """Read the stored graph. Links were validated on load, so queries skip the validation joins."""
    current_dir = VersionedFolder(spark, graph_dir).current()
    relationships_path = f"{current_dir}/links/table=relationships"
    links_df = spark.read.schema(SCHEMAS["social_links"]).parquet(relationships_path)
    return SocialGraph(
        spark.read.parquet(f"{current_dir}/users"), links_df, checked=True
    )
