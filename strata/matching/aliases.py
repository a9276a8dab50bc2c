"""Alias resolution for ids that refer to the same variant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.calls import place
from strata.functions.keys import has_variant_id
from strata.functions.numbers import typed
from strata.operators.components import connected_components
from strata.operators.skew import with_group_total
from strata.session import checkpoint


def find_alias_groups(raw: DataFrame) -> DataFrame:
    """Return each variant id with the canonical (smallest) id and size of its alias group.

    Groups are the connected components of ids that share a locus. Each id is linked only to the smallest id at
    that locus, rather than to every other id there.
    """
    id_loci = checkpoint(
        typed(raw.filter(has_variant_id()))
        .select("id", place().alias("place"))
        .distinct()
    )
    edges = with_group_total(
        id_loci.filter("place IS NOT NULL"), ["place"], "b", F.min("id")
    )
    components = connected_components(
        edges.selectExpr("id AS a", "b")
    ).withColumnRenamed("node", "id")
    return (
        id_loci.select("id")
        .distinct()
        .join(components, "id", "left")
        .selectExpr(
            "id",
            "coalesce(smallest, id) AS canonical_id",
            "coalesce(size, 1) AS group_size",
        )
    )
