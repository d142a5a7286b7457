"""Entity resolution across ids, names and records, to find duplicates that an id check misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.datetimes import hire_time
from hireledger.functions.rules import with_pushdown_barrier
from hireledger.functions.text import folded, integer_value
from hireledger.operators.components import connected_components
from hireledger.operators.frames import deduplicate_by
from hireledger.operators.one_edit import one_edit_pairs
from hireledger.operators.skew import join_group_aggregates, salted_lookup_join
from hireledger.plans.reports import filter_dated_hires
from hireledger.session import materialize

_PERSON_KEYS = ["person", "hired_at"]


def _with_normalized_name(hires: DataFrame) -> DataFrame:
    return with_pushdown_barrier(hires, person=folded("name")).filter("person != ''")


def duplicate_hires(hires: DataFrame) -> DataFrame:
    """Return ``id, first_id, group_size`` for hires that share a normalized name and hire time."""
    timestamped = with_pushdown_barrier(
        hires.select("id", "name", "datetime"), hired_at=hire_time("datetime")
    )
    groups = join_group_aggregates(
        _with_normalized_name(timestamped),
        _PERSON_KEYS,
        "id",
        F.expr("min(id) AS first_id"),
    )
    return groups.select("id", "first_id", "group_size")


def similar_hire_names(hires: DataFrame) -> DataFrame:
    """Pair hires of the same day, department and job whose normalized names are one edit apart."""
    blocking_keys = ["department_id", "job_id", "hire_day"]
    names = _with_normalized_name(filter_dated_hires(hires)).selectExpr(
        "id", "person AS text", *blocking_keys
    )
    return one_edit_pairs(names, blocking_keys).select("id_a", "id_b", "hire_day")


def approx_distinct_names(hires: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct normalized names per department, for each year and for ``all`` years.

    The yearly HyperLogLog sketches are merged for ``all``, so the hires are read once. With
    ``2 ** precision`` registers the standard error is 0.8% by default.
    """
    yearly_sketches = (
        _with_normalized_name(filter_dated_hires(hires))
        .groupBy("department_id", F.expr("year(hire_day) AS year"))
        .agg(
            F.expr("count(*) AS hires"),
            F.hll_sketch_agg("person", precision).alias("names"),
        )
    )
    return (
        yearly_sketches.selectExpr(
            "*", "explode(array(format_string('%04d', year), 'all')) AS period"
        )
        .groupBy("department_id", "period")
        .agg(
            F.expr("sum(hires) AS hires"),
            F.expr(
                "least(hll_sketch_estimate(hll_union_agg(names)), sum(hires)) AS approx_names"
            ),
        )
    )


def hire_identity_clusters(feed: DataFrame) -> DataFrame:
    """Cluster feed records linked transitively by a shared id, or a shared name and hire time.

    To keep the graph small, nodes are ids and edges are added only for people with multiple ids,
    linking each id to the smallest. Most records never enter the graph.
    """
    identifiers = feed.select(
        "seq",
        integer_value("id").alias("id"),
        F.nullif(folded("name"), F.lit("")).alias("person"),
        hire_time("datetime").alias("hired_at"),
    )
    person_aggs = F.expr("min(id) AS person_id"), F.expr("min(seq) AS person_seq")
    records = materialize(
        join_group_aggregates(
            deduplicate_by(identifiers, "seq"),
            _PERSON_KEYS,
            "seq",
            *person_aggs,
            how="left"
        ).selectExpr(
            "seq", "id", "person_id", "person_seq", "coalesce(id, person_id) AS node"
        )
    )

    edges = records.filter("id != person_id").selectExpr("id AS a", "person_id AS b")
    components = connected_components(edges)
    # A cluster with no id is a single person or record, so it is keyed by seq instead.
    cluster_exprs = (
        "node IS NULL AS by_seq",
        "coalesce(component, node, person_seq, seq) AS cluster",
    )
    clustered = salted_lookup_join(
        records, components, ["node"], "seq", "left"
    ).selectExpr("*", *cluster_exprs)
    cluster_aggs = F.expr("min(seq) AS first_seq"), F.expr("count(DISTINCT id) AS ids")
    with_stats = join_group_aggregates(
        clustered, ["by_seq", "cluster"], "seq", *cluster_aggs, how="left"
    )
    return with_stats.selectExpr(
        "seq",
        "coalesce(first_seq, seq) AS cluster_seq",
        "coalesce(group_size, 1) AS cluster_size",
        "coalesce(ids, bigint(id IS NOT NULL)) AS id_count",
    )
