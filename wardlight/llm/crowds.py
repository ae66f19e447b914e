"""Exact connected components within groups of similar sets, where one group may contain much of the corpus.

Small groups share a bucket (the ``shelf`` column), within which a single task compares all pairs. An oversized group
(``crowds`` in the code) is split across several buckets, and its most central set is replicated to each of them. That
usually connects nearly the whole group. The remainder iterates over three steps, none of which can lose an edge:

1. If the members that could still gain an edge fit in one bucket, that bucket is compared with each of the others,
   and the group is done.
2. Otherwise each set is reduced to its *deviations*: its symmetric difference from the shingles that most members
   contain, excluding deviations unique to that set. Sets with too many unique deviations cannot match and are pruned.
   Pairs that match without any common deviation are linked based on their sizes.
3. Every other matching pair shares one of its rarest deviations (prefix filtering; Chaudhuri, Ganti and Kaushik,
   2006). The group branches into one subgroup per deviation, each with at most half of its members.

If sets deviate so much that branching would cost more, their buckets are compared pairwise instead.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, explode, struct

from wardlight.functions.sql import aliased_exprs, with_columns
from wardlight.llm.components import connected_components
from wardlight.llm.frames import Workspace, union_all
from wardlight.llm.limits import BUCKET_BYTES
from wardlight.llm.shingles import connect_within_cells, jaccard_threshold_coefficients
from wardlight.operators.joins import attach

# Bytes that a set occupies in a bucket. The minimum caps the number of sets that one task compares.
_ROOM = "greatest(8 * size, 4096)"

_MEMBER = ("group", "id", "label", "size", "allowance", "shingles")


def linked_components(
    members: DataFrame, shingles: DataFrame, similarity: Fraction, work: Workspace
) -> DataFrame:
    """Return each member's ``id`` and the ``root`` of its connected component within its group.

    ``members`` has ``id``, ``group``, ``size`` and ``company``, and ``shingles`` has each ``id``'s full set.
    """
    allowance_per_shingle, price = jaccard_threshold_coefficients(similarity)
    bucketed = work.table(
        _assign_buckets(
            members.withColumn("allowance", allowance_per_shingle * col("size"))
        )
    )
    labelled = work.table(_label_within_buckets(bucketed, shingles, price))
    oversized = labelled.filter("parts IS NOT NULL")
    if not oversized.count():
        return labelled.selectExpr("id", "label AS root")
    components = connected_components(
        _links_across_buckets(oversized.join(shingles, "id"), price, work), work
    )
    with_roots = attach(
        labelled.select("id", "label"),
        components.toDF("label", "root"),
        ["label"],
        spread_by=["id"],
    )
    return with_roots.select("id", coalesce("root", "label").alias("root"))


def _assign_buckets(sets: DataFrame) -> DataFrame:
    """Add a size-bounded bucket, ``shelf``. Small groups share one; oversized ones get ``parts`` and an ``anchor``."""
    spark = sets.sparkSession
    num_buckets = F.expr(f"ceil(sum({_ROOM}) / {BUCKET_BYTES.of(spark)})")
    num_shared = max(
        spark.sparkContext.defaultParallelism, sets.agg(num_buckets).first()[0] or 0
    )
    groups = sets.groupBy("group").agg(
        num_buckets.alias("parts"), F.max(struct("company", "id"))["id"].alias("anchor")
    )
    bucket = f"nvl2(parts, xxhash64(group, pmod(xxhash64(id), parts)), pmod(xxhash64(group), {num_shared}))"
    return attach(
        sets, groups.filter("parts > 1"), ["group"], spread_by=["id"]
    ).withColumn("shelf", F.expr(bucket))


def _label_within_buckets(
    sets: DataFrame, shingles: DataFrame, price: int
) -> DataFrame:
    """Add a ``label`` shared by sets connected within a bucket. Anchors are replicated to all their group's buckets."""
    buckets = "if(id = anchor, transform(sequence(0, parts - 1), part -> xxhash64(group, part)), array(shelf))"
    replicated = with_columns(
        sets, {"cell": f"explode({buckets})", "label": "id", "leads": "id <=> anchor"}
    )
    labels = connect_within_cells(replicated.join(shingles, "id"), price).toDF(
        "id", "label"
    )
    return sets.join(labels, "id", "left").withColumn("label", coalesce("label", "id"))


def _links_across_buckets(crowds: DataFrame, price: int, work: Workspace) -> DataFrame:
    """Return edges between labels that span the connected components of the oversized groups in ``crowds``."""
    crowds = crowds.select(*_MEMBER)
    cells = []
    edges = []
    while True:
        plans = work.table(_plan_comparisons(crowds))
        planned = attach(crowds, plans, ["group"], "inner", spread_by=["id"])
        cells.append(_assign_bucket_pairs(planned.filter("asking = 1")))
        if not plans.filter("asking > 1").count():
            return union_all([*edges, connect_within_cells(union_all(cells), price)])
        reduced, size_edges = _link_by_size(
            work.table(
                _reduce_to_shared_deviations(planned.filter("asking > 1"), price, work)
            ),
            price,
            work,
        )
        crowds, unbranched = _branch(reduced, price, work)
        cells.append(_assign_bucket_pairs(unbranched))
        edges.append(size_edges)


def _plan_comparisons(crowds: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the bucket counts and comparison ``cost`` of each group that may still gain an edge.

    A new edge has an endpoint outside the ``main`` label, and an endpoint with a non-negative allowance. Whichever of
    these two subsets takes less space is the probe side: ``asking`` counts its buckets and ``rest`` counts the others.
    Comparing two sets costs about as much as shuffling a byte.
    """
    sums = {
        "members": "1",
        "bytes": "8 * size + 64",
        "room": _ROOM,
        "solvent": f"if(allowance >= 0, {_ROOM}, 0)",
    }
    labels = crowds.groupBy("group", *extra_keys, "label").agg(
        *aliased_exprs({name: f"sum({expr})" for name, expr in sums.items()})
    )
    totals = aliased_exprs(
        {name: f"sum({name})" for name in sums} | {"main": "max(struct(room, label))"}
    )
    stats = (
        labels.groupBy("group", *extra_keys)
        .agg(*totals)
        .selectExpr("*", "least(solvent, room - main.room) AS asks")
    )
    capacity = BUCKET_BYTES.of(crowds.sparkSession)
    return stats.filter("asks > 0").selectExpr(
        "group",
        *extra_keys,
        "members",
        "if(asks < solvent, main.label, NULL) AS main",
        f"ceil(asks / {capacity}) AS asking",
        f"ceil((room - asks) / {capacity}) AS rest",
        f"asks / room * members * members + double(bytes) * ceil(asks / {capacity}) AS cost",
    )


def _assign_bucket_pairs(planned: DataFrame) -> DataFrame:
    """Replicate members into one cell for each pair of a probe bucket and any bucket of the same group."""
    is_probe = "nvl2(main, label != main, allowance >= 0)"
    replicated = planned.selectExpr(
        "*",
        f"if({is_probe}, pmod(xxhash64(id), asking), asking + pmod(xxhash64(id), rest)) AS shelf",
        f"explode(sequence(0, asking + if({is_probe}, rest, 0) - 1)) AS other",
    )
    cell = "xxhash64(group, least(shelf, other), greatest(shelf, other)) AS cell"
    return replicated.selectExpr(
        cell, "label", "false AS leads", "allowance", "shingles"
    )


def _reduce_to_shared_deviations(
    crowds: DataFrame, price: int, work: Workspace
) -> DataFrame:
    """Replace each set with its shared deviations, rarest first, and reduce its allowance for the unique ones.

    Two sets differ exactly where their deviations do, and a deviation unique to one member is a difference from every
    other member.
    """
    exploded = crowds.select("group", "members", explode("shingles").alias("shingle"))
    counts = work.table(exploded.groupBy(*exploded.columns).count().filter("count > 1"))
    cores = (
        counts.filter("2 * count > members")
        .groupBy("group")
        .agg(collect_list("shingle").alias("core"))
    )
    symmetric_diff = "nvl2(core, concat(array_except(shingles, core), array_except(core, shingles)), shingles)"
    member_cols = ("group", "id", "label", "allowance")
    deviations = attach(crowds, cores, ["group"], spread_by=["id"])
    deviations = deviations.selectExpr(
        *member_cols, f"explode_outer({symmetric_diff}) AS shingle"
    )
    shared = counts.selectExpr(
        "group", "shingle", "least(count, members - count) AS sharers"
    ).filter("sharers > 1")
    by_rarity = "sort_array(collect_list(if(sharers IS NULL, NULL, struct(sharers, shingle)))).shingle"
    aggs = aliased_exprs(
        {
            "shingles": by_rarity,
            "size": "count(sharers)",
            "alone": "count(shingle) - count(sharers)",
        }
    )
    reduced = (
        attach(deviations, shared, ["group", "shingle"], spread_by=["id"])
        .groupBy(*member_cols)
        .agg(*aggs)
    )
    return with_columns(reduced, {"allowance": f"allowance - {price} * alone"}).select(
        *_MEMBER
    )


def _link_by_size(
    crowds: DataFrame, price: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the members that can still match, with their prefix length ``branches``, and the edges implied by size.

    Two sets match if ``2 * price`` times their number of common deviations is at least the sum of their ``need``
    values. The ``hub`` has the lowest ``need``, so it matches every set that can match without common deviations.
    """
    bounds = with_columns(
        crowds,
        {"need": f"{price} * size - allowance", "spare": f"{price} * size + allowance"},
    )
    hubs = bounds.groupBy("group").agg(
        *aliased_exprs({"hub": "min(struct(need, label))", "most_spare": "max(spare)"})
    )
    bounds = attach(bounds, work.table(hubs), ["group"], spread_by=["id"])
    edges = work.table(
        bounds.filter("need + hub.need <= 0")
        .selectExpr("group", "label", "hub.label AS root")
        .distinct()
    )
    candidates = attach(
        bounds.filter("need <= most_spare AND hub.need <= spare"),
        edges,
        ["group", "label"],
        spread_by=["id"],
    )
    branches = f"int(least(size, (spare - hub.need) DIV {2 * price} + 1)) AS branches"
    relabelled = candidates.withColumn("label", coalesce("root", "label"))
    return work.table(relabelled.selectExpr(*_MEMBER, branches)), edges.drop("group")


def _branch(
    crowds: DataFrame, price: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the subgroups of the groups where branching is cheaper, and the remaining groups with their plans.

    A subgroup handles the pairs whose first common deviation is its own, so rarer deviations count as differences.
    """
    children = crowds.selectExpr(
        "*", "posexplode(slice(shingles, 1, branches)) AS (skipped, first)"
    ).selectExpr(
        "group AS parent",
        "xxhash64(group, first) AS group",
        "id",
        "label",
        "size - skipped AS size",
        f"allowance - {price}L * skipped AS allowance",
        "slice(shingles, skipped + 1, int(size)) AS shingles",
    )
    branch_costs = (
        _plan_comparisons(children, "parent")
        .groupBy(col("parent").alias("group"))
        .agg(F.sum("cost").alias("branched"))
    )
    plans = work.table(
        _plan_comparisons(crowds)
        .join(branch_costs, "group", "left")
        .filter("cost <= branched")
    )
    children = attach(
        children,
        plans.selectExpr("group AS parent"),
        ["parent"],
        "left_anti",
        spread_by=["id"],
    )
    return children.select(*_MEMBER), attach(
        crowds, plans, ["group"], "inner", spread_by=["id"]
    )
