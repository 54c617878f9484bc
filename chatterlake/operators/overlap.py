"""Exact set overlap joins using prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.ranking import top_n_per_group
from chatterlake.session import get_shuffle_partitions
from chatterlake.sources.scratch import materialize

GROUPS_PER_BLOCK = 256


def find_overlapping_groups(
    memberships: DataFrame, min_shared: int, tile_groups: int = GROUPS_PER_BLOCK
) -> DataFrame:
    """Return group pairs ``a < b`` sharing at least ``min_shared`` members, with ``shared``, ``size_a``, ``size_b``.

    ``memberships`` must have non-null ``grp`` and ``member`` columns, and ``min_shared`` must be at least 2.

    A plain self-join would be quadratic for high-frequency members such as bots. Instead, members are ranked by how
    many groups they belong to, and each group is split into a suffix (its ``min_shared - 1`` most frequent members)
    and a prefix (the rest). Any qualifying pair must share a prefix member, so only prefixes generate candidate
    pairs. Suffix members are then looked up for those candidates only.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    members = materialize(memberships.select("grp", "member").distinct())
    frequencies = (
        members.groupBy("member").agg(F.expr("count(*) AS reach")).filter("reach > 1")
    )
    ranked = materialize(members.join(frequencies, "member")).selectExpr(
        "*", "struct(reach, member) AS rank"
    )
    groups = materialize(
        top_n_per_group(
            ranked, ["grp"], [F.desc("reach"), F.desc("member")], min_shared - 1
        )
        .groupBy("grp")
        .agg(F.expr("collect_list(member) AS aside"), F.expr("min(rank) AS cut"))
        .join(members.groupBy("grp").agg(F.expr("count(*) AS size")), "grp")
    )

    pairs = _count_pairs(
        ranked.join(groups.select("grp", "cut"), "grp").filter("rank < cut"),
        tile_groups,
    )
    for side in "ab":
        pairs = pairs.join(
            groups.toDF(side, f"aside_{side}", f"cut_{side}", f"size_{side}"), side
        )

    # A shared member in either suffix is always in the suffix of the group with the lower cutoff.
    pair_cols = ["a", "b", "size_a", "size_b", "counted"]
    probes = pairs.selectExpr(
        *pair_cols,
        "IF(cut_a < cut_b, b, a) AS grp",
        "explode(IF(cut_a < cut_b, aside_a, aside_b)) AS member",
    )
    suffix_matches = probes.join(
        ranked.select("grp", "member", "reach"), ["grp", "member"], "left"
    )
    totals = suffix_matches.groupBy(*pair_cols).agg(
        F.expr("counted + count(reach) AS shared")
    )
    return totals.filter(f"shared >= {min_shared}").select(
        "a", "b", "shared", "size_a", "size_b"
    )


def find_most_similar_groups(
    memberships: DataFrame, min_shared: int, frequency_threshold: int = GROUPS_PER_BLOCK
) -> DataFrame:
    """Return each ``grp``'s ``closest`` group by Jaccard similarity, breaking ties by the lowest group ID.

    Only pairs that qualify under :func:`find_overlapping_groups` are considered.

    A few very frequent members would make all groups overlap, so only members of at most ``frequency_threshold``
    groups generate pairs directly. Groups with the same frequent members form an equivalence class, and classes are
    compared instead: counting only frequent members, the smallest group in a class is its best match for any group.
    """
    members = materialize(memberships.select("grp", "member").distinct())
    members = materialize(
        members.join(
            members.groupBy("member").agg(F.expr("count(*) AS reach")), "member"
        )
    )
    is_frequent = f"reach > {frequency_threshold}"
    signature = ", ".join(
        f"bit_xor(xxhash64({seed}, member)) FILTER (WHERE {is_frequent})"
        for seed in (1, 2)
    )
    class_id = F.expr(f"concat_ws(':', {signature}) AS kin")
    groups = materialize(
        members.groupBy("grp").agg(F.expr("count(*) AS size"), class_id)
    )
    smallest = top_n_per_group(groups, ["kin"], ["size", "grp"], 2)
    classes = materialize(
        members.filter(is_frequent)
        .join(smallest.filter("place = 1"), "grp")
        .selectExpr("kin grp", "member")
    )

    infrequent = members.filter(f"reach > 1 AND NOT {is_frequent}").select(
        "grp", "member"
    )
    pairs = (
        infrequent.toDF("a", "member")
        .join(infrequent.toDF("b", "member"), "member")
        .filter("a < b")
    )
    pair_counts = pairs.groupBy("a", "b").count()
    for side in "ab":
        pair_counts = pair_counts.join(
            groups.toDF(side, f"size_{side}", f"kin_{side}"), side
        )
    pair_counts = materialize(pair_counts)
    frequent_overlaps = (
        pair_counts.select("kin_a", "kin_b")
        .distinct()
        .join(classes.toDF("kin_a", "member"), "kin_a")
        .join(classes.toDF("kin_b", "member"), ["kin_b", "member"])
        .groupBy("kin_a", "kin_b")
        .agg(F.expr("count(*) AS wide_count"))
    )
    candidates = pair_counts.join(
        frequent_overlaps, ["kin_a", "kin_b"], "left"
    ).selectExpr(
        "stack(2, a, b, b, a) AS (grp, other)",
        "count + coalesce(wide_count, 0) AS shared",
        "size_a + size_b AS sizes",
    )
    if not classes.isEmpty():
        class_matches = groups.join(_count_class_overlaps(classes, min_shared), "kin")
        class_matches = class_matches.join(
            smallest.toDF("other", "other_size", "other_kin", "place"), "other_kin"
        )
        candidates = candidates.unionByName(
            class_matches.selectExpr(
                "grp", "other", "shared", "size + other_size AS sizes"
            )
        )
    by_group = candidates.filter(f"grp <> other AND shared >= {min_shared}").groupBy(
        "grp"
    )
    return by_group.agg(
        F.expr("min_by(other, struct(-shared / (sizes - shared), other)) AS closest")
    )


def _count_class_overlaps(classes: DataFrame, min_shared: int) -> DataFrame:
    """Count the members that each class shares with itself and with every overlapping class."""
    self_overlaps = classes.groupBy(F.expr("grp AS kin")).agg(
        F.expr("max(grp) AS other_kin"), F.expr("count(*) AS shared")
    )
    cross_overlaps = find_overlapping_groups(classes, min_shared).selectExpr(
        "stack(2, a, b, b, a) AS (kin, other_kin)", "shared"
    )
    return self_overlaps.unionByName(cross_overlaps)


def _count_pairs(prefix_members: DataFrame, tile_groups: int) -> DataFrame:
    """Count shared members per group pair, tiling the self-join to distribute frequent members across tasks."""
    tiled = prefix_members.selectExpr(
        "grp", "member", f"int(ceil(reach / {tile_groups})) AS tiles"
    ).selectExpr(
        "grp",
        "member",
        "pmod(hash(grp), tiles) AS own",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    join_keys = ["member", "tile_a", "tile_b"]
    left = tiled.toDF("a", *join_keys).repartition(
        get_shuffle_partitions(tiled.sparkSession), *join_keys
    )
    right = tiled.toDF("b", "member", "tile_b", "tile_a")
    return (
        left.join(right, join_keys)
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS counted"))
    )
