"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Under any global token ordering, two sufficiently similar sets share a token within short prefixes
(Rong et al., 2013). The first ordering, rarest shingle first, generates candidate pairs. A pair must
also share a prefix token under each additional ordering before its overlap is computed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.frames import (
    draw,
    join_salted,
    add_salt,
    salt_bitmap_agg,
    materialize,
)
from cohortkit.llm.shingles import shared_shingles
from cohortkit.runtime import get_shared_dir
from cohortkit.sources.files import working_folder

PIVOT_GROWTH = 32
BROADCAST_IDS = 500_000


def similar_groups(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8, orders: int = 3
) -> DataFrame:
    """Group ``docs`` (doc_id, text) into connected components of similar documents.

    Each document is represented by its set of ``width``-word shingles, after lowercasing A-Z and
    splitting on ASCII whitespace; a shorter text yields one shingle. Two documents are linked if
    their Jaccard similarity is at least ``threshold``. Shingles are compared by 64-bit hashes.

    Returns one row per input row: doc_id, n_shingles and component_id, the smallest doc_id in the
    component. No connection is missed, but documents already known to be connected are not compared,
    so a group of duplicates costs about one comparison per member.

    A null or blank text has no shingles and forms its own group. A row with a null doc_id is never
    linked and has a null component_id. Rows with the same doc_id belong to the same group. Text is
    never truncated, other columns are ignored, and empty input returns an empty result.
    """
    with _similarity_join(docs, width, threshold, orders) as (groups, _):
        return materialize(groups, "similar-groups")


def similar_links(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8, orders: int = 3
) -> DataFrame:
    """Return the verified links that explain group membership in ``similar_groups``.

    Each row has a_doc_id, the larger b_doc_id and their exact ``similarity``. The links span every
    group but do not include every similar pair. Parameters and edge cases match ``similar_groups``.
    """
    with _similarity_join(docs, width, threshold, orders) as (_, links):
        unique_links = links.groupBy("a_doc_id", "b_doc_id").agg(
            F.max("similarity").alias("similarity")
        )
        return materialize(unique_links, "similar-links")


@contextmanager
def _similarity_join(
    docs: DataFrame, width: int, threshold: float, orders: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the groups and links, backed by temporary tables that exist only within the context."""
    if not 0 < threshold <= 1 or orders < 2:
        raise ValueError(
            "The threshold must be in (0, 1], and there must be two orders or more"
        )
    share = Fraction(threshold).limit_denominator(10_000)
    spark = docs.sparkSession
    with working_folder(spark, get_shared_dir(spark)) as work_dir:
        shingle_sets = materialize(
            shared_shingles(docs, width, share), "sets", work_dir
        )
        yield _cluster_duplicates(shingle_sets, share, orders, work_dir)


def _cluster_duplicates(
    shingle_sets: DataFrame, share: Fraction, orders: int, work_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Merge exact duplicates, then compare pivots with their posting lists until none spans two groups."""
    duplicates = materialize(_find_exact_duplicates(shingle_sets), "copies", work_dir)
    candidates = shingle_sets.filter(F.size("shared") > 0)
    candidates = candidates.join(
        _broadcast_if_small(duplicates), ["doc_id", "fingerprint"], "anti"
    )
    candidates = materialize(
        _with_prefixes(candidates, share, orders), "contenders", work_dir
    )

    groups = shingle_sets.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    postings = _postings(candidates)
    links = duplicates.selectExpr(
        "original AS a_doc_id", "doc_id AS b_doc_id", "1D AS similarity"
    )
    new_edges = duplicates.select("doc_id", "original")
    for step in count():
        merges = connected_components(new_edges, work_dir)
        groups = _apply_merges(groups, merges)
        active_postings = _active_postings(
            _apply_merges(postings, merges), PIVOT_GROWTH**step - 1, step
        )
        active_postings = materialize(active_postings, "lists", work_dir)
        if active_postings.isEmpty():
            return groups, links
        pairs = materialize(_pivot_pairs(active_postings, share), "pairs", work_dir)
        paired_ids = pairs.selectExpr("stack(2, a_doc_id, b_doc_id) AS doc_id")
        paired_docs = candidates.join(_broadcast_if_small(paired_ids), "doc_id", "semi")
        verified = _verified(
            _apply_prefix_filters(pairs, paired_docs), paired_docs, share
        )
        links = links.union(verified.select(links.columns))
        new_edges = verified.select("low_component", "high_component")
        postings = active_postings.filter("NOT pivot").drop("pivot")


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast fixed-width ``ids`` if the row count is small, to avoid shuffling the shingle sets."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _find_exact_duplicates(shingle_sets: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a smaller doc_id, given as ``original``."""
    fingerprints = add_salt(
        shingle_sets.filter("n_shingles > 0").select("doc_id", "fingerprint"), "doc_id"
    )
    canonical_docs = (
        fingerprints.groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("original"),
            F.max("doc_id").alias("last"),
            salt_bitmap_agg(),
        )
        .filter("original < last")
    )
    return join_salted(
        fingerprints, canonical_docs.drop("last"), ["fingerprint"]
    ).filter("doc_id > original")


def _with_prefixes(shingle_sets: DataFrame, share: Fraction, orders: int) -> DataFrame:
    """Add the first ordering's prefix as ``tokens`` and those of the other orderings as ``prefixes``.

    Every ordering starts with the shingles that occur once. They count toward the prefix length but
    cannot match, so only shared shingles are stored. Each additional ordering sorts those by a
    different hash.
    """
    min_overlap = f"(n_shingles * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    prefix_length = (F.size("shared") - F.expr(min_overlap) + 1).cast("int")

    def build_prefix(order: int) -> Column:
        sort_keys = F.transform(
            "shared", lambda shingle: F.xxhash64(shingle, F.lit(order))
        )
        return F.slice(F.sort_array(sort_keys), 1, prefix_length)

    return shingle_sets.select(
        "doc_id",
        "n_shingles",
        "shared",
        F.slice("shared", 1, prefix_length).alias("tokens"),
        F.array(*map(build_prefix, range(1, orders))).alias("prefixes"),
    )


def _postings(contenders: DataFrame) -> DataFrame:
    """Return one row per prefix token, where ``rest`` counts the shingles from that token onward."""
    exploded = contenders.select(
        "doc_id",
        "n_shingles",
        F.size("shared").alias("n_shared"),
        F.posexplode("tokens").alias("position", "token"),
    )
    return exploded.selectExpr(
        "token",
        "doc_id",
        "n_shingles",
        "n_shared - position AS rest",
        "doc_id AS component_id",
    )


def _apply_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = rows.join(
        merges.withColumnRenamed("node", "component_id"), "component_id", "left"
    )
    return joined.withColumn("component_id", F.coalesce("root", "component_id")).select(
        rows.columns
    )


def _active_postings(postings: DataFrame, extra_pivots: int, step: int) -> DataFrame:
    """Return the postings of tokens that span multiple components, with a ``pivot`` flag.

    A pivot is compared with its entire posting list and then removed from it. One pivot is the member
    with the smallest fraction of rarer shingles, which in a group of edited copies is the original.
    About ``extra_pivots`` more are sampled from outside the list's largest component. That number
    grows with each step, so even a list of unrelated documents is exhausted quickly.
    """
    postings = add_salt(postings, "doc_id")
    centrality = F.col("rest") / F.col("n_shingles") + draw("doc_id") * 1e-9
    component_stats = postings.groupBy("token", "component_id").agg(
        F.count("*").alias("members"),
        F.max(centrality).alias("centre"),
        salt_bitmap_agg(),
    )
    weight = F.col("members") + draw("component_id")
    token_stats = component_stats.groupBy("token").agg(
        F.max("centre").alias("centre"),
        F.max_by("component_id", weight).alias("largest"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.bit_or("salts").alias("salts"),
    )
    is_sampled = draw("doc_id", F.lit(step)) * F.col("outsiders") < extra_pivots
    is_pivot = (centrality == F.col("centre")) | (
        F.expr("component_id != largest") & is_sampled
    )
    active_postings = join_salted(
        postings, token_stats.filter("outsiders > 0"), ["token"]
    )
    return active_postings.withColumn("pivot", is_pivot).drop(
        "centre", "largest", "outsiders"
    )


def _pivot_pairs(postings: DataFrame, share: Fraction) -> DataFrame:
    """Pair pivots with postings from other components that can still reach the required overlap."""
    can_match = _meets_threshold(
        F.least("a.rest", "b.rest"), F.expr("a.n_shingles + b.n_shingles"), share
    )
    cross_component = F.expr("a.token = b.token AND a.component_id != b.component_id")
    is_canonical_pair = F.expr("NOT b.pivot OR a.doc_id < b.doc_id")
    pairs = (
        postings.filter("pivot")
        .alias("a")
        .join(postings.alias("b"), cross_component & is_canonical_pair & can_match)
    )
    return pairs.selectExpr(
        "least(a.doc_id, b.doc_id) AS a_doc_id",
        "greatest(a.doc_id, b.doc_id) AS b_doc_id",
        "least(a.component_id, b.component_id) AS low_component",
        "greatest(a.component_id, b.component_id) AS high_component",
    ).distinct()


def _apply_prefix_filters(pairs: DataFrame, contenders: DataFrame) -> DataFrame:
    intersections = F.zip_with("a_prefixes", "b_prefixes", F.array_intersect)
    all_overlap = F.forall(intersections, lambda tokens: F.size(tokens) > 0)
    return (
        _join_pair_columns(pairs, contenders, "prefixes")
        .filter(all_overlap)
        .select(pairs.columns)
    )


def _verified(pairs: DataFrame, contenders: DataFrame, share: Fraction) -> DataFrame:
    overlap = F.size(F.array_intersect("a_shared", "b_shared"))
    sizes = F.expr("a_n_shingles + b_n_shingles")
    matches = _join_pair_columns(pairs, contenders, "n_shingles", "shared").filter(
        _meets_threshold(overlap, sizes, share)
    )
    return matches.select(
        *pairs.columns, (overlap / (sizes - overlap)).alias("similarity")
    )


def _join_pair_columns(
    pairs: DataFrame, contenders: DataFrame, *columns: str
) -> DataFrame:
    for side in "ab":
        aliased_columns = (
            F.col(name).alias(f"{side}_{name}") for name in ("doc_id", *columns)
        )
        pairs = pairs.join(contenders.select(*aliased_columns), f"{side}_doc_id")
    return pairs


def _meets_threshold(overlap: Column, sizes: Column, share: Fraction) -> Column:
    """Check that the Jaccard similarity is at least ``share``, using integer arithmetic.

    ``sizes`` is the sum of the two set sizes.
    """
    return (
        overlap.cast("bigint") * share.denominator
        >= (sizes - overlap) * share.numerator
    )
