"""Streaming k-means clustering of graduate records."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.hashing import DEFAULT_SEED
from cohortkit.models import kmeans
from cohortkit.models.store import load_or_fit_model
from cohortkit.plans.clustering import (
    NUM_CLUSTERS,
    encode_features,
    sort_centres_by_cgpa,
    load_graduates_with_encoder,
)
from cohortkit.plans.students import NUMERIC_FEATURES, RECORD
from cohortkit.runtime import records_to_dataframe
from cohortkit.sources import files
from cohortkit.sources.batch_tables import batch_name, get_latest_batch_id
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.spreading import spread
from cohortkit.sources.tables import load, read_table_stream
from cohortkit.streaming.batches import process_available_batches

MICRO_CLUSTERS = 128

_RESULT_SCHEMA = "cluster int, centre array<double>, n bigint, inertia double"


def stream_kmeans_centres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit two cluster centres incrementally in a single pass, then evaluate them on all points.

    The ``scaling`` model is fitted and saved first. Points seen so far are summarized by a fixed
    number of micro-clusters. Each batch is merged into these and the two centres are refitted from
    scratch, so an unrepresentative first batch or sorted input does not bias the result.
    State is saved to ``centres`` after each batch and loaded by the next.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_kmeans_centres")
    encoder = load_or_fit_model(
        output, "scaling", lambda: load_graduates_with_encoder(spark, data_dir)[1]
    )
    state_folder = output.child("centres")

    def load_state(batch_id: int) -> dict | None:
        if batch_id < 0:
            return None
        return files.read_json(
            spark, f"{state_folder.current(batch_name(batch_id))}/centres.json"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def save_state(path: str) -> None:
            files.write_json(
                spark,
                f"{path}/centres.json",
                _update_cluster_state(batch_df, batch_id, load_state(batch_id - 1)),
            )

        state_folder.publish_once(batch_name(batch_id), save_state)

    process_available_batches(
        encode_features(read_table_stream(spark, data_dir, "graduates"), encoder),
        output,
        process_batch,
    )
    state = load_state(get_latest_batch_id(state_folder))
    if state is None:
        return records_to_dataframe(spark, [], _RESULT_SCHEMA)
    features_df = encode_features(spread(load(spark, data_dir, "graduates")), encoder)
    result = kmeans.evaluate_centres(
        features_df, NUMERIC_FEATURES, sort_centres_by_cgpa(np.array(state["centres"]))
    )
    clusters = (
        {
            "cluster": c,
            "centre": result.centres[c],
            "n": int(result.sizes[c]),
            "inertia": result.inertias[c],
        }
        for c in range(NUM_CLUSTERS)
    )
    return records_to_dataframe(spark, clusters, _RESULT_SCHEMA)


def _update_cluster_state(
    batch_df: DataFrame, batch_id: int, state: dict | None
) -> dict | None:
    """Return the updated centres and micro-clusters, or None if no points have been seen yet."""
    if batch_df.isEmpty():
        return state
    rng = np.random.default_rng([DEFAULT_SEED, batch_id])
    with kmeans.cached_points(batch_df, RECORD, NUMERIC_FEATURES) as points:
        (micro_clusters,) = kmeans.micro_clusters(points, [MICRO_CLUSTERS], rng)
    if state is not None:
        centres = np.concatenate([state["micro_centres"], micro_clusters.moved()])
        sizes = np.concatenate([state["micro_sizes"], micro_clusters.sizes])
        micro_clusters = kmeans.cluster_weighted(centres, sizes, MICRO_CLUSTERS, rng)
    centres, sizes = micro_clusters.moved(), micro_clusters.sizes
    runs = (
        kmeans.cluster_weighted(centres, sizes, NUM_CLUSTERS, rng)
        for _ in range(kmeans.RESTARTS)
    )
    best_run = min(runs, key=lambda run: run.inertia)
    return {
        "centres": best_run.moved(),
        "sizes": best_run.sizes,
        "micro_centres": centres,
        "micro_sizes": sizes,
    }
