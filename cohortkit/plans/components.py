"""Jobs that reduce the graduates' 21 scaled numeric features to their principal components."""

import functools

from pyspark.sql import DataFrame, SparkSession

from cohortkit.models.pca import fit_pca
from cohortkit.models.store import save_model_version
from cohortkit.plans.clustering import load_graduates_with_encoder, report_scaling
from cohortkit.plans.students import LABEL, NUMERIC_FEATURES, RECORD
from cohortkit.runtime import run_in_parallel, records_to_dataframe
from cohortkit.sources.outputs import OutputFolder

VARIANCE_THRESHOLD_PERCENTS = (90, 95)
REPORTED_COMPONENT_COUNTS = (2, 3, 10)
OUTPUT_COMPONENT_COUNTS = (2, 10)
OUTPUT_DECIMALS = 6


def pca_variance_spectrum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute explained variance ratios and the number of components needed to reach 90% and 95%.

    Writes ``scaling.json`` and ``spectrum.json``.
    """
    out = OutputFolder.for_job(spark, out_dir, "pca_variance_spectrum")
    graduates, encoder = load_graduates_with_encoder(spark, data_dir)
    model, n_rows = run_in_parallel(
        spark,
        lambda: fit_pca(graduates, encoder),
        lambda: report_scaling(out, graduates, encoder),
    )
    required_components = {
        f"components_{percent}": model.components_for(percent / 100)
        for percent in VARIANCE_THRESHOLD_PERCENTS
    }
    out.json(
        "spectrum",
        {
            "n_rows": n_rows,
            "n_features": len(NUMERIC_FEATURES),
            "features": NUMERIC_FEATURES,
            **required_components,
            "variance_kept": {
                n: model.cumulative[n - 1] for n in REPORTED_COMPONENT_COUNTS
            },
        },
    )
    components = (
        {
            "component": component,
            "explained_ratio": explained,
            "cumulative_ratio": cumulative,
            **required_components,
        }
        for component, (explained, cumulative) in enumerate(
            zip(model.explained, model.cumulative), start=1
        )
    )
    schema = """
        component int, explained_ratio double, cumulative_ratio double,
        components_90 int, components_95 int
    """
    return records_to_dataframe(spark, components, schema)


def pca_project_graduates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project each student onto the first ten principal components.

    Writes the ``model``, the ``projection`` table, and ``projection_2d`` and ``projection_10d``
    as CSV with 6 decimal places.
    """
    out = OutputFolder.for_job(spark, out_dir, "pca_project_graduates")
    graduates, encoder = load_graduates_with_encoder(spark, data_dir)
    model = fit_pca(graduates, encoder)
    save_model_version(out, "model", model)
    pc_columns = [
        f"pc{component}" for component in range(1, max(OUTPUT_COMPONENT_COUNTS) + 1)
    ]
    projected = model.transform(graduates, len(pc_columns)).selectExpr(
        RECORD, LABEL, *pc_columns
    )
    projection = out.table("projection", projected)

    def write_csv(n_components: int) -> None:
        top_components = projection.selectExpr(
            RECORD, LABEL, *pc_columns[:n_components]
        )
        out.table(
            f"projection_{n_components}d",
            top_components,
            "csv",
            decimals=OUTPUT_DECIMALS,
        )

    run_in_parallel(
        spark, *(functools.partial(write_csv, n) for n in OUTPUT_COMPONENT_COUNTS)
    )
    return projection
