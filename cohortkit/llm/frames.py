"""Shared DataFrame helpers for materialization, salting, sampling and column pass-through."""

import pickle
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.expressions import quoted
from cohortkit.runtime import get_shared_dir

SALT_BUCKETS = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_shared_path(spark: SparkSession, name: str, base_dir: str | None = None) -> str:
    """Return a unique path under ``base_dir``, by default the directory shared by all executors."""
    return f"{base_dir or get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, base_dir: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it survives executor loss.

    The upstream shuffle files are no longer needed afterwards, so the write enables shuffle cleanup.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, name, base_dir)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_model[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model together with its code. Each worker deserializes it once and caches it."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


@dataclass
class _CloudpickleWrapper:
    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def add_salt(df: DataFrame, hash_col: str) -> DataFrame:
    """Add a ``salt`` column that spreads each group across buckets by hashing ``hash_col``."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(hash_col), F.lit(SALT_BUCKETS)).cast("int")
    )


def salt_bitmap_agg() -> Column:
    """Aggregate the salt values present in a group into the bitmap column ``salts``."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def join_salted(
    salted_df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join rows salted by ``add_salt`` to their group's summary row.

    Each summary row is replicated once per salt in its ``salt_bitmap_agg`` bitmap, so a hot key is
    spread across many tasks at no extra cost for small groups.
    """
    replicated = summary_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    replicated = replicated.filter(F.bit_get("salts", "salt") == 1)
    return salted_df.join(replicated, [*join_keys, "salt"]).drop("salt", "salts")


def draw(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1), so that retried tasks sample the same rows."""
    return F.shiftrightunsigned(F.xxhash64(*keys, F.lit("draw")), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into the struct ``row`` to avoid name collisions with temporary columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def unpack_row(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``pack_row`` struct and add ``outputs``, replacing input columns of the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): df["row"][name].alias(name) for name in names}
    columns |= {name: value.alias(name) for name, value in outputs.items()}
    return df.select(*columns.values())
