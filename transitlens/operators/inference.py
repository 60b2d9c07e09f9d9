"""Resampling tests of a lift: percentile bootstrap interval and permutation p-value.

The bootstrap (Efron and Tibshirani) resamples each arm with replacement at its
own size; the permutation test (add-one p-value of Phipson and Smyth) relabels
the pooled values keeping the arm sizes.

Distribution: each comparison's sample is reduced to two sorted value arrays (a
daily series has one value per date, so an arm holds at most one value per day
of the range). Its replicates are cut into fixed blocks; every block is one row,
so Spark spreads the blocks of all comparisons over the cluster and each task
draws its replicates with NumPy, seeded by (seed, comparison, block). Results
therefore do not depend on partitioning. Bootstrap ratios go back through one
shuffle for exact percentiles; permutation blocks return exceedance counts.
"""

from __future__ import annotations

import sys
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from transitlens.config import DEFAULT_CONFIG, AnalysisConfig
from transitlens.session import shared_work_dir

TEST_COLUMNS = ("lift", "flag_mean", "baseline_mean", "ci_low", "ci_high", "p_value",
                "n_flag", "n_baseline")

_BOOT, _PERM = 0, 1

# The resampling kernel runs in Python workers; ship it by value so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _block_rows(pdf: pd.DataFrame, seed: int) -> pd.DataFrame:
    out_key, out_kind, out_val = [], [], []
    for row in pdf.itertuples(index=False):
        flag = np.asarray(row.flag_values, dtype=np.float64)
        base = np.asarray(row.base_values, dtype=np.float64)
        rng = np.random.default_rng(
            [seed, int(row.kind), int(row.block), zlib.crc32(row.seed_text.encode("utf-8"))])
        reps = int(row.reps)
        if row.kind == _BOOT:
            fm = flag[rng.integers(0, flag.size, size=(reps, flag.size))].mean(axis=1)
            bm = base[rng.integers(0, base.size, size=(reps, base.size))].mean(axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                ratio = fm / bm
            ratio = ratio[np.isfinite(ratio)]
            out_key.extend([row.gkey] * ratio.size)
            out_kind.extend([_BOOT] * ratio.size)
            out_val.extend(ratio.tolist())
        else:
            pooled = np.concatenate([flag, base])
            n, k = pooled.size, flag.size
            total = pooled.sum()
            observed = abs(flag.sum() * n - total * k)
            exceed = 0
            step = max(1, 2_000_000 // max(n, 1))
            for lo in range(0, reps, step):
                m = min(step, reps - lo)
                keys = rng.random((m, n))
                pick = np.argpartition(keys, k - 1, axis=1)[:, :k]
                s = pooled[pick].sum(axis=1)
                stat = np.abs(s * n - total * k)
                exceed += int(np.count_nonzero(stat >= observed - 1e-9 * max(1.0, observed)))
            out_key.append(row.gkey)
            out_kind.append(_PERM)
            out_val.append(float(exceed))
    return pd.DataFrame({"gkey": out_key, "kind": out_kind, "value": out_val})


_DRAW_SCHEMA = StructType([
    StructField("gkey", StringType()),
    StructField("kind", LongType()),
    StructField("value", DoubleType()),
])


def _stored(stats: DataFrame) -> DataFrame:
    """Write the per-group arms once to the shared work folder and read them back.

    The arms feed the bootstrap blocks, the permutation blocks and the final
    join; reading the stored table keeps those three uses from recomputing the
    sample from the logs, and a lost executor during the CPU-heavy resampling
    recomputes from the stored arms. The table has one row per group.
    """
    spark = stats.sparkSession
    path = f"{shared_work_dir(spark)}/lift_tests/{uuid.uuid4().hex}"
    stats.write.parquet(path)
    return spark.read.parquet(path)


def lift_test(
    sample: DataFrame,
    by: Sequence[str] = (),
    value: str = "value",
    flag: str = "flag",
    config: AnalysisConfig = DEFAULT_CONFIG,
    n_bootstrap: int | None = None,
    n_permutations: int | None = None,
    block_size: int = 250,
    seed_by: Sequence[str] | None = None,
) -> DataFrame:
    """Lift, arm means and sizes, bootstrap interval and permutation p-value per group.

    ``sample`` has one row per observation with a numeric ``value`` and a boolean
    ``flag`` (NULL is baseline). Non-finite values are dropped. Interval and p are
    NULL when an arm has fewer than ``config.min_arm_size`` values or the lift is
    undefined. Groups draw by their values of ``seed_by`` (of ``by``, which includes them, by
    default), so a comparison that several results show has the same interval in all.
    """
    n_boot = config.n_bootstrap if n_bootstrap is None else n_bootstrap
    n_perm = config.n_permutations if n_permutations is None else n_permutations
    v = F.col(value).cast("double")
    f = F.coalesce(F.col(flag), F.lit(False))
    clean = sample.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    stats = clean.groupBy(*by).agg(
        F.avg(F.when(f, v)).alias("flag_mean"),
        F.avg(F.when(~f, v)).alias("baseline_mean"),
        F.count_if(f).alias("n_flag"),
        F.count_if(~f).alias("n_baseline"),
        F.array_sort(F.collect_list(F.when(f, v))).alias("flag_values"),
        F.array_sort(F.collect_list(F.when(~f, v))).alias("base_values"),
    ).withColumn("lift", F.try_divide(F.col("flag_mean"), F.col("baseline_mean")))

    def as_text(columns: Sequence[str]):
        return F.to_json(F.struct(*columns)) if columns else F.lit("all")

    stats = _stored(stats.withColumns({"gkey": as_text(by), "seed_text": as_text(by if seed_by is None else seed_by)}))
    eligible = stats.where(
        (F.col("n_flag") >= config.min_arm_size) & (F.col("n_baseline") >= config.min_arm_size)
        & F.col("lift").isNotNull())

    def blocks(kind: int, reps: int):
        nb = max(1, -(-reps // block_size))
        b = F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("block")
        return eligible.select("gkey", "seed_text", "flag_values", "base_values", F.lit(kind).alias("kind"), b
                               ).withColumn(
            "reps", F.least(F.lit(block_size), F.lit(reps) - F.col("block") * block_size))

    work = blocks(_BOOT, n_boot).unionByName(blocks(_PERM, n_perm))
    # An explicit partition count: the block table is small in bytes but heavy in
    # CPU, so it must not be coalesced into a few partitions.
    slots = 2 * sample.sparkSession.sparkContext.defaultParallelism
    work = work.repartition(slots, "gkey", "kind", "block")
    seed = config.seed

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield _block_rows(pdf, seed)

    draws = work.mapInPandas(run, _DRAW_SCHEMA)
    summary = draws.groupBy("gkey").agg(
        F.percentile(F.when(F.col("kind") == _BOOT, F.col("value")), F.array(F.lit(0.025), F.lit(0.975))
                     ).alias("_ci"),
        F.sum(F.when(F.col("kind") == _PERM, F.col("value"))).alias("_exceed"),
    ).select(
        "gkey",
        F.col("_ci")[0].alias("ci_low"),
        F.col("_ci")[1].alias("ci_high"),
        ((F.col("_exceed") + 1) / F.lit(n_perm + 1)).alias("p_value"),
    )
    return stats.join(summary, "gkey", "left").select(*by, *TEST_COLUMNS)
