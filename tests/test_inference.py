import numpy as np
import pytest

from transitlens.config import AnalysisConfig
from transitlens.operators.inference import lift_test
from transitlens.plans import jobs


def _sample(spark, flag_values, base_values, group=None):
    rows = [(float(v), True) for v in flag_values] + [(float(v), False) for v in base_values]
    if group is None:
        return spark.createDataFrame(rows, "value double, flag boolean")
    return spark.createDataFrame([(group, *r) for r in rows], "g string, value double, flag boolean")


def _numpy_reference(flag, base, n_boot, n_perm, seed=7):
    """Independent NumPy resampling of the same statistics."""
    rng = np.random.default_rng(seed)
    ratios = np.array([rng.choice(flag, flag.size).mean() / rng.choice(base, base.size).mean()
                       for _ in range(n_boot)])
    ratios = ratios[np.isfinite(ratios)]
    pooled = np.concatenate([flag, base])
    observed = abs(flag.mean() - base.mean())
    k = 0
    for _ in range(n_perm):
        p = rng.permutation(pooled)
        if abs(p[:flag.size].mean() - p[flag.size:].mean()) >= observed - 1e-12:
            k += 1
    return np.percentile(ratios, [2.5, 97.5]), (k + 1) / (n_perm + 1)


def test_interval_and_p_value_agree_with_numpy(spark):
    rng = np.random.default_rng(1)
    flag, base = rng.poisson(5, 80).astype(float), rng.poisson(4, 200).astype(float)
    r = lift_test(_sample(spark, flag, base)).first()
    assert r.lift == pytest.approx(flag.mean() / base.mean())
    assert (r.n_flag, r.n_baseline) == (80, 200)
    (lo, hi), p = _numpy_reference(flag, base, 2000, 4999)
    assert r.ci_low == pytest.approx(lo, rel=0.03)
    assert r.ci_high == pytest.approx(hi, rel=0.03)
    assert r.p_value == pytest.approx(p, abs=0.01)
    assert r.ci_low < r.lift < r.ci_high


def test_small_arm_has_no_interval(spark):
    r = lift_test(_sample(spark, [1, 2, 3] * 5, [1, 2, 3, 4] * 5)).first()
    assert r.lift == pytest.approx(0.8)
    assert (r.ci_low, r.ci_high, r.p_value) == (None, None, None)


def test_non_finite_values_are_dropped_and_zero_baseline_is_undefined(spark):
    r = lift_test(_sample(spark, [1.0] * 25 + [float("nan")], [0.0] * 25)).first()
    assert (r.n_flag, r.lift, r.p_value) == (25, None, None)


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(2)
    flag, base = rng.poisson(3, 40), rng.poisson(3, 60)
    cfg = AnalysisConfig(n_bootstrap=300, n_permutations=299)
    s = _sample(spark, flag, base, "a").unionByName(_sample(spark, base, flag, "b"))
    one = sorted(tuple(r) for r in lift_test(s.coalesce(1), by=["g"], config=cfg).collect())
    many = sorted(tuple(r) for r in lift_test(s.repartition(7), by=["g"], config=cfg).collect())
    assert one == many
    assert one[0][0] == "a" and one[1][0] == "b"


def test_a_comparison_has_the_same_result_wherever_it_is_shown(spark, small_dir):
    with jobs.shared_analysis(spark, small_dir, AnalysisConfig(n_bootstrap=60, n_permutations=60)):
        table = {r.comparison_id: tuple(r)[2:] for r in jobs.significance_table(spark, small_dir).collect()}
        assert len(table) == 15
        assert tuple(jobs.lift_test(spark, small_dir).first()) == table["h3_snow_network"]
        lines = jobs.snow_lift_by_line(spark, small_dir).collect()
        assert lines and all(tuple(r)[2:] == table["snow_" + r.line_name.lower()] for r in lines)
