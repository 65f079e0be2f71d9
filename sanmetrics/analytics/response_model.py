"""Model each port's response time as a linear function of its IOPS and transfer rate.

Least squares needs only sums of products, so all ports are fitted in a single aggregation. Each
port uses its array's average as a prior with the weight of one observation, and each array uses
the fleet's. This regularizes ports with little history. Unseen ports and arrays fall back to
the array or fleet model.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, rint, struct, when

from sanmetrics.model import DEVICE_KEY, PORT_KEY
from sanmetrics.operators.skew import lookup_join
from sanmetrics.session import broadcast_if_small, checkpoint

# Readings of a very busy port. Larger points are down-weighted so outliers cannot skew the fit.
FULL_SCALE = {"iops": 1e4, "kbps": 1e6, "response": 1e4}
RIDGE = 1e-9

_FIXED_POINT_SCALE = 1e15
_FEATURES = ("base", "iops", "kbps")
_PAIRS = tuple(combinations_with_replacement((*_FEATURES, "response"), 2))
_MOMENTS = tuple(f"{first}_{second}" for first, second in _PAIRS)


def fit(points: DataFrame) -> DataFrame:
    """Fit ``coefficients`` per port, per device (null component) and for the fleet (null keys)."""
    scaled = {
        name: col(name).cast("double") / scale for name, scale in FULL_SCALE.items()
    }
    scaled["base"] = lit(1.0)
    weight = 1 / sum(reading * reading for reading in scaled.values())
    product_sums = (
        F.sum(_to_fixed_point(weight * scaled[first] * scaled[second])).alias(name)
        for name, (first, second) in zip(_MOMENTS, _PAIRS)
    )
    ports = checkpoint(points.groupBy(*PORT_KEY).agg(*product_sums))
    totals = [F.sum(name).alias(name) for name in _MOMENTS]

    fleet = ports.agg(*totals).dropna()
    devices = _add_prior(
        ports.groupBy(*DEVICE_KEY).agg(*totals), fleet.select(_prior_moments()).scalar()
    )
    priors = checkpoint(devices.select(*DEVICE_KEY, _prior_moments()))
    ports = _add_prior(lookup_join(ports, priors, DEVICE_KEY), col("prior"))
    moments = ports.unionByName(devices, allowMissingColumns=True)
    return _solve_normal_equations(moments.unionByName(fleet, allowMissingColumns=True))


def predict(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_response`` using the most specific model, or null if none is available."""
    is_fleet = col("serial").isNull()
    is_port = col("component").isNotNull()
    port_models = model.where(is_port).withColumnRenamed("coefficients", "of_port")
    device_models = model.where(~is_port & ~is_fleet).withColumnRenamed(
        "coefficients", "of_device"
    )
    fleet_model = model.where(is_fleet).select("coefficients").scalar()
    joined = points.join(broadcast_if_small(port_models), list(PORT_KEY), "left")
    joined = lookup_join(joined, device_models.drop("component"), DEVICE_KEY, "left")
    with_model = joined.withColumn("per", coalesce("of_port", "of_device", fleet_model))
    prediction = col("per.base") + sum(
        col(f"per.{name}") * col(name) for name in ("iops", "kbps")
    )
    expected = when(prediction < 0, 0.0).otherwise(F.round(prediction, 2))
    return with_model.select(*points.columns, expected.alias("expected_response"))


def compute_prediction_errors(scored: DataFrame) -> DataFrame:
    """Return one row with the prediction count, mean response and mean absolute error."""
    return scored.agg(
        count("expected_response").alias("n"),
        avg(col("response").cast("double")).alias("avg_response"),
        avg(F.abs(col("response") - col("expected_response"))).alias("avg_error"),
    )


def _to_fixed_point(product: Column) -> Column:
    """Convert to fixed point so sums are order-independent and the model is deterministic."""
    return rint(product * _FIXED_POINT_SCALE).cast("bigint").cast("decimal(18,0)")


def _prior_moments() -> Column:
    """Return the moments normalized to the weight of one observation."""
    moments = (
        (col(name).cast("double") / col("base_base")).alias(name) for name in _MOMENTS
    )
    return struct(*moments).alias("prior")


def _add_prior(moments: DataFrame, prior: Column) -> DataFrame:
    updates = {
        name: col(name) + _FIXED_POINT_SCALE * col(f"prior.{name}") for name in _MOMENTS
    }
    return moments.withColumn("prior", prior).withColumns(updates).drop("prior")


def _solve_normal_equations(moments: DataFrame) -> DataFrame:
    """Solve the normal equations, which reduce to a 2x2 system after centering."""
    means = moments.select(*PORT_KEY, _prior_moments()).select(*PORT_KEY, "prior.*")

    def covariance(first: str, second: str) -> Column:
        return col(f"{first}_{second}") - col(f"base_{first}") * col(f"base_{second}")

    var_i = covariance("iops", "iops") + RIDGE
    var_k = covariance("kbps", "kbps") + RIDGE
    cov_ik = covariance("iops", "kbps")
    cov_ir = covariance("iops", "response")
    cov_kr = covariance("kbps", "response")
    determinant = var_i * var_k - cov_ik * cov_ik
    with_slopes = means.withColumns(
        {
            "iops": when(
                determinant > 0, (cov_ir * var_k - cov_kr * cov_ik) / determinant
            ).otherwise(0.0),
            "kbps": when(
                determinant > 0, (cov_kr * var_i - cov_ir * cov_ik) / determinant
            ).otherwise(0.0),
        }
    )
    explained = col("iops") * col("base_iops") + col("kbps") * col("base_kbps")
    coefficients = (
        (col(name) * FULL_SCALE["response"] / FULL_SCALE.get(name, 1.0)).alias(name)
        for name in _FEATURES
    )
    with_intercept = with_slopes.withColumn("base", col("base_response") - explained)
    return with_intercept.select(*PORT_KEY, struct(*coefficients).alias("coefficients"))
