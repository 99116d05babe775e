"""Generate a synthetic fleet of any size with realistic correlations between age, distance, engine and price."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.functions.hashing import SEED, normal, uniform
from axlework.operators import validation
from axlework.sources.output import job_output
from axlework.sources.tables import Source, load

FEATURES = ["vehicle_age", "km_driven", "mileage_kmpl", "engine_cc", "max_power_bhp"]
TARGET = "selling_price"

MAX_VEHICLE_AGE = 15
# Vehicle price before market noise, and the standard deviation of that noise on the log scale.
FAIR_PRICE_SQL = """650000 * pow(max_power_bhp / 100, 0.55D) * pow(engine_cc / 1500, 0.35D)
    * pow(km_driven / 50000, -0.25D) * exp(0.03D * (mileage_kmpl - 18) - 0.075D * vehicle_age)"""
PRICE_NOISE = 0.3


def generate_fleet(spark: SparkSession, size: int, seed: int = SEED) -> DataFrame:
    """Generate ``size`` synthetic vehicles.

    Each row depends only on its ``row_id`` and the seed, so a larger fleet is a superset of a smaller one.
    """
    if size < 1:
        raise ValueError("A fleet needs at least one vehicle.")

    def sample_normal(name: str, mean: float, std: float) -> Column:
        return normal("row_id", name, mean, std, seed)

    def clip(value: Column, low: float, high: float) -> Column:
        return F.least(F.greatest(value, F.lit(low)), F.lit(high))

    yearly_km = clip(sample_normal("yearly_km", 12_000, 4_000), 2_000, 30_000)
    return (
        spark.range(size)
        .toDF("row_id")
        .withColumn(
            "vehicle_age",
            (uniform("row_id", "age", seed) * (MAX_VEHICLE_AGE + 1)).cast("int"),
        )
        .withColumn(
            "km_driven",
            clip(
                F.rint(
                    F.col("vehicle_age") * yearly_km + sample_normal("km", 0, 3_000)
                ),
                500,
                300_000,
            ),
        )
        .withColumn(
            "mileage_kmpl",
            F.rint(10 * clip(sample_normal("mileage", 18, 4), 8, 35)) / 10,
        )
        .withColumn(
            "engine_cc", F.rint(clip(sample_normal("engine", 1_500, 400), 800, 3_000))
        )
        .withColumn(
            "max_power_bhp",
            F.rint(
                10
                * clip(F.col("engine_cc") / 15 + sample_normal("power", 0, 15), 40, 400)
            )
            / 10,
        )
        .withColumn(
            TARGET,
            100
            * F.rint(
                F.expr(FAIR_PRICE_SQL)
                * F.exp(sample_normal("price", 0, PRICE_NOISE))
                / 100
            ),
        )
    )


def validate_fleet(fleet_df: DataFrame) -> dict:
    """Return a data summary, raising unless all required columns are present, numeric, non-null and finite."""
    columns = [*FEATURES, TARGET]
    validation.require_numeric(fleet_df, columns)
    rules = [*map(validation.not_null, columns), *map(validation.finite, columns)]
    summary = validation.enforce_rules(
        fleet_df,
        rules,
        target_min=F.min(TARGET),
        target_mean=F.avg(TARGET),
        target_max=F.max(TARGET),
    )
    return {"features": FEATURES, "target": TARGET, **summary}


def get_default_fleet_size(spark: SparkSession, source: Source) -> int:
    """Return the default fleet size: one vehicle per used-car listing."""
    return load(spark, source, "car_listings").count()


def fleet_dataset(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    size: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate, validate and summarise a synthetic fleet, by default the same size as the listings table.

    The fleet replaces real sales as training data for the price service. Output is deterministic for a given
    size and seed.
    """
    fleet_df = generate_fleet(
        spark, get_default_fleet_size(spark, source) if size is None else size, seed
    )
    with job_output(spark, output) as out:
        out.json("data_summary", validate_fleet(fleet_df))
    return fleet_df
