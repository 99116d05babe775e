"""Size thresholds at which an operator switches from its simple plan to its distributed plan.

These limits never affect results. Each can be overridden in the session config, for example
``spark.conf.set("spark.axlework.windowRows", "1000000")``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows to sort in a single window partition; larger groups are split into blocks.
WINDOW_ROWS = Limit("spark.axlework.windowRows", 250_000)

# Maximum rows of a narrow table to broadcast; larger tables use a shuffle join.
BROADCAST_ROWS = Limit("spark.axlework.broadcastRows", 250_000)

# Maximum boxes, or box pairs, per image to process in one task; images with more are tiled.
BOXES_PER_GROUP = Limit("spark.axlework.boxesPerGroup", 2_000)

# Maximum points and vertices per group in the nearest-vertex join.
POINTS_PER_GROUP = Limit("spark.axlework.pointsPerGroup", 20_000)
VERTICES_PER_GROUP = Limit("spark.axlework.verticesPerGroup", 1_024)
