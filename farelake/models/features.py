"""Route features that are available before a trip starts."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.geo import (
    KM_PER_DEGREE_EAST,
    KM_PER_DEGREE_NORTH,
    straight_line_metres,
)

# Knots of the linear spline on log distance, at about 2, 6 and 19 km.
_DISTANCE_KNOTS = (1.0, 2.0, 3.0)


@dataclass(frozen=True)
class RouteFeatures:
    """Route length and each endpoint's distance from the city centre, where traffic is slowest."""

    centre_latitude: float
    centre_longitude: float

    @classmethod
    def fit(cls, trips: DataFrame) -> "RouteFeatures":
        """Estimate the centre as the mean pickup location."""
        means = trips.agg(F.avg("pickup_latitude"), F.avg("pickup_longitude")).first()
        return cls(*(round(mean or 0.0, 4) for mean in means))

    @cached_property
    def columns(self) -> list[Column]:
        """The feature columns, all finite and derived only from pickup and dropoff coordinates."""
        log_distance = F.log1p(straight_line_metres() / 1000)
        hinge_terms = [
            F.greatest(log_distance - knot, F.lit(0.0)) for knot in _DISTANCE_KNOTS
        ]
        pickup_remoteness = self.remoteness("pickup")
        dropoff_remoteness = self.remoteness("dropoff")
        return [
            log_distance,
            *hinge_terms,
            pickup_remoteness,
            dropoff_remoteness,
            pickup_remoteness * dropoff_remoteness,
        ]

    def remoteness(self, endpoint: str) -> Column:
        """Return log1p of the distance in km from the centre to the `pickup` or `dropoff`."""
        north_km = (
            F.col(f"{endpoint}_latitude") - self.centre_latitude
        ) * KM_PER_DEGREE_NORTH
        east_km = (
            F.col(f"{endpoint}_longitude") - self.centre_longitude
        ) * KM_PER_DEGREE_EAST
        return F.log1p(F.sqrt(north_km * north_km + east_km * east_km))
