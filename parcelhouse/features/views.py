"""The three main feature tables as plans straight over the raw tables."""

from functools import cached_property

from pyspark.sql import DataFrame

from parcelhouse.features.customers import customer_segments
from parcelhouse.features.deliveries import (
    PREDICTION_INPUTS,
    delivery_prediction_features,
    route_history,
)
from parcelhouse.features.routes import route_performance
from parcelhouse.plans.views import Views
from parcelhouse.sources.scratch import materialize


class FeatureViews(Views):
    """The warehouse views, and the feature tables on top of them."""

    @cached_property
    def stored_deliveries(self) -> DataFrame:
        """The deliveries, computed once, for the features that first summarise them by route."""
        return materialize(self.deliveries.select(*PREDICTION_INPUTS))

    @cached_property
    def delivery_predictions(self) -> DataFrame:
        # Stored, the history's size is known, so it is broadcast and no package is shuffled by route.
        history = materialize(route_history(self.stored_deliveries, self.as_of))
        return delivery_prediction_features(self.stored_deliveries, history, self.as_of)

    @cached_property
    def customer_segments(self) -> DataFrame:
        return customer_segments(self.customer_metrics, self.as_of)

    @cached_property
    def route_performance(self) -> DataFrame:
        return route_performance(self.deliveries, self.as_of)

    @property
    def feature_tables(self) -> dict[str, DataFrame]:
        return {
            "ftr_delivery_predictions": self.delivery_predictions,
            "ftr_customer_segments": self.customer_segments,
            "ftr_route_performance": materialize(self.route_performance),
        }
