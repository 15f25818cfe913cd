"""Feature registry: look up feature definitions, join features to requests and report their completeness."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse import codes
from parcelhouse.functions.measures import alias_columns, fill_null
from parcelhouse.operators.joins import look_up, union_by_name

# Join keys for each entity, shared by requests and feature tables.
ENTITY_KEYS = {
    "package": ("package_id",),
    "customer": ("customer_id",),
    "route": codes.ROUTE_KEYS,
}

_make_feature = {
    bool: "boolean",
    int: "numeric",
    float: "numeric",
    str: "categorical",
    list: "array",
}


@dataclass(frozen=True)
class Feature:
    """A feature table column and the default used when its value is missing or null."""

    name: str
    entity: str
    table: str
    column: str
    default: bool | int | float | str | list
    tags: tuple[str, ...] = ()
    description: str = ""

    @property
    def type(self) -> str:
        """The feature type, inferred from the default value: 'boolean', 'numeric', 'categorical' or 'array'."""
        return _make_feature[type(self.default)]

    @property
    def all_tags(self) -> tuple[str, ...]:
        """The feature's tags, including its entity name as an implicit tag."""
        return self.entity, *self.tags


def _feature(
    entity: str,
    table: str,
    name: str,
    column: str,
    default: object,
    tags: str,
    description: str,
) -> Feature:
    return Feature(
        name, entity, table, column, default, tuple(tags.split()), description
    )


_package_feature = partial(_feature, "package", "ftr_delivery_predictions")
_customer_feature = partial(_feature, "customer", "ftr_customer_segments")
_route_feature = partial(_feature, "route", "ftr_route_performance")

FEATURES = (
    _package_feature(
        "package_weight_lbs",
        "weight_lbs",
        5.0,
        "physical",
        "What the package weighs, in pounds",
    ),
    _package_feature(
        "is_weekend", "is_weekend", False, "time", "Booked on a Saturday or Sunday"
    ),
    _package_feature(
        "is_peak_season",
        "is_peak_season",
        False,
        "time seasonal",
        "Booked in November or December",
    ),
    _customer_feature(
        "customer_total_packages_30d",
        "total_packages_30d",
        0,
        "volume 30d",
        "Packages sent within 30 days",
    ),
    _customer_feature(
        "customer_total_spend_30d",
        "total_spend_30d",
        0.0,
        "value 30d",
        "Shipping billed within 30 days",
    ),
    _customer_feature(
        "customer_churn_risk",
        "churn_risk_score",
        0.5,
        "risk ml",
        "Chance of not sending again, by idle days",
    ),
    _customer_feature(
        "customer_value_score",
        "customer_value_score",
        1.0,
        "value rfm",
        "Recency, frequency and spend, 1 to 5",
    ),
    _customer_feature(
        "customer_segment",
        "customer_segment",
        "new",
        "segment",
        "Rule-based group, from champion to lost",
    ),
    _route_feature(
        "route_avg_transit_hours",
        "avg_transit_hours",
        48.0,
        "performance time",
        "Mean hours under way",
    ),
    _route_feature(
        "route_on_time_rate",
        "on_time_rate",
        0.85,
        "performance quality",
        "Share delivered by the promised date",
    ),
)


class FeatureRegistry:
    """Features keyed by name, defaulting to the built-in ones. Usable wherever an iterable of features is accepted."""

    def __init__(self, features: Iterable[Feature] = FEATURES):
        self._by_name = {feature.name: feature for feature in features}

    def __iter__(self) -> Iterator[Feature]:
        return iter(self._by_name.values())

    def register(self, feature: Feature) -> None:
        """Register a feature, replacing any existing feature with the same name."""
        self._by_name[feature.name] = feature

    def find(self, name: str) -> Feature | None:
        return self._by_name.get(name)

    def entities(self) -> list[str]:
        return sorted({feature.entity for feature in self})

    def names(self, entity: str | None = None) -> list[str]:
        return [feature.name for feature in select_features(entity, features=self)]


def select_features(
    entity: str | None = None,
    tags: Collection[str] = (),
    features: Iterable[Feature] = FEATURES,
) -> list[Feature]:
    """Return the features that match the entity and any of the tags. Both filters are optional."""
    entity_features = (
        feature for feature in features if entity in (None, feature.entity)
    )
    return [
        feature
        for feature in entity_features
        if not tags or set(tags) & set(feature.all_tags)
    ]


def assemble_features(
    requests: DataFrame,
    tables: Mapping[str, DataFrame],
    features: Iterable[Feature] = FEATURES,
) -> DataFrame:
    """Join features to requests on their entity keys, with one join per feature table, and fill nulls with defaults."""
    joined_df, features = requests, list(features)
    for (table, entity), table_features in _group_by_source(features).items():
        feature_cols = (
            F.col(feature.column).alias(feature.name) for feature in table_features
        )
        joined_df = look_up(
            joined_df,
            tables[table].select(*ENTITY_KEYS[entity], *feature_cols),
            ENTITY_KEYS[entity],
        )
    filled_cols = [
        fill_null(feature.name, feature.default).alias(feature.name)
        for feature in features
    ]
    return joined_df.select(*requests.columns, *filled_cols)


def describe_features(
    tables: Mapping[str, DataFrame], features: Iterable[Feature] = FEATURES
) -> DataFrame:
    """Return one row per feature with its metadata, source row count and null count."""

    def build_summary_struct(feature: Feature) -> Column:
        metadata = {
            "feature_name": feature.name,
            "entity": feature.entity,
            "feature_type": feature.type,
            "description": feature.description,
            "source_table": feature.table,
            "source_column": feature.column,
            "tags": ",".join(feature.all_tags),
        }
        count_exprs = {
            "source_rows": F.count("*"),
            "null_rows": F.count_if(F.isnull(feature.column)),
        }
        return F.struct(
            *alias_columns(
                {name: F.lit(value) for name, value in metadata.items()} | count_exprs
            )
        )

    return union_by_name(
        tables[table]
        .agg(F.array(*map(build_summary_struct, table_features)).alias("entries"))
        .select(F.inline("entries"))
        for (table, _), table_features in _group_by_source(features).items()
    )


def _group_by_source(
    features: Iterable[Feature],
) -> dict[tuple[str, str], list[Feature]]:
    features_by_source = defaultdict(list)
    for feature in features:
        features_by_source[feature.table, feature.entity].append(feature)
    return features_by_source
