"""Feature specs: JSON files that define which feature table columns a model uses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from acctlens import filesystem
from acctlens.functions.expressions import evaluate_once
from acctlens.functions.text_formats import parse_json_object
from acctlens.plans.scratch import create_small_df
from acctlens.schemas import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    RAW_FILE_SCHEMA,
    to_ddl,
    require_columns,
)

_SPEC_SCHEMA = """features struct<numeric array<string>, categorical array<string>>,
    label string, id_cols variant, drop array<string>"""


@dataclass(frozen=True)
class FeatureSpec:
    """Defines the role of each column. The defaults use all 28 features."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    label: str | None = "label"
    id_cols: tuple[str, ...] = ("acct",)
    drop: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for field_name in ("numeric", "categorical", "id_cols", "drop"):
            object.__setattr__(self, field_name, tuple(getattr(self, field_name)))

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def check(self, df: DataFrame, labelled: bool = False) -> None:
        """Raise ``ValueError`` unless ``df``, excluding dropped columns, is valid model input."""
        input_df = df.drop(*self.drop)
        require_columns(input_df, self.features, "the feature table")
        mistyped_cols = [
            name
            for name, dtype in input_df.dtypes
            if dtype == "string" and name in self.numeric
        ]
        if mistyped_cols:
            raise ValueError(f"text listed as numeric: {', '.join(mistyped_cols)}")
        if labelled and self.label not in input_df.columns:
            raise ValueError(
                f"missing from the feature table: the label column {self.label}"
            )


def parse_feature_specs(files_df: DataFrame) -> DataFrame:
    """Parse each file into a row of ``is_readable`` and ``FeatureSpec`` fields (empty if absent)."""
    id_cols_expr = "try_variant_get(spec.id_cols, '$', 'array<string>')"
    return files_df.selectExpr(
        "file_name", f"{evaluate_once(parse_json_object('body', _SPEC_SCHEMA))} AS spec"
    ).selectExpr(
        "file_name",
        "spec IS NOT NULL AS is_readable",
        "coalesce(spec.features.numeric, array()) AS numeric",
        "coalesce(spec.features.categorical, array()) AS categorical",
        "spec.label",
        f"coalesce({id_cols_expr}, array()) AS id_cols",
        "array_compact(coalesce(spec.drop, array())) AS drop",
    )


def read_feature_spec(spark: SparkSession, source: FeatureSpec | str) -> FeatureSpec:
    """Read a spec from a JSON file, or return an existing ``FeatureSpec`` unchanged."""
    if isinstance(source, FeatureSpec):
        return source
    file_df = create_small_df(
        spark, [(source, filesystem.read_text(spark, source))], to_ddl(RAW_FILE_SCHEMA)
    )
    fields = parse_feature_specs(file_df).drop("file_name").first().asDict()
    if not fields.pop("is_readable"):
        raise ValueError(f"{source}: not a JSON object in the shape of a feature spec")
    return FeatureSpec(**fields)
