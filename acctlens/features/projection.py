"""Validate feature specs and project a feature table into each spec's model inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType

from acctlens.plans.scratch import materialize
from acctlens.plans.skew import lookup_join
from acctlens.sources.files import ParseResult

_REJECTION_REASON = """CASE
    WHEN NOT is_readable THEN 'not a JSON object in the shape of a feature spec'
    WHEN size(lacking) > 0 THEN 'missing or dropped: ' || array_join(lacking, ', ', 'null')
    WHEN size(not_numbers) > 0 THEN 'text listed as numeric: ' || array_join(not_numbers, ', ')
END"""


def _string_array_literal(names: Iterable[str]):
    return F.lit(list(names)).cast("array<string>")


def validate_specs(specs: DataFrame, schema: StructType) -> DataFrame:
    """Validate specs against ``schema``, adding ``listed`` features and a ``reason`` if invalid."""
    text_columns = [
        field.name for field in schema if not isinstance(field.dataType, NumericType)
    ]
    listed_features = F.concat("numeric", "categorical")
    return specs.select(
        "*",
        listed_features.alias("listed"),
        F.array_except(
            listed_features, F.array_except(_string_array_literal(schema.names), "drop")
        ).alias("lacking"),
        F.array_intersect("numeric", _string_array_literal(text_columns)).alias(
            "not_numbers"
        ),
    ).selectExpr("*", f"{_REJECTION_REASON} AS reason")


def project_by_specs(features: DataFrame, specs: DataFrame) -> ParseResult:
    """Return one row per valid spec from ``parse_feature_specs``, account and listed feature.

    ``slot`` is the feature's position in the model input. A spec yields an error and no rows if it
    requires a column that is missing from the labelled feature table or that the spec itself drops.
    """
    column_types = {field.name: field.dataType for field in features.schema}
    text_columns = [
        name
        for name, dtype in column_types.items()
        if not isinstance(dtype, NumericType)
    ]
    integer_columns = [
        name for name, dtype in column_types.items() if isinstance(dtype, IntegralType)
    ]

    validated_specs = materialize(validate_specs(specs, features.schema))
    spec_features = (
        validated_specs.where("reason IS NULL")
        .selectExpr("*", "posexplode(listed) AS (index, feature)")
        .selectExpr(
            "file_name",
            "index + 1 AS slot",
            "feature",
            "index < size(numeric) AS is_numeric",
            "label = 'label' AND NOT array_contains(drop, 'label') AS keeps_label",
        )
        .withColumn(
            "is_count",
            F.array_contains(_string_array_literal(integer_columns), F.col("feature")),
        )
    )

    stack_args = [
        (
            f"'{name}', double(NULL), {name}"
            if name in text_columns
            else f"'{name}', double({name}), NULL"
        )
        for name in column_types
    ]
    values = features.selectExpr(
        "acct",
        "label",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, number, text)",
    )
    category_expr = (
        "coalesce(text, IF(is_count, string(bigint(number)), string(number)))"
    )
    projected = lookup_join(values, spec_features, ["feature"]).selectExpr(
        "file_name",
        "acct",
        "slot",
        "feature",
        "IF(is_numeric, number, NULL) AS numeric_value",
        f"IF(is_numeric, NULL, {category_expr}) AS category",
        "IF(keeps_label, label, NULL) AS label",
    )
    rejected_specs = validated_specs.where("reason IS NOT NULL")
    return ParseResult(
        projected,
        rejected_specs.selectExpr("file_name", "'error' AS severity", "reason"),
    )
