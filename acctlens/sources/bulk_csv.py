"""Reader for CSV files of any size with a header, parsed line by line with ``parse_csv_fields``.

Spark's built-in reader pads short rows, truncates long ones and accepts unclosed quotes, so an
unquoted ``1,250.00`` would silently shift every subsequent field.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.functions.expressions import identifier, evaluate_once
from acctlens.functions.text_formats import NULL_TOKENS, parse_csv_fields, known
from acctlens.plans.scratch import materialize
from acctlens.plans.skew import lookup_join

# Sort key that orders lines by file path, then by position within the file.
ORIGIN_EXPR = "struct(_file, _split, _place)"

_LINE_COLUMNS = ("_file", "_split", "_place", "_line")


def read_lines(text_df: DataFrame) -> DataFrame:
    """Add source file and position metadata to each line, and strip the CR from CRLF endings.

    ``_place`` is a unique line ID that increases within a split. It is stable only once materialized.
    """
    return text_df.selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _place",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS _line",
        *map(identifier, text_df.columns[1:]),
    )


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Append the column index to empty and duplicate names, ignoring case as Spark does.

    Among duplicates, the first lowercase name (or the first name if none is lowercase) is unchanged.
    """
    preferred_indices = {}
    for index in sorted(
        range(len(header)), key=lambda index: not header[index].islower()
    ):
        preferred_indices.setdefault(header[index].lower(), index)
    return [
        name if name and preferred_indices[name.lower()] == index else f"{name}_{index}"
        for index, name in enumerate(header)
    ]


class BulkCsv:
    """Reads one or more CSV files with the same header. Large files are split across tasks."""

    def __init__(
        self, spark: SparkSession, path: str, null_tokens: Sequence[str] = NULL_TOKENS
    ) -> None:
        self.null_tokens = null_tokens
        text_df = spark.read.text(path, lineSep="\n")
        self._lines = read_lines(text_df)
        first_splits_df = read_lines(text_df.where("_metadata.file_block_start = 0"))
        first_row = first_splits_df.selectExpr(parse_csv_fields("_line")).first()
        self.header = first_row[0] if first_row and first_row[0] else []
        self.columns = _deduplicate_column_names(self.header)

    def judged(self, extra_error_expr: str = "NULL") -> DataFrame:
        """Parse, validate and materialize the non-empty data lines, parsing each line once.

        Returns string columns, line metadata and the error code ``_flaw``: ``unclosed_quote``,
        ``too_many_fields``, ``too_few_fields`` or else the SQL result of ``extra_error_expr``.
        Only invalid rows retain ``_line``. Raises ``ValueError`` if headers differ between files.
        """
        num_cols = len(self.header)
        partition_cols = self._lines.columns[len(_LINE_COLUMNS) :]
        field_exprs = (
            f"{known(f'get(_fields, {index})', self.null_tokens)} AS {identifier(name)}"
            for index, name in enumerate(self.columns)
        )
        error_expr = f"""CASE WHEN _fields IS NULL THEN 'unclosed_quote'
                        WHEN size(_fields) > {num_cols} THEN 'too_many_fields'
                        WHEN size(_fields) < {num_cols} THEN 'too_few_fields'
                        ELSE {extra_error_expr} END"""
        parsed_df = materialize(
            self._lines.drop(*(name for name in partition_cols if name in self.columns))
            .selectExpr(
                "*",
                "_line = '' AS _is_empty",
                f"{evaluate_once(parse_csv_fields('_line'))} AS _fields",
            )
            .selectExpr(*field_exprs, "*")
            .withColumn(
                "_is_header",
                F.col("_fields") == F.lit(self.header).cast("array<string>"),
            )
            .selectExpr("* EXCEPT (_fields)", f"{error_expr} AS _flaw")
            .withColumn("_line", F.expr("nvl2(_flaw, _line, NULL)"))
        )
        headers_df = materialize(
            parsed_df.where("_split = 0")
            .groupBy("_file")
            .agg(
                F.min("_place").alias("_place"),
                F.expr("min_by(_is_header, _place) AS conforms"),
            )
        )
        if self.header and (
            mismatch := headers_df.where("conforms IS NOT TRUE").first()
        ):
            raise ValueError(
                f"the header of {mismatch['_file']} differs from that of the other files"
            )
        data_df = lookup_join(
            parsed_df, headers_df.select("_place"), ["_place"], "left_anti"
        )
        return data_df.where("NOT _is_empty").drop("_is_empty", "_is_header")

    def forgiving(self, *extra_exprs: str) -> DataFrame:
        """Parse permissively, filling missing fields with null and ignoring extra fields.

        Lines with unclosed quotes are dropped.
        """
        parsed_df = self.judged().where("_flaw IS DISTINCT FROM 'unclosed_quote'")
        return drop_line_metadata(parsed_df.selectExpr("*", *extra_exprs))


def drop_line_metadata(df: DataFrame) -> DataFrame:
    return df.drop(*_LINE_COLUMNS, "_flaw")
