"""Job that validates account lists, rate sheets and feature specs before other jobs read them."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from acctlens.features.projection import validate_specs
from acctlens.functions.expressions import exprs
from acctlens.schemas import FEATURE_SCHEMA, to_ddl
from acctlens.sources import lists
from acctlens.sources.rates import parse_rate_sheets
from acctlens.sources.sinks import read_output_table, write_table
from acctlens.sources.specs import parse_feature_specs

log = logging.getLogger(__name__)

REPORT = "input_audit"


def _collect_findings(
    list_files: DataFrame, rate_sheets: DataFrame, feature_specs: DataFrame
) -> DataFrame:
    """Return a ``(file_name, used_for, entries, error)`` row per check, parsed entry and error."""
    alerts = lists.parse_alert_files(list_files)
    rosters = lists.parse_roster_files(list_files)
    rates = parse_rate_sheets(rate_sheets)
    labelled_schema = StructType.fromDDL(
        to_ddl({"acct": "string", **FEATURE_SCHEMA, "label": "int"})
    )
    specs = validate_specs(parse_feature_specs(feature_specs), labelled_schema)
    usages_expr = (
        f"IF({lists.IS_PLAIN_TEXT}, array(), array('label', 'route', 'roster'))"
    )
    finding_sources = [
        (list_files, f"explode(array_append({usages_expr}, 'cohort'))", "0", "NULL"),
        (lists.parse_account_lists(list_files), "'cohort'", "1", "NULL"),
        (alerts.rows, "used_for", "1", "NULL"),
        (alerts.problems.where("severity = 'error'"), "'label'", "0", "reason"),
        (rosters.rows, "'roster'", "1", "NULL"),
        (rosters.problems, "'roster'", "0", "reason"),
        (rates.rows, "'rates'", "1", "NULL"),
        (rates.problems, "'rates'", "0", "reason"),
        (specs, "'spec'", "size(listed)", "reason"),
    ]
    findings = (
        df.selectExpr(
            "file_name",
            f"{usage} AS used_for",
            f"{entries} AS entries",
            f"string({error}) AS error",
        )
        for df, usage, entries, error in finding_sources
    )
    return reduce(DataFrame.unionByName, findings)


def audit_inputs(
    list_files: DataFrame,
    rate_sheets: DataFrame,
    feature_specs: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write and return a report with one row per raw file ``(file_name, body)`` and possible use.

    ``status`` is ``error`` if the file would be rejected, ``empty`` if it yields no ``entries``,
    and ``ok`` otherwise. Overwrites any existing report in ``<out_dir>/input_audit``.
    """
    report = (
        _collect_findings(list_files, rate_sheets, feature_specs)
        .groupBy("file_name", "used_for")
        .agg(*exprs("sum(entries) AS found", "min(error) AS error"))
        .selectExpr(
            "file_name",
            "used_for",
            "nvl2(error, 'error', IF(found = 0, 'empty', 'ok')) AS status",
            "IF(error IS NULL, found, NULL) AS entries",
            "coalesce(error, IF(found = 0, 'it lists nothing', NULL)) AS reason",
        )
    )
    write_table(report, out_dir, REPORT)
    saved_report = read_output_table(
        report.sparkSession, out_dir, REPORT, report.schema
    )
    status_counts = dict(sorted(saved_report.groupBy("status").count().collect()))
    log.info("the report in %s/%s has %s", out_dir, REPORT, status_counts)
    return saved_report
