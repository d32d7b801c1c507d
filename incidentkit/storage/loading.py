"""Validated loads with quarantine.

Every input row lands in exactly one of two outputs: the loaded table or the
quarantine table, which records the rules the row broke.  Both are written by
one job from one scan: rows are written once, partitioned by their load status,
and the two tables are registered over the two status folders of that single
version, then swapped in atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentkit.functions.calendar import calendar_year
from incidentkit.sources import catalog
from incidentkit.sources.files import tagged_victims
from incidentkit.sources.schema import RAW_COLUMNS, VICTIM_TABLES

VALID = "valid"
QUARANTINED = "quarantined"


def report_rule_violations() -> F.Column:
    """Names of the report rules a row breaks (empty when the row is valid)."""
    rules = [
        ("incident_id_missing", F.col("incident_id").isNull()),
        ("incident_ts_missing", F.col("incident_ts").isNull()),
        ("n_killed_negative", F.coalesce(F.col("n_killed") < 0, F.lit(False))),
        ("n_injured_negative", F.coalesce(F.col("n_injured") < 0, F.lit(False))),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flags, lambda x: x.isNotNull())


def tag_reports(reports: DataFrame) -> DataFrame:
    """Reports with their broken rules and load status."""
    tagged = reports.select(*RAW_COLUMNS).withColumn("broken_rules", report_rule_violations())
    return tagged.withColumn(
        "load_status",
        F.when(F.size("broken_rules") == 0, F.lit(VALID)).otherwise(F.lit(QUARANTINED)),
    )


def load_reports(
    spark: SparkSession,
    reports: DataFrame,
    table: str = "incident_reports",
    quarantine_table: str = "incident_reports_quarantine",
) -> DataFrame:
    """Store valid reports partitioned by incident year; quarantine the rest.

    Returns the valid rows with their eight columns.  A rerun on the same
    files writes a new version with the same rows and swaps both tables.
    """
    tagged = tag_reports(reports).withColumn(
        "incident_year",
        F.when(F.col("load_status") == VALID, calendar_year()),
    )
    quarantine_cols = RAW_COLUMNS + ["broken_rules"]
    # one version folder, written once: status folders below, years below valid
    out = tagged.select(*RAW_COLUMNS, "broken_rules", "load_status", "incident_year")
    location = catalog.write_version(spark, out, table, ["load_status", "incident_year"])
    schema = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    valid_ddl = ", ".join(f"`{c}` {schema[c]}" for c in RAW_COLUMNS + ["incident_year"])
    quarantine_ddl = ", ".join(f"`{c}` {schema[c]}" for c in quarantine_cols + ["incident_year"])
    catalog.register_table(
        spark, table, f"{location}/load_status={VALID}", valid_ddl, ["incident_year"]
    )
    catalog.register_table(
        spark,
        quarantine_table,
        f"{location}/load_status={QUARANTINED}",
        quarantine_ddl,
        ["incident_year"],
    )
    return spark.table(table).select(*RAW_COLUMNS)


def tag_victims(victims: dict[str, DataFrame]) -> DataFrame:
    """Victim rows with age group, outcome, count and load status."""
    stacked = tagged_victims(victims)
    age = F.create_map(
        *[x for name, spec in VICTIM_TABLES.items() for x in (F.lit(name), F.lit(spec[0]))]
    )
    outcome = F.create_map(
        *[x for name, spec in VICTIM_TABLES.items() for x in (F.lit(name), F.lit(spec[1]))]
    )
    return stacked.select(
        "source",
        "incident_id",
        age[F.col("source")].alias("age_group"),
        outcome[F.col("source")].alias("outcome"),
        "n_victims",
        F.when(F.coalesce(F.col("n_victims") < 0, F.lit(False)), F.lit(QUARANTINED))
        .otherwise(F.lit(VALID))
        .alias("load_status"),
    )


def load_victims(
    spark: SparkSession,
    victims: dict[str, DataFrame],
    table: str = "victims",
    quarantine_table: str = "victims_quarantine",
) -> DataFrame:
    """Store the four victim tables as one tagged table; quarantine negatives."""
    tagged = tag_victims(victims)
    location = catalog.write_version(spark, tagged, table, ["load_status"])
    ddl = "`source` string, `incident_id` bigint, `age_group` string, `outcome` string, `n_victims` bigint"
    catalog.register_table(spark, table, f"{location}/load_status={VALID}", ddl)
    catalog.register_table(spark, quarantine_table, f"{location}/load_status={QUARANTINED}", ddl)
    return spark.table(table).select("incident_id", "age_group", "outcome", "n_victims")
