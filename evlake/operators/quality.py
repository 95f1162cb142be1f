"""Data-quality checks.

Each check returns findings as rows of ``(check, subject, violations)``; the
``warn_*`` wrappers log the non-zero findings and pass the input on unchanged,
so a check never stops a job. Checks that only count are aggregate expressions,
so several of them combine into a single ``agg`` and share one scan.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlake.functions import quoted, text_to_int
from evlake.schemas import NUMERIC_FIELDS

log = logging.getLogger("evlake.quality")

FINDINGS_SCHEMA = "check string, subject string, violations bigint"


@dataclass(frozen=True)
class Finding:
    """One counting check: a name, a subject and an aggregate expression of its violations."""

    check: str
    subject: str
    violations: Column


def null_findings(columns: Sequence[str]) -> list[Finding]:
    """Rows where each column is null; empty strings and NaN are not null."""
    return [Finding("nulls", c, F.count_if(F.col(quoted(c)).isNull())) for c in columns]


def duplicate_finding(subset: Sequence[str]) -> Finding:
    """Surplus rows over the key subset: rows minus distinct key tuples.

    The key is wrapped in a struct so that null keys count as one value.
    """
    key = F.struct(*[F.col(quoted(c)) for c in subset])
    return Finding("duplicates", ",".join(subset), F.count(F.lit(1)) - F.count_distinct(key))


def range_finding(column: str, min_val: int | float, max_val: int | float) -> Finding:
    """Values below ``min_val`` or above ``max_val``; the bounds and nulls pass."""
    c = F.col(quoted(column))
    return Finding("range", column, F.count_if((c < min_val) | (c > max_val)))


def findings_frame(df: DataFrame, findings: Sequence[Finding]) -> DataFrame:
    """Evaluate all findings in one aggregation over ``df`` and return them as rows."""
    if not findings:
        return df.sparkSession.createDataFrame([], FINDINGS_SCHEMA)
    aggregated = df.agg(*[f.violations.cast("bigint").alias(f"v{i}") for i, f in enumerate(findings)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.check).alias("check"),
                F.lit(f.subject).alias("subject"),
                F.col(f"v{i}").alias("violations"),
            )
            for i, f in enumerate(findings)
        ]
    )
    return aggregated.select(F.inline(rows))


def log_findings(findings: DataFrame, label: str = "quality") -> list[tuple[str, str, int]]:
    """Log non-zero findings as warnings and return them.

    Findings hold one row per check, so collecting them is bounded by the number
    of checks, not by the data.
    """
    nonzero = [
        (r["check"], r["subject"], int(r["violations"]))
        for r in findings.where(F.col("violations") > 0).collect()
    ]
    for check, subject, n in nonzero:
        log.warning("%s: %s check on %s found %d violations", label, check, subject, n)
    return nonzero


def check_nulls(df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Null count per chosen column, zero counts included."""
    return findings_frame(df, null_findings(columns))


def check_duplicates(df: DataFrame, subset: Sequence[str] = ("sid",)) -> DataFrame:
    """Surplus rows repeating the key subset; null keys equal one another."""
    return findings_frame(df, [duplicate_finding(subset)])


def check_range(
    df: DataFrame, column: str = "electric_range", min_val: int = 0, max_val: int = 1000
) -> DataFrame:
    """Values of a numeric column outside the inclusive range."""
    return findings_frame(df, [range_finding(column, min_val, max_val)])


def warn_nulls(df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Log null counts and return ``df`` unchanged."""
    log_findings(check_nulls(df, columns))
    return df


def warn_duplicates(df: DataFrame, subset: Sequence[str] = ("sid",)) -> DataFrame:
    """Log surplus key rows and return ``df`` unchanged."""
    log_findings(check_duplicates(df, subset))
    return df


def warn_range(
    df: DataFrame, column: str = "electric_range", min_val: int = 0, max_val: int = 1000
) -> DataFrame:
    """Log out-of-range values and return ``df`` unchanged."""
    log_findings(check_range(df, column, min_val, max_val))
    return df


def check_primary_key(df: DataFrame, keys: Sequence[str] = ("sid",)) -> DataFrame:
    """Key values that are null in any key column or occur in more than one row.

    One row per offending key value (nulls equal), with its number of rows. The
    group-by combines map-side, so even a very hot key reaches one reducer as a
    handful of partial counts.
    """
    key_cols = [F.col(quoted(k)) for k in keys]
    any_null = F.lit(False)
    for c in key_cols:
        any_null = any_null | c.isNull()
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(any_null | (F.col("occurrences") > 1))


@dataclass(frozen=True)
class ForeignKey:
    """A declared link from a child column to a parent column."""

    name: str
    child: DataFrame
    child_col: str
    parent: DataFrame
    parent_col: str


def check_foreign_keys(links: Iterable[ForeignKey]) -> DataFrame:
    """Non-null child values with no parent row, per link, with their row counts.

    Child values are first counted per distinct value (a map-side combined
    aggregation), so the anti join moves one row per distinct value rather than
    one per child row.
    """
    out: DataFrame | None = None
    for link in links:
        child_values = (
            link.child.where(F.col(quoted(link.child_col)).isNotNull())
            .groupBy(F.col(quoted(link.child_col)).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
        parents = link.parent.select(F.col(quoted(link.parent_col)).alias("value")).distinct()
        orphans = child_values.join(parents, "value", "left_anti").select(
            F.lit(link.name).alias("link"), F.col("value").cast("string"), "occurrences"
        )
        out = orphans if out is None else out.unionByName(orphans)
    if out is None:
        raise ValueError("no links given")
    return out


@dataclass(frozen=True)
class ColumnRule:
    """Declared constraints of one column."""

    column: str
    not_null: bool = False
    max_length: int | None = None
    int_fit: bool = False
    decimal_fit: tuple[int, int] | None = None


@dataclass(frozen=True)
class ColumnContract:
    """A list of column rules, evaluated in rule order."""

    rules: Sequence[ColumnRule] = field(default_factory=tuple)


# The normalized model's declared constraints on the registration attributes it stores.
NORMALIZED_CONTRACT = ColumnContract(
    rules=(
        ColumnRule("vin_1_10", not_null=True, max_length=10),
        ColumnRule("state", not_null=True, max_length=2),
        ColumnRule("make", not_null=True, max_length=255),
        ColumnRule("model", not_null=True, max_length=255),
        ColumnRule("ev_type", not_null=True, max_length=255),
        ColumnRule("county", not_null=True, max_length=255),
        ColumnRule("city", not_null=True, max_length=255),
        ColumnRule("model_year", not_null=True, int_fit=True),
        ColumnRule("base_msrp", not_null=True, decimal_fit=(10, 2)),
        ColumnRule("electric_utility", max_length=255),
        ColumnRule("legislative_district", max_length=255),
        ColumnRule("census_tract_2020", max_length=255),
    )
)


def contract_findings(contract: ColumnContract = NORMALIZED_CONTRACT) -> list[Finding]:
    """One finding per (rule, column). Nulls never breach length or fit rules."""
    out: list[Finding] = []
    for rule in contract.rules:
        c = F.col(quoted(rule.column))
        if rule.not_null:
            out.append(Finding("not_null", rule.column, F.count_if(c.isNull())))
        if rule.max_length is not None:
            out.append(
                Finding("max_length", rule.column, F.count_if(F.char_length(c) > rule.max_length))
            )
        if rule.int_fit:
            out.append(Finding("int_fit", rule.column, F.count_if(c.isNotNull() & text_to_int(c).isNull())))
        if rule.decimal_fit is not None:
            precision, scale = rule.decimal_fit
            fits = c.try_cast(f"decimal({precision},{scale})")
            out.append(Finding("decimal_fit", rule.column, F.count_if(c.isNotNull() & fits.isNull())))
    return out


def check_column_contract(df: DataFrame, contract: ColumnContract = NORMALIZED_CONTRACT) -> DataFrame:
    """Breaches of not-null, text length, integer and decimal fit, in one pass."""
    return findings_frame(df, contract_findings(contract))


def quality_report(
    df: DataFrame,
    null_columns: Sequence[str] | None = None,
    duplicate_subset: Sequence[str] = ("sid",),
    range_spec: tuple[str, int, int] = ("electric_range", 0, 1000),
    contract: ColumnContract = NORMALIZED_CONTRACT,
) -> DataFrame:
    """Every row check and the declared contract over ``df`` in a single aggregation.

    Nulls over all columns (or ``null_columns``), duplicates on the subset, the
    range check and the contract, as ``(check, subject, violations)`` rows.
    """
    columns = list(null_columns) if null_columns is not None else df.columns
    findings = [
        *null_findings(columns),
        duplicate_finding(duplicate_subset),
        range_finding(*range_spec),
        *contract_findings(contract),
    ]
    return findings_frame(df, findings)


def materialize_findings(findings: DataFrame, label: str = "quality") -> DataFrame:
    """Run the checks once, log the non-zero findings, and return them as a small frame.

    Findings hold one row per check, so they are collected (bounded by the number
    of checks) and handed back without evaluating the checks a second time.
    """
    rows = findings.collect()
    for r in rows:
        if r["violations"]:
            log.warning(
                "%s: %s check on %s found %d violations",
                label, r["check"], r["subject"], int(r["violations"]),
            )
    return findings.sparkSession.createDataFrame(
        [(r["check"], r["subject"], r["violations"]) for r in rows], FINDINGS_SCHEMA
    )


def checked(df: DataFrame, findings: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Log the given findings and return ``df`` unchanged."""
    for label, frame in (findings or {}).items():
        log_findings(frame, label)
    return df


# Reference SQL (DuckDB) over the views ``registrations``, ``registration_deltas`` and ``state_names``.
CHECK_PRIMARY_KEY_SQL = (
    "SELECT sid, COUNT(*)::BIGINT AS occurrences FROM registrations GROUP BY sid "
    "HAVING sid IS NULL OR COUNT(*) > 1"
)
CHECK_FOREIGN_KEYS_SQL = (
    "SELECT 'registrations.state' AS link, state AS value, COUNT(*)::BIGINT AS occurrences "
    "FROM registrations WHERE state IS NOT NULL "
    "AND state NOT IN (SELECT state_abbreviation FROM state_names) GROUP BY state "
    "UNION ALL "
    "SELECT 'registration_deltas.state' AS link, state AS value, COUNT(*)::BIGINT AS occurrences "
    "FROM registration_deltas WHERE state IS NOT NULL "
    "AND state NOT IN (SELECT state_abbreviation FROM state_names) GROUP BY state"
)
CHECK_DUPLICATES_SQL = (
    "SELECT 'duplicates' AS check, 'sid' AS subject, "
    "(COUNT(*) - COUNT(DISTINCT {'k': sid}))::BIGINT AS violations FROM registrations"
)


def _typed_cte() -> str:
    from evlake.operators.casts import TYPED_REGISTRATIONS_SQL

    return f"WITH typed AS ({TYPED_REGISTRATIONS_SQL}) "


CHECK_NULLS_SQL = _typed_cte() + " UNION ALL ".join(
    f"SELECT 'nulls' AS check, '{c}' AS subject, "
    f"(COUNT(*) FILTER (WHERE {c} IS NULL))::BIGINT AS violations FROM typed"
    for c in NUMERIC_FIELDS
)
CHECK_RANGE_SQL = _typed_cte() + (
    "SELECT 'range' AS check, 'electric_range' AS subject, "
    "(COUNT(*) FILTER (WHERE electric_range < 0 OR electric_range > 1000))::BIGINT AS violations FROM typed"
)
