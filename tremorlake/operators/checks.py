"""Declarative data quality checks, run with one scan per table and no joins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.text import sql_literal
from tremorlake.operators.joins import union_all


class FailureMetric(Enum):
    """How a check counts failures, as a SQL expression over candidate rows grouped by column value."""

    ROW = "own_rows"
    VALUE = "1"
    REPEATED_VALUE = "if(own_rows > 1, 1, 0)"
    ORPHAN_ROW = "if(in_parent, 0, own_rows)"


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column.

    `suspect` is the SQL predicate selecting candidate rows that may fail, and `counts` defines how their
    failures are counted. For a foreign key check, `parent` names the referenced table.
    """

    column: str
    name: str
    suspect: str
    counts: FailureMetric = FailureMetric.ROW
    parent: str | None = None

    @property
    def is_on_key(self) -> bool:
        """Whether this is a cross-row check (uniqueness or foreign key), where nearly every row is a candidate."""
        return self.counts in (FailureMetric.REPEATED_VALUE, FailureMetric.ORPHAN_ROW)


def not_null(*columns: str) -> list[Check]:
    return [Check(column, "not_null", f"`{column}` IS NULL") for column in columns]


def unique(column: str) -> Check:
    return Check(
        column, "unique", f"`{column}` IS NOT NULL", FailureMetric.REPEATED_VALUE
    )


def accepted_values(column: str, values: Iterable[str | float]) -> Check:
    values_sql = ", ".join(map(sql_literal, values))
    return Check(
        column,
        "accepted_values",
        f"`{column}` NOT IN ({values_sql})",
        FailureMetric.VALUE,
    )


def accepted_range(column: str, low: float, high: float) -> Check:
    return Check(column, "accepted_range", f"`{column}` NOT BETWEEN {low} AND {high}")


def relationship(column: str, parent: str) -> Check:
    """Check referential integrity: each non-null value must exist in the column of the same name in `parent`."""
    return Check(
        column,
        "relationships",
        f"`{column}` IS NOT NULL",
        FailureMetric.ORPHAN_ROW,
        parent,
    )


def run_checks(
    tables: Mapping[str, DataFrame],
    suites: Mapping[str, Sequence[Check]],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the suites and return one row per check: model, column_name, check_name, failures, passed.

    Each table emits (check, value) records for its candidate rows, and referenced tables emit their
    keys. A single aggregation counts the records from all tables, with partial aggregation before the shuffle.
    `aliases` maps a model to another with identical rows, so checks they share run only once.
    """
    aliases, labels = aliases or {}, defaultdict(list)
    for model, suite in suites.items():
        for check in suite:
            labels[aliases.get(model, model), check].append(
                (model, check.column, check.name)
            )
    checks = list(labels)
    probes = defaultdict(list)
    for check_id, (model, check) in enumerate(checks):
        probes[model].append(_CheckProbe(check_id, check, own=True))
        if check.parent:
            probes[check.parent].append(_CheckProbe(check_id, check, own=False))
    failures_df = (
        union_all(
            _extract_evidence(tables[model], model_probes)
            for model, model_probes in probes.items()
        )
        .groupBy("number", _encode_compact("value").alias("value"))
        .agg(
            F.expr("count_if(own) AS own_rows"), F.expr("bool_or(NOT own) AS in_parent")
        )
        .select(
            "number", _failure_count([check for _, check in checks]).alias("failures")
        )
    )
    return _sum_failures(failures_df, list(labels.values()))


def _encode_compact(column: str) -> Column:
    """Encode strings losslessly as binary. This halves the size of hashed keys, which shuffle compression can't."""
    is_hash = F.col(column).rlike(r"\A[0-9a-f]{32}\z")
    packed, plain = F.concat(F.lit(b"#"), F.unhex(column)), F.concat(
        F.lit(b"="), F.col(column).cast("binary")
    )
    return F.when(is_hash, packed).otherwise(plain)


def _failure_count(checks: Sequence[Check]) -> Column:
    """Return the failure count for each (`number`, `value`) group, using that check's metric."""
    ids_by_metric = defaultdict(list)
    for check_id, check in enumerate(checks):
        ids_by_metric[check.counts].append(str(check_id))
    cases = [
        f"WHEN number IN ({', '.join(ids)}) THEN {metric.value}"
        for metric, ids in ids_by_metric.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def _sum_failures(
    failures_df: DataFrame, labels: Sequence[Sequence[tuple[str, str, str]]]
) -> DataFrame:
    """Sum failures per check, defaulting to zero, and replace each check's `number` with its labels."""
    zeros_df = failures_df.sparkSession.range(len(labels), numPartitions=1).selectExpr(
        "int(id) AS number", "0L AS failures"
    )
    structs = [
        [f"struct({', '.join(map(sql_literal, label))})" for label in check_labels]
        for check_labels in labels
    ]
    labels_sql = ", ".join(
        f"array({', '.join(check_structs)})" for check_structs in structs
    )
    return (
        failures_df.unionByName(zeros_df)
        .groupBy("number")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("label", F.expr(f"explode(array({labels_sql})[number])"))
        .selectExpr("label.*", "failures", "failures = 0")
        .toDF("model", "column_name", "check_name", "failures", "passed")
    )


@dataclass(frozen=True)
class _CheckProbe:
    """A check's SQL projection over either the checked table (`own`) or the table its foreign key references."""

    number: int
    check: Check
    own: bool

    def __str__(self) -> str:
        value = (
            "NULL"
            if self.check.counts is FailureMetric.ROW
            else f"`{self.check.column}`"
        )
        predicate = self.check.suspect if self.own else "true"
        return f"struct({self.number} AS number, {predicate} AS suspect, string({value}) AS value, {self.own} AS own)"


def _extract_evidence(df: DataFrame, probes: Sequence[_CheckProbe]) -> DataFrame:
    """Emit a record per row and matching probe. Most rows pass all row-level checks and emit only their keys."""
    is_invalid = (
        " OR ".join(
            f"({probe.check.suspect})" for probe in probes if not probe.check.is_on_key
        )
        or "false"
    )
    all_structs = ", ".join(map(str, probes))
    key_structs = ", ".join(str(probe) for probe in probes if probe.check.is_on_key)
    return df.selectExpr(
        f"inline(if({is_invalid}, array({all_structs}), array({key_structs})))"
    ).where("suspect")
