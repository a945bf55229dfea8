"""Data quality rules. All row-level rules in a suite are evaluated in a single scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from commentmill.functions.arrays import collection_literal
from commentmill.schemas import LABEL_VALUES

# Expected formats of staged values. Possessive quantifiers prevent a JVM stack overflow on long arrays.
UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
BRACE_IDS_PATTERN = r"\s*\{\s*\d+(?:\s*,\s*\d+)*+\s*\}\s*"
BRACE_MASK_PATTERN = r"\s*\{\s*[01](?:\s*,\s*[01])*+\s*\}\s*"
JSON_IDS_PATTERN = r"\s*\[\s*\d+(?:\s*,\s*\d+)*+\s*\]\s*"
JSON_MASK_PATTERN = r"\s*\[\s*[01](?:\s*,\s*[01])*+\s*\]\s*"

RULE_KINDS = ("not_null", "in_set", "pattern", "unique")
RULE_KEY = ["column_name", "rule_name"]
COUNT_COLUMNS = ["element_count", "missing_count", "unexpected_count"]


@dataclass(frozen=True)
class Rule:
    """A validation rule for a single column. Nulls violate only ``not_null``; the other kinds ignore them.

    ``in_set`` takes ``values``, and ``pattern`` takes a regular expression that must match the whole value.
    ``mostly`` is the minimum fraction of checked values that must pass for the rule to succeed.
    """

    column: str
    kind: str
    values: tuple = ()
    pattern: str | None = None
    mostly: float = 1.0

    def __post_init__(self) -> None:
        if self.kind not in RULE_KINDS:
            raise ValueError(
                f"unknown kind of rule {self.kind!r}; choose from {RULE_KINDS}"
            )
        if (self.kind == "pattern") != (self.pattern is not None) or (
            self.kind == "in_set"
        ) != bool(self.values):
            raise ValueError(
                "pattern rules take a pattern, in_set rules take values, and the others take neither"
            )
        if not 0 <= self.mostly <= 1:
            raise ValueError("mostly is a share between 0 and 1")

    def broken(self) -> Column:
        """Return the row-level violation predicate. Always false for ``unique``, which requires aggregation."""
        value = col(self.column)
        match self.kind:
            case "not_null":
                return value.isNull()
            case "in_set":
                return ~value.isin(*self.values)
            case "pattern":
                return ~value.rlike(rf"\A(?:{self.pattern})\z")
        return lit(False)

    def naming(self) -> list[Column]:
        """Return the literal columns that identify the rule in a report."""
        return [
            lit(self.column).alias("column_name"),
            lit(self.kind).alias("rule_name"),
        ]


@dataclass(frozen=True)
class Suite:
    """A named set of rules that run together, with at most one rule of each kind per column."""

    name: str
    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError(
                f"suite {self.name!r} has no rules, so it would pass anything"
            )
        if len({(rule.column, rule.kind) for rule in self.rules}) < len(self.rules):
            raise ValueError(
                f"suite {self.name!r} has two rules of one kind on one column"
            )

    @property
    def unique_rules(self) -> list[Rule]:
        """The uniqueness rules, which require comparing values across rows."""
        return [rule for rule in self.rules if rule.kind == "unique"]


def build_staging_suite(columns: Sequence[str]) -> Suite:
    """Build a staging table's suite: nine rules (JSON arrays) if it has an ``id``, else six (brace-delimited arrays)."""
    common_rules = (
        Rule("labels", "not_null"),
        Rule("input_ids", "not_null"),
        Rule("attention_mask", "not_null"),
        Rule("labels", "in_set", values=LABEL_VALUES),
    )
    if "id" not in columns:
        batch_rules = (
            Rule("input_ids", "pattern", pattern=BRACE_IDS_PATTERN),
            Rule("attention_mask", "pattern", pattern=BRACE_MASK_PATTERN),
        )
        return Suite("batch_staging", common_rules + batch_rules)
    stream_rules = (
        Rule("id", "not_null"),
        Rule("id", "unique"),
        Rule("id", "pattern", pattern=UUID_PATTERN),
        Rule("input_ids", "pattern", pattern=JSON_IDS_PATTERN),
        Rule("attention_mask", "pattern", pattern=JSON_MASK_PATTERN),
    )
    return Suite("stream_staging", common_rules + stream_rules)


def validate(df: DataFrame, suite: Suite, group_cols: Sequence[str] = ()) -> DataFrame:
    """Run the suite and return one row per group and rule, with counts, ``unexpected_percent`` and ``success``."""
    counts_df = count_row_rule_results(df, suite, group_cols)
    if suite.unique_rules:
        duplicate_counts = [
            to_unexpected_counts(
                count_values(df, rule.column, group_cols).filter("occurrences > 1"),
                rule,
                col("occurrences"),
                group_cols,
            )
            for rule in suite.unique_rules
        ]
        counts_df = merge_counts(
            reduce(DataFrame.unionByName, duplicate_counts, counts_df), group_cols
        )
    return with_validation_results(counts_df, suite)


def count_row_rule_results(
    df: DataFrame, suite: Suite, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count row-level results per group and rule. The counts are additive across disjoint sets of rows."""

    def build_counts_struct(rule: Rule) -> Column:
        missing_count = (
            lit(0) if rule.kind == "not_null" else count_if(col(rule.column).isNull())
        )
        agg_exprs = [count("*"), missing_count.cast("bigint"), count_if(rule.broken())]
        return struct(
            *rule.naming(),
            *(expr.alias(name) for expr, name in zip(agg_exprs, COUNT_COLUMNS)),
        )

    return (
        df.groupBy(*group_cols)
        .agg(array(*map(build_counts_struct, suite.rules)).alias("rules"))
        .select(*group_cols, inline("rules"))
    )


def count_values(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-null value of the column per group."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*group_cols, column)
        .agg(count("*").alias("occurrences"))
    )


def to_unexpected_counts(
    violations_df: DataFrame,
    rule: Rule,
    unexpected_count: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert each violation to a partial count row that adds only to the rule's ``unexpected_count``."""
    zero = lit(0).cast("bigint")
    return violations_df.select(
        *group_cols, *rule.naming(), zero, zero, unexpected_count
    ).toDF(*group_cols, *RULE_KEY, *COUNT_COLUMNS)


def merge_counts(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts into one row per group and rule."""
    return counts_df.groupBy(*group_cols, *RULE_KEY).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def with_validation_results(counts_df: DataFrame, suite: Suite) -> DataFrame:
    """Add ``unexpected_percent`` and ``success``. A rule with no values to check succeeds."""
    thresholds = collection_literal(
        {f"{rule.kind}:{rule.column}": rule.mostly for rule in suite.rules},
        "map<string, double>",
    )
    threshold = thresholds[concat_ws(":", "rule_name", "column_name")]
    checked_count = col("element_count") - col("missing_count")
    unexpected_count = col("unexpected_count")
    return counts_df.withColumns(
        {
            "unexpected_percent": try_divide(100.0 * unexpected_count, checked_count),
            "success": coalesce(
                try_divide(checked_count - unexpected_count, checked_count)
                >= threshold,
                lit(True),
            ),
        }
    )


def with_failed_rules(df: DataFrame, suite: Suite) -> DataFrame:
    """Add ``broken_rules``, an array identifying each rule the row violates and the ``bad_value`` as a string."""
    columns = df.columns
    conditions = {rule: rule.broken() for rule in suite.rules}
    for rule in suite.unique_rules:
        flag_col = f"{rule.column}_is_repeated"
        duplicates_df = count_values(df.select(*columns), rule.column).filter(
            "occurrences > 1"
        )
        df = df.join(
            duplicates_df.select(rule.column, lit(True).alias(flag_col)),
            rule.column,
            "left",
        )
        conditions[rule] = col(flag_col)
    return df.select(*columns, _violations_array(conditions).alias("broken_rules"))


def get_top_unexpected_values(
    df: DataFrame, suite: Suite, group_cols: Sequence[str] = (), top: int = 20
) -> DataFrame:
    """Return the ``top`` most frequent unexpected values per group and rule, with ``row_count`` and ``value_rank``.

    Useful for diagnosing why a rule fails. Ties are broken by the value's string order.
    """
    # For ``unique``, every non-null value is a candidate; duplicates are identified after aggregation.
    conditions = {rule: rule.broken() for rule in suite.rules}
    conditions |= {rule: col(rule.column).isNotNull() for rule in suite.unique_rules}
    frequency_window = Window.partitionBy(*group_cols, *RULE_KEY).orderBy(
        desc("row_count"), "bad_value"
    )
    return (
        df.select(*group_cols, inline(_violations_array(conditions)))
        .groupBy(*group_cols, *RULE_KEY, "bad_value")
        .agg(count("*").alias("row_count"))
        .filter((col("rule_name") != "unique") | (col("row_count") > 1))
        # Each task shuffles only its local top N, so a rule with many distinct bad values does not cause skew.
        .withColumn("value_rank", row_number().over(frequency_window))
        .filter(col("value_rank") <= top)
    )


def _violations_array(conditions: Mapping[Rule, Column]) -> Column:
    violations = [
        when(
            condition,
            struct(*rule.naming(), col(rule.column).cast("string").alias("bad_value")),
        )
        for rule, condition in conditions.items()
    ]
    return array_compact(array(*violations))


def find_duplicate_keys(
    df: DataFrame, key: str, source_col: str, content_cols: Sequence[str]
) -> DataFrame:
    """Return each duplicate key with its ``row_count``, distinct sources (``file_count``) and ``content_count``.

    Contents are compared by SHA-256 digest to avoid shuffling token arrays.
    """
    digest = unhex(sha2(to_json(struct(*content_cols)), 256))
    return (
        df.filter(col(key).isNotNull())
        .select(key, source_col, digest.alias("digest"))
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            count_distinct(source_col).alias("file_count"),
            count_distinct("digest").alias("content_count"),
        )
        .filter("row_count > 1")
    )
