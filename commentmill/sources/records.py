"""Persistence for data quality suites, alert rules and append-only result tables."""

import json
import uuid
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from commentmill.operators.alerts import AlertRule, CpuUtilization, GaugeRatio
from commentmill.operators.quality import Rule, Suite
from commentmill.operators.series import Selector
from commentmill.runtime import storage


def save_suite(spark: SparkSession, suite: Suite, path: str) -> None:
    """Save a suite as JSON, including all rules whether or not the data passes them."""
    storage.write_bytes(spark, path, json.dumps(asdict(suite), indent=2).encode())


def load_suite(spark: SparkSession, path: str) -> Suite:
    """Load a suite from a JSON file."""
    document = storage.read_json(spark, path)
    rules = (
        Rule(**{**rule, "values": tuple(rule.get("values", ()))})
        for rule in document["rules"]
    )
    return Suite(document["name"], tuple(rules))


def load_alert_rules(spark: SparkSession, path: str) -> list[AlertRule]:
    """Load a ``{"rules": [...]}`` JSON file. Each rule has the fields of ``AlertRule``, with durations in seconds.

    A rule's ``signal`` contains either ``part`` and ``whole`` selectors, or an ``idle`` selector and a ``window``.
    """

    def parse_signal(config: dict) -> GaugeRatio | CpuUtilization:
        if "idle" in config:
            return CpuUtilization(
                Selector(**config["idle"]), timedelta(seconds=config["window"])
            )
        return GaugeRatio(Selector(**config["part"]), Selector(**config["whole"]))

    return [
        AlertRule(
            **{
                **rule,
                "signal": parse_signal(rule["signal"]),
                "hold": timedelta(seconds=rule["hold"]),
            }
        )
        for rule in storage.read_json(spark, path)["rules"]
    ]


def append_results(report_df: DataFrame, results_folder: str) -> DataFrame:
    """Append a report to a Parquet table as a new ``report_id`` partition, and read it back."""
    df = report_df.withColumn("recorded_at", current_timestamp())
    return storage.materialize_to_parquet(
        df, f"{results_folder}/report_id={uuid.uuid4()}"
    ).drop("recorded_at")
