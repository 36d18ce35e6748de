"""Surge rules: a name plus a threshold built from the baseline columns.

A rule family is a threshold that grows with a multiplier k. The study sweeps
k over a grid, 1 to 3 in steps of 0.01, giving 201 rules per family.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Family names as they appear in rule names ("mean*1.3", "mean+SD*1").
RATIO = "mean"
DEVIATION = "mean+SD"


def format_multiplier(k: float) -> str:
    """A multiplier as 15 significant digits without trailing zeros: 1, 1.1, 1.14."""
    return f"{k:.15g}"


def rule_name(family: str, k: float) -> str:
    return f"{family}*{format_multiplier(k)}"


def threshold(family: str, k: Column | float, mean: Column | str = "roll_mean",
              sd: Column | str = "roll_sd") -> Column:
    """Threshold of one family at multiplier k, NULL when a baseline part is NULL."""
    mean = F.col(mean) if isinstance(mean, str) else mean
    sd = F.col(sd) if isinstance(sd, str) else sd
    k = k if isinstance(k, Column) else F.lit(float(k))
    if family == RATIO:
        return mean * k
    if family == DEVIATION:
        return mean + sd * k
    raise ValueError(f"unknown rule family {family!r}")


def surge_flag(value: Column | str, limit: Column) -> Column:
    """1 when value is strictly above the threshold, 0 when not, NULL when either is NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return (value > limit).cast("int")


def parse_rule_name(rule: Column | str) -> tuple[Column, Column]:
    """Family and multiplier of a rule name, split at the last '*'."""
    rule = F.col(rule) if isinstance(rule, str) else rule
    family = F.regexp_extract(rule, r"^(.*)\*[^*]*$", 1)
    multiplier = F.substring_index(rule, "*", -1).try_cast("double")
    return family, multiplier


@dataclass(frozen=True)
class RuleGrid:
    """Multipliers k_i = start + i * step for i = 0 .. size - 1 of one family."""

    family: str = RATIO
    start: float = 1.0
    stop: float = 3.0
    step: float = 0.01

    @property
    def size(self) -> int:
        return int(math.floor((self.stop - self.start) / self.step + 1e-10)) + 1

    def multiplier(self, index: int) -> float:
        """k_i as computed in doubles, which is what values are compared with."""
        return self.start + index * self.step

    def multiplier_col(self, index: Column) -> Column:
        """The same double as :meth:`multiplier`, computed on the executors."""
        return F.lit(self.start) + index.cast("double") * F.lit(self.step)

    def threshold(self, index: Column) -> Column:
        return threshold(self.family, self.multiplier_col(index))

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per rule: rule_index, rule, family and the multiplier in its name."""
        names = [format_multiplier(self.multiplier(i)) for i in range(self.size)]
        rows = [(i, f"{self.family}*{k}", self.family, float(k)) for i, k in enumerate(names)]
        schema = T.StructType([
            T.StructField("rule_index", T.IntegerType(), False),
            T.StructField("rule", T.StringType(), False),
            T.StructField("family", T.StringType(), False),
            T.StructField("multiplier", T.DoubleType(), False),
        ])
        return spark.createDataFrame(rows, schema)


def single_rule(family: str, k: float) -> RuleGrid:
    """A grid holding one rule, such as the headline rule mean*1.3."""
    return RuleGrid(family, k, k, 1.0)
