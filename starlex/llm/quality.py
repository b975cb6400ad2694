"""A document quality classifier built from a small set of weighted rules and evaluated as a native Spark expression."""

import json
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    exp,
    explode,
    lit,
    when,
    xxhash64,
)

from starlex.llm.rows import bind_once
from starlex.llm.rule_fit import Condition, Rule, fit_rules
from starlex.llm.text_statistics import text_statistics
from starlex.runtime import repartition_if_small

ACCEPTANCE_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of text quality. The log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""

        def compute_log_odds(features: Column) -> Column:
            def evaluate_condition(condition: Condition) -> Column:
                return condition.holds(
                    reduce(operator.getitem, condition.statistic.split("."), features)
                )

            terms = [
                when(
                    reduce(operator.and_, map(evaluate_condition, rule)), weight
                ).otherwise(0.0)
                for rule, weight in self.weights.items()
            ]
            return aggregate(
                array(lit(self.intercept), *terms),
                lit(0.0),
                lambda acc, term: acc + term,
            )

        return 1 / (1 + exp(-bind_once(text_statistics(text), compute_log_odds)))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (0 or 1) columns, replacing any existing columns with those names."""
        scored = docs.withColumn("score", self.score())
        return scored.withColumn(
            "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
        )

    def to_json(self) -> str:
        """Serialize the model to a JSON string that ``from_json`` can load."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        """Deserialize a model from the output of ``to_json``."""
        data = json.loads(text)
        return cls(
            data["intercept"],
            {
                tuple(Condition(*c) for c in rule): weight
                for rule, weight in data["rules"]
            },
        )

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    trees: int = 60,
    depth: int = 3,
    sparsity: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit rules over the text statistics of ``docs`` (doc_id, text), using ``labels`` (doc_id, quality 0 or 1).

    Candidate rules are the decision paths of ``trees`` boosted trees. A lasso with penalty ``sparsity / sqrt(n_rows)``
    selects and weights them. Training uses the statistics of at most ``max_training_rows`` labelled documents, sampled
    by id hash. Nothing larger than this sample is broadcast or collected.

    Labels that are null, non-binary, conflicting or have no matching document are ignored. Duplicate rows count once.
    If there are no valid labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    ).limit(max_training_rows)
    labelled_docs = repartition_if_small(docs.select("doc_id", "text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    featurized = labelled_docs.select(
        "doc_id", "label", explode(array(text_statistics())).alias("statistics")
    )
    sample = featurized.groupBy("doc_id", "label").agg(
        F.max("statistics").alias("statistics")
    )
    sample = (
        sample.select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
        .flatten()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names[2:]}
    return QualityModel(
        *fit_rules(features, sample["label"].to_numpy(), trees, depth, sparsity, seed)
    )
