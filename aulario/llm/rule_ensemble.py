"""A quality classifier based on a sparse ensemble of weighted rules (RuleFit; Friedman and Popescu, 2008)."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.llm.boosting import (
    BoostingParams,
    Forest,
    fit_forest,
    prior_margin,
    sigmoid,
)
from aulario.llm.frames import AliasedFrame
from aulario.llm.text_statistics import (
    DEFAULT_TRAINING_ROWS,
    FEATURES,
    text_statistics,
    collect_training_sample,
)


class Condition(NamedTuple):
    """A predicate: ``feature > threshold`` if ``above`` is set, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on features indexed by name: a struct column or a mapping of arrays."""
        value = statistics[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weight of each rule whose conditions all hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality as a native column expression over ``text_statistics``."""
        terms = (
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    *,
    penalty: float = 0.1,
    boosting: BoostingParams = BoostingParams(trees=30),
    max_training_rows: int = DEFAULT_TRAINING_ROWS,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels.quality`` on a sample of at most ``max_training_rows`` documents.

    Every root-to-node path in the boosted trees is a candidate rule, and a lasso selects a sparse subset. The
    L1 penalty is ``penalty`` times the square root of the row count, matching how label noise scales.
    Without labels the ensemble has no rules and scores 0.5.
    """
    features, quality = collect_training_sample(documents, labels, max_training_rows)
    if len(set(quality)) < 2:
        return RuleEnsemble(prior_margin(quality), {})
    features_by_name = dict(zip(FEATURES, features.T))
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(extract_rules(fit_forest(features, quality, boosting)), key=len):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features_by_name)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    matches = (
        np.array([_evaluate_rule(rule, features_by_name) for rule in rules], bool)
        .reshape(len(rules), len(quality))
        .T
    )
    intercept, weights = fit_lasso_logistic(
        matches, quality, penalty * math.sqrt(len(quality))
    )
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
    )


def score_quality(documents: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add a ``score`` between 0 and 1 for each full text, overwriting any existing column of that name.

    The score depends only on the text, so duplicate rows score the same. Other columns pass through, including
    nulls. A null text scores like an empty one, whose statistics are all 0. Empty input gives empty output.
    """
    aliased = AliasedFrame(documents)
    with_statistics = aliased.rows.withColumn(
        "statistics", text_statistics(aliased["text"])
    )
    return aliased.restore(with_statistics, score=ensemble.score(F.col("statistics")))


def drop_low_quality(
    documents: DataFrame, ensemble: RuleEnsemble, min_score: float
) -> DataFrame:
    """Keep the rows that ``score_quality`` scores at least ``min_score``, with their columns unchanged."""
    aliased = AliasedFrame(documents)
    scored = score_quality(aliased.rows.withColumn("text", aliased["text"]), ensemble)
    return aliased.restore(scored.where(F.col("score") >= min_score))


def extract_rules(forest: Forest) -> list[Rule]:
    """Extract a rule from the path to each non-root node, keeping the tightest bound per feature and direction."""
    rules = []
    stack = [(root, {}) for root in forest.roots[::-1]]
    while stack:
        node, bounds = stack.pop()
        if bounds:
            rules.append(
                tuple(
                    Condition(*split, threshold)
                    for split, threshold in sorted(bounds.items())
                )
            )
        if forest.left[node] != node:
            for above in (False, True):
                split = (FEATURES[forest.feature[node]], above)
                stack.append(
                    (
                        forest.left[node] + above,
                        {**bounds, split: float(forest.threshold[node])},
                    )
                )
    return rules


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the summed log loss plus ``penalty`` times the weights' L1 norm.

    Each Newton step solves a quadratic approximation by coordinate descent, and is halved until the loss decreases.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    penalties = np.array([0.0] + [penalty] * features.shape[1])
    weights = np.array([prior_margin(labels)] + [0.0] * features.shape[1])

    def compute_loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return np.sum(np.logaddexp(0, margins) - labels * margins) + penalties @ np.abs(
            candidate
        )

    for _ in range(50):
        predicted = sigmoid(design @ weights)
        gradient = (predicted - labels) @ design
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = design[:, active]
        scaled *= np.sqrt(predicted * (1 - predicted) + 1e-9)[:, None]
        proposal = weights.copy()
        proposal[active] = _run_coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        old_loss = compute_loss(weights)
        while (new_loss := compute_loss(proposal)) > old_loss + 1e-9:
            proposal = (proposal + weights) / 2
        weights = proposal
        if old_loss - new_loss < 1e-6 * old_loss:
            break
    return float(weights[0]), weights[1:]


def _run_coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by soft-thresholding each weight in turn until convergence."""
    for _ in range(100):
        max_delta = 0.0
        for i, curvature in enumerate(np.diag(hessian)):
            rho = weights[i] * curvature - gradient[i]
            delta = (
                math.copysign(max(abs(rho) - penalties[i], 0), rho) / curvature
                - weights[i]
            )
            if delta:
                weights[i] += delta
                gradient += delta * hessian[i]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 1e-4:
            break
    return weights


def _evaluate_rule(rule: Rule, statistics):
    return reduce(and_, (condition.holds(statistics) for condition in rule))
