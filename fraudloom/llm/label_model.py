"""Estimate the accuracy of labelling rules that vote or abstain, without ground-truth labels.

Implements the Dawid-Skene (1979) model, fitted by expectation-maximisation (EM). Each rule has
separate accuracies for good and bad rows, because most rules detect one kind of defect and pass
all others. The fit depends only on vote pattern counts, so Spark aggregates them once and EM
iterates over the counts on the driver.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# At most 3 ** MAX_RULES vote patterns are collected to the driver.
MAX_RULES = 12

# Priors, weighted by a pseudo-count of sqrt(row count). This preserves the meaning of the classes
# when one is absent from the corpus, while the priors' influence shrinks as the data grows.
_GOOD_SHARE = 0.8
_ACCURACY_ON_GOOD = 0.98
_ACCURACY_ON_BAD = 0.4
_MIN_PRIOR_ROWS = 10

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7

VotePattern = tuple[int, ...]


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good rows and on bad rows, excluding abstentions."""

    on_good: float
    on_bad: float

    def log_odds(self, vote: int) -> float:
        """Return the vote's contribution to the log odds that a row is good."""
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad) if vote == BAD else 0.0


class LabelModel(NamedTuple):
    good_share: float
    accuracies: list[RuleAccuracy]

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, pattern: VotePattern) -> float:
        """Return the posterior probability that a row with this vote pattern is good."""
        evidence = sum(
            rule.log_odds(vote) for rule, vote in zip(self.accuracies, pattern)
        )
        return 1 / (1 + math.exp(-self._prior_log_odds() - evidence))

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return `posterior` as a Spark column expression."""
        log_odds = F.lit(self._prior_log_odds())
        for rule, vote in zip(self.accuracies, votes):
            log_odds += F.lit([rule.log_odds(label) for label in (BAD, ABSTAIN, GOOD)])[
                vote - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))


def _em_step(model: LabelModel, counts: dict[VotePattern, int]) -> LabelModel:
    """Run one EM iteration: compute expected class counts, then re-estimate the parameters."""
    prior_weight = max(_MIN_PRIOR_ROWS, math.sqrt(sum(counts.values())))
    good_counts = {
        pattern: n * model.posterior(pattern) for pattern, n in counts.items()
    }
    bad_counts = {pattern: n - good_counts[pattern] for pattern, n in counts.items()}

    def smooth_rate(count: float, total: float, prior: float) -> float:
        return (count + prior_weight * prior) / (total + prior_weight)

    def estimate_accuracy(
        rule: int, class_counts: dict[VotePattern, float], label: int, prior: float
    ) -> float:
        n_correct = sum(
            n for pattern, n in class_counts.items() if pattern[rule] == label
        )
        n_votes = sum(
            n for pattern, n in class_counts.items() if pattern[rule] != ABSTAIN
        )
        return smooth_rate(n_correct, n_votes, prior)

    accuracies = [
        RuleAccuracy(
            estimate_accuracy(rule, good_counts, GOOD, _ACCURACY_ON_GOOD),
            estimate_accuracy(rule, bad_counts, BAD, _ACCURACY_ON_BAD),
        )
        for rule in range(len(model.accuracies))
    ]
    return LabelModel(
        smooth_rate(sum(good_counts.values()), sum(counts.values()), _GOOD_SHARE),
        accuracies,
    )


def fit_label_model(df: DataFrame, votes: Sequence[Column]) -> LabelModel:
    """Fit the label model on the votes of all rows; empty input returns the priors."""
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(
            f"the label model takes 1 to {MAX_RULES} rules, not {len(votes)}"
        )
    count_rows = df.groupBy(F.array(*votes)).count().collect()
    counts = dict(sorted((tuple(pattern), n) for pattern, n in count_rows))
    model = LabelModel(
        _GOOD_SHARE, [RuleAccuracy(_ACCURACY_ON_GOOD, _ACCURACY_ON_BAD)] * len(votes)
    )
    for _ in range(_MAX_ITERATIONS):
        previous, model = model, _em_step(model, counts)
        if all(
            abs(model.posterior(p) - previous.posterior(p)) < _TOLERANCE for p in counts
        ):
            break
    return model
