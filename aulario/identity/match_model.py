"""Fellegi-Sunter record linkage model, fitted by expectation-maximization (EM).

Its only input is a few hundred counts of the record pairs that have and agree on each set of fields.
A field missing from either record is evidence neither for nor against a match.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

Pattern = frozenset[str]

_ITERATIONS = 200

# Prior probability that matching records agree on a field, and its weight as a pseudo-count of pairs.
_PRIOR_AGREEMENT = 0.9
_PRIOR_PAIRS = 2.0


@dataclass(frozen=True)
class MatchModel:
    """Agreement rates of non-null fields among matches (m) and by chance (u), and the overall match rate."""

    among_matches: Mapping[str, float]
    by_chance: Mapping[str, float]
    match_share: float

    @property
    def prior_weight(self) -> float:
        """The log odds of a match before any field is compared."""
        return math.log(self.match_share / (1 - self.match_share))

    def weight(self, field: str, agrees: bool) -> float:
        """Return the log-odds match weight of a field that is present in both records."""
        m_prob = self.among_matches[field]
        u_prob = self.by_chance[field]
        return math.log(m_prob / u_prob if agrees else (1 - m_prob) / (1 - u_prob))

    def probability(self, pattern: Pattern, known: Pattern) -> float:
        """Return the match probability of two records that both have ``known`` and agree only on ``pattern``."""
        return 1 / (
            1
            + math.exp(
                -self.prior_weight
                - sum(self.weight(field, field in pattern) for field in known)
            )
        )

    @classmethod
    def fit(
        cls,
        fields: Collection[str],
        agreement_counts: Mapping[Pattern, Mapping[Pattern, float]],
        match_patterns: Collection[Pattern],
    ) -> MatchModel:
        """Fit the model to pair counts.

        Args:
            fields: All comparison fields.
            agreement_counts: Pair counts keyed by the exact set of fields present in both records, then by a
                subset on which they agree, regardless of other fields. Must cover the empty subset, each
                single field, and each of ``match_patterns``. Zero counts may be omitted.
            match_patterns: The agreement patterns a match may have, including all their supersets. Pairs
                with any other pattern are treated as non-matches.
        """
        exact_counts = {
            (pattern, known): _count_exact_agreements(pattern, counts)
            for known, counts in agreement_counts.items()
            for pattern in counts
            if pattern in match_patterns
        }

        def count_pairs(
            pattern: Collection[str], required_fields: Collection[str]
        ) -> float:
            return sum(
                counts.get(Pattern(pattern), 0)
                for known, counts in agreement_counts.items()
                if known >= set(required_fields)
            )

        def estimate_rate(count: float, required_fields: Collection[str] = ()) -> float:
            return (count + 0.5) / (count_pairs((), required_fields) + 1)

        u_probs = {
            field: estimate_rate(count_pairs([field], [field]), [field])
            for field in fields
        }
        model = cls(
            dict.fromkeys(fields, _PRIOR_AGREEMENT),
            u_probs,
            estimate_rate(sum(exact_counts.values())),
        )
        for _ in range(_ITERATIONS):
            expected_matches = {
                outcome: count * model.probability(*outcome)
                for outcome, count in exact_counts.items()
            }
            m_probs = {
                field: _agreement_rate(field, expected_matches) for field in fields
            }
            model = cls(m_probs, u_probs, estimate_rate(sum(expected_matches.values())))
        return model


def _agreement_rate(
    field: str, expected_matches: Mapping[tuple[Pattern, Pattern], float]
) -> float:
    """Return the smoothed agreement rate for ``field`` among matches where both records have a value."""
    agreement_count = sum(
        count for (pattern, _), count in expected_matches.items() if field in pattern
    )
    comparison_count = sum(
        count for (_, known), count in expected_matches.items() if field in known
    )
    return (agreement_count + _PRIOR_AGREEMENT * _PRIOR_PAIRS) / (
        comparison_count + _PRIOR_PAIRS
    )


def _count_exact_agreements(
    pattern: Pattern, agreement_counts: Mapping[Pattern, float]
) -> float:
    """Count the pairs that agree on ``pattern`` and no other field, using inclusion-exclusion."""
    return sum(
        (-1) ** len(superset - pattern) * count
        for superset, count in agreement_counts.items()
        if superset >= pattern
    )
