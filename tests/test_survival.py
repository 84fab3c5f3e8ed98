"""Tests for adjusted odds ratios and title groups, using cases that can be verified by hand."""

from math import exp, sqrt

import pytest

from purser.plans.survival.odds import adjusted_odds_ratios
from purser.plans.survival.titles import title_group


@pytest.fixture
def odds_of_port_k(frame):
    """Return a function computing port K's odds ratios from outcome counts by sex and port."""

    def compute_odds_ratios(counts):
        rows = [
            (*group, outcome)
            for group, (survivors, deaths) in counts.items()
            for outcome in [1] * survivors + [0] * deaths
        ]
        passengers_df = frame(rows, "sex string, embarked string, survived int")
        return (
            adjusted_odds_ratios(passengers_df, ["embarked"], ["sex"])
            .filter("group_value = 'K'")
            .first()
        )

    return compute_odds_ratios


@pytest.mark.usefixtures("either_size")
def test_adjusted_odds_ratio_removes_confounding_by_sex(odds_of_port_k):
    female_counts = {("female", "K"): (32, 8), ("female", None): (8, 2)}
    odds = odds_of_port_k(female_counts | {(None, "K"): (2, 8), (None, None): (8, 32)})
    assert odds.crude_odds_ratio == pytest.approx((34 / 16) ** 2)
    assert odds.adjusted_odds_ratio == pytest.approx(1)


def test_single_stratum_matches_crude_confidence_interval(odds_of_port_k):
    odds = odds_of_port_k({("male", "K"): (6, 3), ("male", "H"): (4, 8)})
    error_factor = exp(1.96 * sqrt(1 / 6 + 1 / 3 + 1 / 4 + 1 / 8))
    assert (odds.adjusted_low, odds.adjusted_high) == pytest.approx(
        (4 / error_factor, 4 * error_factor)
    )


def test_titles_are_grouped_by_their_last_word(evaluate):
    groups = {
        "MR": "Mr",
        "Jr, Mr": "Mr",
        "Jr,Miss": "Miss",
        "SEÑORA": "Mrs",
        "Lt Col": "Officer",
    }
    groups |= {
        "the Baroness": "Nobility",
        "H": "Other",
        "": "Untitled",
        None: "Untitled",
    }
    assert evaluate(title_group, groups) == list(groups.values())
