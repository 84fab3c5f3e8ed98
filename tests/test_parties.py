"""Tests for connected components and travel parties against a Python breadth-first search."""

import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest

from purser.operators.components import group_linked_members
from purser.plans.companions.parties import travel_parties
from tests.compare import assert_same_rows, statement_rows
from tests.tables import passenger, write_data_folder


def find_connected_components(member_links):
    """Return (member, smallest member of its component, component size) for each member."""
    link_members = defaultdict(set)
    for member, links in member_links.items():
        for link in links:
            link_members[link].add(member)
    assignments = {}
    for start in sorted(member_links):
        if start not in assignments:
            component, frontier = {start}, {start}
            while frontier:
                links = {link for member in frontier for link in member_links[member]}
                frontier = {
                    other for link in links for other in link_members[link]
                } - component
                component |= frontier
            assignments |= dict.fromkeys(component, (start, len(component)))
    return [(member, *component) for member, component in assignments.items()]


def test_travel_parties_match_breadth_first_search(spark, data_dir):
    member_links = defaultdict(set)
    for row in statement_rows("typed_passengers", data_dir):
        if row.passenger_id is not None:
            codes = [
                c
                for c in (row.cabin or "").split(" ")
                if re.fullmatch("[A-Za-z][0-9]+", c)
            ]
            member_links[row.passenger_id] |= {
                ("cabin", code.upper()) for code in codes
            }
            if re.search("[0-9]", row.ticket or ""):
                member_links[row.passenger_id].add(
                    ("ticket", row.ticket.strip(" ").upper())
                )
    assert_same_rows(
        travel_parties(spark, data_dir), find_connected_components(member_links)
    )


def test_only_numbered_tickets_and_cabins_link_passengers(spark, tmp_path):
    passengers = [
        passenger(1, ticket=" t1", cabin="F"),
        passenger(2, ticket="T1", cabin="F b5"),
        passenger(3, ticket="LINE", cabin="B5"),
        passenger(4, ticket="LINE", cabin="F"),
        passenger(5, ticket="B5"),
        passenger(None, ticket="B5", cabin="B5"),
    ]
    parties = travel_parties(
        spark, write_data_folder(tmp_path, passengers_labelled=passengers)
    )
    assert_same_rows(parties, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)])


@pytest.mark.usefixtures("either_size")
def test_graph_contraction_handles_long_chains_and_hubs(frame):
    rng = random.Random(6)
    ordered = range(400)
    shuffled = rng.sample(range(1000, 1400), 400)
    hub = [(2500, member) for member in range(2000, 2200)]
    random_edges = [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    member_links = defaultdict(
        set, {-1: set()} | {member: {-1} for member in range(4000, 4500)}
    )
    for link, edge in enumerate(
        [*pairwise(ordered), *pairwise(shuffled), *hub, *random_edges]
    ):
        for member in edge:
            member_links[member].add(link)

    rows = [
        (member, link)
        for member, links in member_links.items()
        for link in links or [None]
    ]
    components = group_linked_members(
        frame(rows, "member bigint, link int"), "member", "link"
    )
    assert_same_rows(components, find_connected_components(member_links))
