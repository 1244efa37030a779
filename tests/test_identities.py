"""Records of one person under several ids, on made-up customers."""

from __future__ import annotations

import random

from lakecraft.operators.groups import linked_groups
from lakecraft.plans.identities import person_ids

COLUMNS = "record long, first_name string, last_name string, email string, phone string, address string"


def _people(spark, rows) -> dict[int, int]:
    return {r.record: r.person_id for r in person_ids(spark.createDataFrame(rows, COLUMNS), "record").collect()}


def test_contacts_and_nearly_equal_names_make_one_person(spark):
    found = _people(spark, [
        (1, "Ana", "Silva", "ana@x.test", "+1-555-111-2222", None),
        (2, " ANA", "Slva", None, "5551112222", None),              # phone, a letter missing
        (3, "Ana", "Silva", "ANA@x.test\n", None, "1 Main St."),    # e-mail
        (4, "Ana", "Silvo", None, None, "1 main st"),               # address, through record 3
        (5, "Ana", "Silva", "other@x.test", "555-999-0000", "9 Oak Ave"),  # only a namesake
        (6, "Rui", "Silva", "ana@x.test", None, None),              # shares the e-mail, other first name
        (7, "Ana", "Costa", "ana@x.test", None, None),              # other last name
        (8, None, None, "ana@x.test", None, None), (9, None, None, "ana@x.test", None, None),
        (10, "Ana", "Silva", "", "12", " "), (11, "Ana", "Silva", "", "12", None)])
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11}


def test_a_contact_of_many_names_links_nobody(spark):
    desk = [(n, f"First{n}", f"Last{n}", None, "555-000-1111", None) for n in range(1, 31)]
    same = [(100 + n, "First1", "Last1", None, "555-000-1111", None) for n in range(3)]
    assert all(record == person for record, person in _people(spark, desk + same).items())


def test_many_records_of_one_person_are_one_group(spark):
    found = _people(spark, [(n, "Ana", "Silva", "a@x.test", None, None) for n in range(2000, 0, -1)])
    assert len(found) == 2000 and set(found.values()) == {1}


def test_no_records(spark):
    assert person_ids(spark.createDataFrame([], COLUMNS), "record").collect() == []


def test_groups_equal_a_plain_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] + [(n, n + 1) for n in range(1000, 1060)] + [(5, 5)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    linked = {x for a, b in links if a != b for x in (a, b)}
    found = {r.id: r.smallest for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: root(x) for x in linked}
