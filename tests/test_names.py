"""Test name similarity and prefix rules against brute-force results. All names and typos are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, permutations, product

import pytest

from smeltery.operators.names import (
    MAX_INLINE_RULES,
    apply_prefix_rules,
    suggest_prefix_rules,
)
from smeltery.operators.similarity import find_abbreviation_pairs, find_fuzzy_matches
from smeltery.plans.staffing.cleaning import standardize_names
from smeltery.plans.staffing.facilities import facility_rule_suggestions
from smeltery.schemas import HEALTHCARE_SCHEMAS, NAME_RULES, STAFFING
from smeltery.sources.inputs import read_input
from tests.awkward import make_df
from tests.comparison import sort_rows, collect_sorted


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(
                min(previous_row[j] + (a != b), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def add_typos(name: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 3)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", "A", "é", "😀", " "])
            + name[index + rng.randint(0, 1) :]
        )
    return name


def make_names_df(spark, names):
    return make_df(spark, "name string", [(name,) for name in names])


@pytest.mark.parametrize("crowd", [1, 32])
def test_fuzzy_matching_finds_all_pairs_within_max_distance(spark, crowd):
    rng = random.Random(2)
    names = {
        "".join(letters)
        for length in range(1, 5)
        for letters in product("AB", repeat=length)
    }
    names |= {
        add_typos(name, rng)
        for name in ("OAK HILL CLINIC", "AAAAAAAAA")
        for _ in range(60)
    }
    distances = [(a, b, edit_distance(a, b)) for a, b in combinations(sorted(names), 2)]
    expected = [pair for pair in distances if pair[2] <= 2]
    assert (
        collect_sorted(find_fuzzy_matches(make_names_df(spark, names), crowd))
        == expected
    )


def test_fuzzy_matching_does_not_truncate_long_names(spark):
    prefix = "GENERAL HOSPITAL " * 400
    names = [prefix + "ABC", "X" + prefix + "ABD", prefix + "XYZ"]
    assert collect_sorted(find_fuzzy_matches(make_names_df(spark, names))) == [
        (names[0], names[1], 2)
    ]


def test_abbreviation_pairs(any_size):
    words = ["ME", "MED", "MEDI", "MEDICAL", "med", "ÉÉÉ", "ÉÉÉ😀"]
    names = [
        separator.join(pair)
        for pair in product(words, repeat=2)
        for separator in (" ", " - ")
    ]
    names += [*words, "MED MED MED", "MED/MEDI&MED.", ""]
    expected = []
    for short_name, long_name in permutations(names, 2):
        short_tokens, long_tokens = (
            re.findall("[^-/,.& ]+", name) for name in (short_name, long_name)
        )
        mismatches = [(a, b) for a, b in zip(short_tokens, long_tokens) if a != b]
        if len(short_tokens) == len(long_tokens) > 1 and len(mismatches) == 1:
            a, b = mismatches[0]
            if len(a) >= 3 and b.startswith(a):
                expected.append((short_name, long_name, a, b))
    assert collect_sorted(
        find_abbreviation_pairs(make_names_df(any_size, names))
    ) == sorted(expected)


@pytest.mark.parametrize("count", [0, 25, MAX_INLINE_RULES + 20])
def test_prefix_rules_apply_once_each_in_order(spark, count):
    rng = random.Random(count)

    def generate_word(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("AB_%", k=rng.randint(min_length, max_length)))

    rules = [
        (rule_no, generate_word(2, 4), generate_word(3, 5))
        for rule_no in rng.sample(range(-200, 200), count)
    ]
    names = [generate_word(0, 6) for _ in range(200)]
    expected = list(names)
    for _, prefix, standard_name in sorted(rules):
        expected = [
            standard_name if name.startswith(prefix) else name for name in expected
        ]
    df = make_df(
        spark, "before string, name string", [(name, name) for name in [*names, None]]
    )
    standardized_df = apply_prefix_rules(
        df, "name", make_df(spark, HEALTHCARE_SCHEMAS[NAME_RULES], rules)
    )
    assert collect_sorted(standardized_df) == sort_rows(
        [*zip(names, expected), (None, None)]
    )


def test_suggested_rules_standardize_variants_without_false_matches(spark):
    name_counts = {
        (1, "OAK CARE-EAST"): 5,
        (1, "OAK CARE - EAST"): 1,
        (2, "OAK CARE - EAST"): 3,
        (3, "OAK HILL CLINIC"): 4,
        (3, "OAK HIL CLINIC"): 1,
        (3, "ELM"): 1,
        (4, "ELM ANNEX"): 2,
        (3, "ASH"): 1,
        (5, "ASH"): 1,
    }
    df = make_df(spark, "number long, name string", Counter(name_counts).elements())
    rules_df, uncovered_df = suggest_prefix_rules(df, "name", "number")
    assert collect_sorted(rules_df) == [
        ("OAK CARE", "OAK CARE-EAST", 1, 1, 4, 2, True),
        ("OAK HIL", "OAK HILL CLINIC", 3, 1, 1, 1, False),
    ]
    assert collect_sorted(
        uncovered_df.select("number", "uncovered_name", "reason")
    ) == [
        (3, "ASH", "same_name"),
        (3, "ELM", "longer_name"),
    ]


def test_suggests_rules_for_very_long_names(spark):
    long_prefix = "X" * 100
    huge_prefix = "Y" * 300_000
    variants = [
        (1, f"{long_prefix}A B"),
        (2, f"{long_prefix}C D"),
        (3, f"{huge_prefix} E"),
    ]
    df = make_df(
        spark,
        "number long, name string",
        [*variants, *((number, f"N{number}") for number in (1, 2, 3) * 2)],
    )
    rules_df = suggest_prefix_rules(df, "name", "number").rules
    assert collect_sorted(rules_df.select("number", "name_prefix")) == [
        (1, f"{long_prefix}A"),
        (2, f"{long_prefix}C"),
        (3, huge_prefix),
    ]


def test_suggested_rules_map_facilities_only_to_their_most_frequent_name(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    filings_df, rules_df = (
        read_input(spark, data_dir, name) for name in (STAFFING, NAME_RULES)
    )
    names_df = standardize_names(filings_df, rules_df).select(
        "facility_number", "facility_name"
    )
    name_counts = Counter(
        collect_sorted(names_df.filter("facility_name != ''").dropna())
    )
    canonical_names = {
        number: name.replace(" ", "")
        for (number, name), _ in reversed(name_counts.most_common())
    }
    variants = set(name_counts)
    suggestions = (
        facility_rule_suggestions(spark, data_dir).orderBy("rule_no").collect()
    )
    for rule in (row for row in suggestions if row.rule_no):
        matched = {
            variant for variant in variants if variant[1].startswith(rule.name_prefix)
        }
        assert {canonical_names[number] for number, _ in matched} == {
            rule.standard_name.replace(" ", "")
        }
        changed_numbers = {
            number for number, name in matched if name != rule.standard_name
        }
        assert rule.spans_numbers == (changed_numbers != {rule.facility_number})
        variants = variants - matched | {
            (number, rule.standard_name) for number, _ in matched
        }
    uncovered = {
        (row.facility_number, row.uncovered_name) for row in suggestions if row.reason
    }
    assert uncovered <= variants
    assert sorted(number for number, _ in variants - uncovered) == sorted(
        canonical_names
    )
