"""Tests for job title standardization, using synthetic titles with deliberate typos."""

import random
import re
from collections import Counter
from itertools import product

from hireledger.plans.job_titles import build_title_mapping
from hireledger.queries import models, reports
from tests import plain
from tests.helpers import make_df, rows, read_stored_rows

PLACES = ["Harbour", "Orchard", "Foundry", "Library", "Vineyard"]
ROLES = ["Baker", "Maker", "Inspector", "Planner"]
GRADES = ["", " L1", " L2", " II", " III", " A", " B"]
VALID_TITLES = [
    f"{place} {role}{grade}" for place, role, grade in product(PLACES, ROLES, GRADES)
]


def _standardize_titles(spark, hires_by_title: dict[str, int]) -> dict[str, tuple]:
    title_counts = [(title, 1, hires) for title, hires in hires_by_title.items()]
    mapping_df = build_title_mapping(
        make_df(spark, "title string, mentions bigint, hires bigint", title_counts)
    )
    return {title: (standard, match) for title, standard, match, *_ in rows(mapping_df)}


def test_corrects_typos_without_merging_distinct_titles(spark):
    variants = {
        "HARBOUR  BAKER ": ("Harbour Baker", "case or spacing"),
        "Harbour Inspecter": ("Harbour Inspector", "misspelling"),
        "Harbour Inspcter": ("Harbour Inspector", "misspelling"),
        "OrchardPlanner L2": ("Orchard Planner L2", "misspelling"),
        "Lighthouse Keeper": ("Lighthouse Keeper", "standard"),
    }
    # Typos must map to the correct title even when they have more hires.
    actual = _standardize_titles(
        spark, dict.fromkeys(VALID_TITLES, 1) | dict.fromkeys([*variants, " "], 50)
    )
    assert actual == {title: (title, "standard") for title in VALID_TITLES} | variants


def test_random_typos_map_to_original_titles(spark):
    rng, title_by_typo = random.Random(6), {}
    for title in rng.sample(VALID_TITLES, 60):
        pos = rng.randrange(1, 6)
        title_by_typo[
            title[:pos] + rng.choice("qwzjk") + title[pos + rng.randrange(2) :]
        ] = title
    actual = _standardize_titles(
        spark, dict.fromkeys([*VALID_TITLES, *title_by_typo], 1)
    )
    assert sum(
        actual[typo][0] == title for typo, title in title_by_typo.items()
    ) >= 0.95 * len(title_by_typo)
    assert all(actual[title][0] == title for title in VALID_TITLES)


# A catalog with skewed hire counts and distinct valid titles at edit distance 1.
HIRE_COUNTS_BY_TITLE = {
    **{"HR Manager": 400, "HR Assistant": 700, "HR Director": 30, "HR Partner": 90},
    **{"PR Manager": 40, "UX Designer": 120, "UI Designer": 300, "UI Engineer": 200},
    **{"Head Writer": 600, "Head Waiter": 800, "Waiter": 2500, "Wine Waiter": 150},
    **{
        "Baker": 300,
        "Cabinet Maker": 250,
        "Tool Maker": 400,
        "Banker": 90,
        "Nurse": 900,
    },
    **{
        "C Developer": 50,
        "C# Developer": 500,
        "C++ Developer": 300,
        "Accountant": 1500,
    },
    **{"Shift Scheduler": 700, "Plant Scheduler": 260, "Porter": 800, "Sorter": 350},
}


def test_skewed_catalog_has_no_false_merges_and_high_typo_recall(spark):
    rng, title_by_typo = random.Random(8), {}
    for title in (
        title for title, hires in HIRE_COUNTS_BY_TITLE.items() if hires >= 250
    ):
        pos = len(title) - rng.randrange(1, 4)
        title_by_typo[title[:pos] + "q" + title[pos + rng.randrange(2) :]] = title
    required_fixes = {
        "Nurce": "Nurse",
        "Nurcce": "Nurse",
        "Kroulind Sheduler": "Kroulind Scheduler",
    }
    required_fixes |= {
        "Shift-Scheduler": "Shift Scheduler",
        "Head Wai ter": "Head Waiter",
    }
    actual = _standardize_titles(
        spark,
        HIRE_COUNTS_BY_TITLE | dict.fromkeys([*title_by_typo, *required_fixes], 1),
    )
    mapping = {title: standard for title, (standard, _) in actual.items()}
    assert [title for title in HIRE_COUNTS_BY_TITLE if mapping[title] != title] == []
    assert {typo: mapping[typo] for typo in required_fixes} == required_fixes
    assert all(mapping[typo] in (typo, title) for typo, title in title_by_typo.items())
    assert sum(
        mapping[typo] == title for typo, title in title_by_typo.items()
    ) >= 0.9 * len(title_by_typo)


def test_mapping_covers_each_stored_title_once_and_is_idempotent(spark, data_dir):
    actual = rows(
        models.standardize_job_titles(spark, data_dir).select("title", "standard_title")
    )
    stored_titles = {
        job for _, job in read_stored_rows(data_dir, "jobs") if not plain.is_blank(job)
    }
    normalized_mapping = {plain.folded(title): standard for title, standard in actual}
    vocabulary = set(re.findall(r"\w+", " ".join(normalized_mapping)))
    assert len(dict(actual)) == len(actual) and stored_titles <= dict(actual).keys()
    for _, standard in actual:
        # A corrected title may be absent from the input, but each of its words must appear there.
        assert normalized_mapping.get(plain.folded(standard), standard) == standard
        assert set(re.findall(r"\w+", standard.lower())) <= vocabulary


def test_no_rare_word_remains_one_edit_from_common_word(spark, data_root):
    actual = rows(models.standardize_job_titles(spark, str(data_root / "sf0.1")))
    standard_titles = {standard.lower() for _, standard, *_ in actual}
    doc_freq = Counter(
        word for title in standard_titles for word in set(re.findall(r"\w+", title))
    )
    rare = [w for w in doc_freq if doc_freq[w] < 3]
    common = [w for w in doc_freq if doc_freq[w] >= 15]
    assert [
        pair for pair in product(rare, common) if plain.is_one_edit_apart(*pair)
    ] == []


def test_standardized_report_aggregates_base_report_by_standard_title(spark, data_dir):
    mapping = dict(
        row[:2] for row in rows(models.standardize_job_titles(spark, data_dir))
    )
    expected = {}
    for department, job, *counts in rows(reports.hires_by_quarter(spark, data_dir)):
        key = department, mapping.get(job, job)
        expected[key] = [a + b for a, b in zip(counts, expected.get(key, [0] * 4))]
    actual = rows(models.hires_by_quarter_standardized(spark, data_dir))
    assert actual == sorted((*key, *counts) for key, counts in expected.items())
