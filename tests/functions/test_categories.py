import pytest

from portal_uptake.functions.categories import (
    RecodeRule,
    activated_flag,
    count_group,
    normalized_status,
    recode,
    smoking_group,
)
from portal_uptake.functions.text import standard_label
from tests.support import evaluate

SMOKING_TEXTS = {
    "Never": ["Never", " NEVER\t"],
    "Former": ["Former", "former"],
    "Current": [
        "Every Day",
        "Some Days",
        "Light Smoker",
        "Smoker, Current Status Unknown",
        "Non-smoker",
        "Former heavy smoker",
        "Passive, every day",
        "x" * 50_000 + " smoker",
    ],
    "Passive / Not Assessed": [
        "Never Smoker",
        "Former Smoker",
        "Passive Smoker",
        "Never Assessed",
        "Current",
        "every  day",
        "*Unknown",
        None,
    ],
}


def test_smoking_groups(spark):
    expected = {text: group for group, texts in SMOKING_TEXTS.items() for text in texts}
    assert (
        evaluate(spark, lambda text: smoking_group(standard_label(text)), expected)
        == expected
    )


def test_recode_uses_first_matching_rule_and_matches_literally(spark):
    rules = [
        RecodeRule("contains", "A.", "dot", blockers=("NO",)),
        RecodeRule("contains", "a", "a"),
        RecodeRule("equals", "%", "%!"),
    ]
    expected = {"xa.": "dot", "a. no": "a", "ab": "a", "%": "%!", "b": "b"}
    assert (
        evaluate(spark, lambda text: recode(text, rules, default=text), expected)
        == expected
    )


def test_recode_rule_rejects_unknown_kind():
    with pytest.raises(ValueError, match="kind"):
        RecodeRule("like", "a%", "label")


def test_activated_flag_requires_exact_status_match(spark):
    expected = {
        " ACTIVATED ": 1,
        "Inactivated": 0,
        "Not Activated": 0,
        "Activated by Proxy": 0,
        " ": 0,
        None: 0,
    }
    assert (
        evaluate(
            spark, lambda status: activated_flag(normalized_status(status)), expected
        )
        == expected
    )


def test_normalized_status_keeps_placeholders_distinct(spark):
    expected = {None: "missing", "\t": "missing", "*Unknown": "*unknown", " NA ": "na"}
    assert evaluate(spark, normalized_status, expected) == expected


def test_count_group_bounds_are_inclusive(spark):
    expected = {
        0: "0",
        1: "1",
        2: "2-3",
        3: "2-3",
        4: "4-10",
        10: "4-10",
        11: "11+",
        2**40: "11+",
        None: None,
    }
    assert evaluate(spark, count_group, expected, "bigint") == expected
