import sys

from pyspark.sql.functions import lit

from portal_uptake.functions.text import (
    NULL_MARKERS,
    WHITESPACE,
    marker_to_null,
    concat_matching_names,
    standard_label,
    trimmed,
)
from tests.support import evaluate


def test_whitespace_matches_unicode_definition():
    assert set(WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


def test_trimmed_matches_python_strip(spark):
    characters = [chr(code) for code in [*range(0x3100), 0xFEFF, 0x1F600]]
    texts = [text for c in characters for text in (c, f"{c}x", f"x{c}", f" {c}x {c}\t")]
    assert evaluate(spark, trimmed, [*texts, "", None]) == {
        None: None,
        "": "",
        **{t: t.strip() for t in texts},
    }


def test_null_markers_match_exactly(spark):
    non_markers = [" NA", "na", "Null", "NAN", " ", "0"]
    expected = dict.fromkeys([*NULL_MARKERS, None]) | {
        text: text for text in non_markers
    }
    assert evaluate(spark, marker_to_null, expected) == expected


def test_placeholder_matching_ignores_case_and_padding(spark):
    expected = dict.fromkeys(
        [None, "", "  ", " NA ", "*NOT APPLICABLE", "Unknown\n", "nOnE"], "Missing"
    )
    expected |= {
        "NAN": "NAN",
        "Unknown race": "Unknown race",
        " white  x ": "white  x",
        "\u200b": "\u200b",
    }
    assert evaluate(spark, standard_label, expected) == expected


def test_concat_matching_names_lists_true_conditions(spark):
    def divisors(number):
        return concat_matching_names(
            {
                "two": number % 2 == 0,
                "three": number % 3 == 0,
                "unknown": lit(None) == 1,
            }
        )

    assert evaluate(spark, divisors, [5, 4, 6], "int") == {
        5: "none",
        4: "two",
        6: "two,three",
    }
