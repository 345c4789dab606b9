"""Test Column expressions against plain Python equivalents on typical and edge-case strings."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotledger.functions import text as texts
from lotledger.functions.addresses import split_address
from lotledger.functions.paths import path_parts, to_absolute_url, url_host
from lotledger.functions.values import infinite_to_null, parse_as, year_text
from tests.helpers import make_df, settings

few_examples = hypothesis_settings(
    max_examples=10, deadline=None, derandomize=True, phases=[Phase.generate]
)
numeric_like_strings = st.from_regex(
    r" ?[+-]?\d{0,6}\.?[0-9]{0,3}([eE][+-]?[0-9]{1,2})?[ \t]?", fullmatch=True
)


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(
        spark, list(enumerate(values)), f"at int, value {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(df.select("at", column_fn(F.col("value"))).collect())
    ]


@few_examples
@given(
    st.lists(
        st.text(
            "aZéß, \t\n\r\x0b\x1c\x85\xa0\u180e\u2003\u200b\u3000\U0001d538",
            max_size=12,
        ),
        min_size=40,
    )
)
def test_text_functions_match_python_string_methods(spark, values):
    def apply_text_functions(value):
        return F.array(
            texts.strip_trailing_whitespace(value),
            texts.strip_whitespace(value),
            texts.collapse_whitespace(value),
            texts.replace_double_spaces(value),
            texts.upper_ascii(value),
            *split_address(value, F.lit("1,A")),
        )

    assert evaluate(spark, apply_text_functions, values) == [
        [
            value.rstrip(),
            value.strip(),
            " ".join(value.split()),
            value.replace("  ", " "),
            value.replace("a", "A"),
            value.split(",")[0],
            "".join(value.split(",")[1:]) if "," in value else "1A",
        ]
        for value in values
    ]


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(texts.WHITE_SPACE) == set(filter(str.isspace, map(chr, range(0x110000))))


@few_examples
@given(st.lists(numeric_like_strings, min_size=40))
def test_integer_parsing_matches_decimal_arithmetic(spark, values):
    def parse_smallint(value):
        if re.fullmatch(
            r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
        ):
            return (
                int(Decimal(value)) if -32768 <= int(Decimal(value)) <= 32767 else None
            )
        return None

    assert evaluate(spark, lambda value: parse_as(value, "smallint"), values) == [
        parse_smallint(value) for value in values
    ]


CASES = {
    "tinyint": {
        "127.9": 127,
        "128": None,
        "-128.9": -128,
        "-129": None,
        "1.279e2": 127,
    },
    "int": {"-0.5": 0, "-.5": 0, " +5 ": 5},
    "smallint": {
        "1999.0": 1999,
        "2.4E3": 2400,
        "007": 7,
        "5.": 5,
        "40000": None,
        "1,200": None,
        "5\n": None,
        "": None,
    },
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "-9223372036854775808.9": -(2**63),
        "9.007199254740993e15": 9007199254740993,
        "0." + "9" * 40: 0,
        "." + "9" * 40: 0,
        "0" * 400 + "1": 1,
        "1e19": None,
        "1e999999999": None,
        "1e-999999999": 0,
        "0e99999999999": 0,
    },
    "double": {
        " 1.25e5 ": 125000.0,
        "-1": -1.0,
        "1e999": None,
        "9" * 400: None,
        "inf": None,
        "NaN": None,
        "1d": None,
    },
    "timestamp_ntz": {
        " 2021-03-14 02:30:00 ": datetime(2021, 3, 14, 2, 30),
        "2020-02-29": datetime(2020, 2, 29),
        "3/4/2021": datetime(2021, 3, 4),
        "03/04/1500": datetime(1500, 3, 4),
        **dict.fromkeys(
            [
                "2015-02-30",
                "13/25/2011",
                "2021",
                "2021-3-4",
                "2021-03-04T10:00:00",
                "2021-03-04 24:00:00",
            ]
        ),
    },
}


@pytest.mark.parametrize("data_type", CASES)
@pytest.mark.parametrize(
    ("ansi", "zone"), [("true", "UTC"), ("false", "America/New_York")]
)
def test_parsing_is_independent_of_session_config(spark, data_type, ansi, zone):
    with settings(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone}
    ):
        results = evaluate(
            spark, lambda value: parse_as(value, data_type), CASES[data_type]
        )
    assert dict(zip(CASES[data_type], results)) == CASES[data_type]


def test_missing_value_tokens_require_exact_match(spark):
    assert (
        evaluate(spark, texts.is_missing, [None, "", "NA", "None", "na", " NA", " "])
        == [True] * 4 + [False] * 3
    )


def test_categories_are_recoded_after_single_pass_space_normalization(spark):
    cases = {
        "01  ONE FAMILY DWELLINGS   ": "01 ONE FAMILY HOMES",
        "01   ONE FAMILY DWELLINGS": "01  ONE FAMILY DWELLINGS",
        "17 CONDOPS\t\xa0": "17 CONDO COOPS",
        " 17 CONDOPS": " 17 CONDOPS",
        "18  TAX CLASS 3 - UNTILITY PROPERTIES": "18 TAX CLASS 3 - UTILITY PROPERTIES",
        " \t": "",
        None: None,
    }
    assert evaluate(spark, texts.canonicalize_category, cases) == list(cases.values())


def test_infinities_and_nan_become_null(spark):
    numbers = [1.5, float("inf"), float("-inf"), float("nan")]
    assert evaluate(spark, infinite_to_null, numbers, "double") == [
        1.5,
        None,
        None,
        None,
    ]


def test_years_are_zero_padded_to_four_digits(spark):
    timestamps = [datetime(999, 1, 1), datetime(2020, 12, 31, 23, 59), None]
    assert evaluate(spark, year_text, timestamps, "timestamp_ntz") == [
        "0999",
        "2020",
        None,
    ]


def test_paths_split_at_the_last_slash_and_dot(spark):
    cases = {
        "raw/a.b.xls?v=2": ["a.b.xls?v=2", "a.b", ".xls?v=2"],
        "raw.d/name": ["name", "name", ""],
        ".xls": [".xls", "", ".xls"],
        "raw/a.xls\n": ["a.xls\n", "a", ".xls\n"],
    }
    assert evaluate(
        spark, lambda path: F.array(*path_parts(path).values()), cases
    ) == list(cases.values())


def test_prepends_host_only_to_relative_urls(spark):
    host = url_host(F.lit("https://a.example/b?c"))
    links = evaluate(
        spark,
        lambda href: to_absolute_url(href, host),
        ["/x.xls", "http://b.example/x.xls"],
    )
    assert links == ["https://a.example/x.xls", "http://b.example/x.xls"]
