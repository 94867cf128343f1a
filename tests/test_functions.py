import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, hour
from pyspark.sql.types import DoubleType, IntegerType

from tillsight.functions import codes, csv_text, dates, money, names
from tillsight.functions.columns import percentage, divide_half_up
from tillsight.functions.credit import CreditTerms
from tillsight.settings import settings


def evaluate(spark, expression, values, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        result
        for (result,) in spark.createDataFrame(rows, schema)
        .select(expression)
        .collect()
    ]


def test_divide_half_up_rounds_halves_away_from_zero_exactly(spark):
    rng = random.Random(0)
    pairs = [
        (rng.randint(-(10**17), 10**17), rng.randint(1, 10**9)) for _ in range(200)
    ]
    pairs += [(numerator, 4) for numerator in range(-10, 11)]
    just_below_half = (3 * 10**12 - 1, 2 * 10**12)
    pairs.append(just_below_half)
    expected = [
        (-1 if n < 0 else 1) * math.floor(abs(Fraction(n, d)) + Fraction(1, 2))
        for n, d in pairs
    ]
    assert (
        evaluate(spark, divide_half_up("n", "d"), pairs, "n long, d long") == expected
    )


def test_division_by_zero_returns_null(spark):
    pairs = [(1, 0), (None, 3), (1, 800), (2, 3)]
    assert evaluate(spark, percentage("n", "d"), pairs, "n long, d long") == [
        None,
        None,
        0.13,
        66.67,
    ]


def test_amounts_convert_to_exact_cents(spark):
    amounts = [0.07, 1.15, 8.2, -4.35, 1_234_567_890_123.45, None]
    cents = evaluate(spark, money.to_cents("value"), amounts, "value double")
    assert cents == [7, 115, 820, -435, 123_456_789_012_345, None]


def test_amount_buckets_preserve_order_and_sign(spark):
    amounts = [-1e9, -5.0, -0.01, 0.0, 0.01, 5.0, 1e9]
    buckets = evaluate(
        spark, money.amount_bucket("value", resolution=1), amounts, "value double"
    )
    assert buckets == [-21, -2, -1, 0, 1, 2, 21]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "America/Asuncion", "Pacific/Kiritimati"]
)
def test_calendar_buckets_ignore_session_time_zone(spark, zone):
    purchase_time = dates.parse_purchase_time("value")
    month = dates.month_label(dates.month_start(purchase_time))
    buckets = array(
        month,
        dates.hour_label(hour(purchase_time)),
        dates.hour_start(purchase_time).cast("string"),
    )
    dst_gap_times = ["2023-03-12 02:30:00", "2023-10-01"]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(
            spark,
            buckets,
            [*dst_gap_times, "2023-12-31T23:59:59.5", "2023-02-30", "01.02.2023"],
        ) == [
            ["Mar 2023", "0200", "2023-03-12 02:00:00"],
            ["Oct 2023", "0000", "2023-10-01 00:00:00"],
            ["Dec 2023", "2300", "2023-12-31 23:00:00"],
            [None, None, None],
            [None, None, None],
        ]


def test_invalid_grades_default_to_worst_rank(spark):
    grades = ["A", "B", "C", "D", "E", "a", "B ", "", None]
    assert evaluate(spark, codes.grade_rank("value"), grades) == [
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        5,
        5,
    ]


def test_credit_terms_must_be_fractions():
    with pytest.raises(ValueError, match="fractions"):
        CreditTerms(default_rate=22.9)


def test_csv_lines_are_validated_strictly(spark):
    well_formed_lines = ["a,b,c", ",,", '"a,b","say ""hi""",\\', '"",x,"\\"']
    # Synthetic malformed lines.
    malformed_lines = [
        None,
        "",
        "a,b",
        "a,b,c,d",
        '"a,b,c',
        'a"b,c,d',
        '"a"b,c,d',
        '"a\\"",b,c',
    ]
    actual = evaluate(
        spark, csv_text.is_well_formed("value", 3), well_formed_lines + malformed_lines
    )
    assert actual == [True] * len(well_formed_lines) + [False] * len(malformed_lines)
    assert evaluate(spark, csv_text.split_fields("value"), well_formed_lines) == [
        ["a", "b", "c"],
        [None, None, None],
        ["a,b", 'say "hi"', "\\"],
        [None, "x", "\\"],
    ]


def test_csv_numbers_are_cast_strictly(spark):
    fields = [
        "+7",
        "-007",
        "2147483648",
        "1.",
        ".5",
        "1e3",
        "1,5",
        " 1",
        "1d",
        "NaN",
        "1e999",
        "1\n",
    ]
    as_int = evaluate(spark, csv_text.cast_field(col("value"), IntegerType()), fields)
    as_double = evaluate(spark, csv_text.cast_field(col("value"), DoubleType()), fields)
    assert as_int == [7, -7] + [None] * 10
    assert as_double == [7.0, -7.0, 2147483648.0, 1.0, 0.5, 1000.0] + [None] * 6


def test_normalize_name_changes_only_ascii_case_and_spaces(spark):
    raw_names = ["  The   SHOP ", "\N{LATIN CAPITAL LETTER E WITH ACUTE}\tX"]
    assert evaluate(spark, names.normalize_name("value"), raw_names) == [
        "the shop",
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}\tx",
    ]


def test_normalize_business_name_strips_accents_punctuation_and_legal_suffix(spark):
    raw_names = [
        "CAF\N{LATIN CAPITAL LETTER E WITH ACUTE} Uno, Inc.",
        '"Cafe\N{COMBINING ACUTE ACCENT}"  uno',
        "Co",
        "?!",
    ]
    assert evaluate(spark, names.normalize_business_name("value"), raw_names) == [
        "cafe uno",
        "cafe uno",
        "co",
        None,
    ]
