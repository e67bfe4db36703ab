"""Tests for column expressions against hand-computed values. The corrupted strings are synthetic."""

import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from starmill.functions import dates, exact, labels, numbers, text
from starmill.session import session_settings
from starmill.vocabulary import (
    CATEGORY_RULES,
    CHANNEL_RULES,
    FLAG_SPELLINGS,
    SIZE_BANDS,
)
from tests.support import create_df, collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    def assert_expression_results(expression, cases: dict, input_type: str = "string"):
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            df = create_df(spark, f"x {input_type}", [(value,) for value in cases])
            assert (
                dict(collect_tuples(df.select("x", expression(col("x")).alias("y"))))
                == cases
            )

    return assert_expression_results


def test_fold_normalizes_case_and_accents_but_preserves_spaces(check):
    cases = {
        "Ração ": "RACAO ",
        "Na\u0303o": "NAO",
        "việt": "VIET",
        "ёж": "ЕЖ",
        "1ª 🐕": "1ª 🐕",
        "": "",
        None: None,
    }
    check(text.fold, cases)


def test_fold_matches_unicode_decomposition(check):
    characters = "".join(
        map(chr, [*range(0x20, 0x180), *range(0x300, 0x370), *range(0x1E00, 0x1F00)])
    )
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", characters)
        if unicodedata.category(c) != "Mn"
    )
    check(text.fold, {characters: unaccented.upper()})


def test_clean_name_removes_suffix_before_normalizing_spaces(check):
    cases = {
        "Loja X /SC": "LOJA X",
        " Loja   Itá": "LOJA ITA",
        "A /SC B": "A B",
        "X/sc": "X/SC",
        "/SC": "",
        None: "",
    }
    check(lambda x: text.fold(text.clean_name(x, "/SC")), cases)


def test_is_blank_matches_null_and_spaces_but_not_other_whitespace(check):
    check(
        text.is_blank,
        {None: True, "  ": True, "\t": False, "\u00a0": False, "-": False},
    )


def test_is_missing_matches_blanks_and_placeholders(check):
    check(text.is_missing, {None: True, "": True, " - ": True, "0": False, "--": False})


def test_repair_encoding_fixes_one_layer_of_mojibake_and_preserves_valid_text(check):
    unrepaired_cases = dict.fromkeys(
        ["Ração", "plain", "RaÃ§ão", "Ã§ 🐕", "\xc0\x80", "\xed\xa0\x80", None]
    )
    check(
        text.repair_encoding,
        {
            "RaÃ§Ã£o": "Ração",
            "Ã\x83Â§": "Ã§",
            "ð\x9f\x90\x95": "🐕",
            **unrepaired_cases,
        },
    )


def test_parse_clock_time(check):
    invalid_inputs = [
        "02/30/2024 02:30 PM",
        "13/01/2024 02:30 PM",
        "01/01/2024 13:30 PM",
        "01/01/2024 0:30 AM",
        "",
        None,
    ]
    cases = {
        "09/01/2023 12:05 AM": datetime(2023, 9, 1, 0, 5),
        "12/12/2023 12:12 PM": datetime(2023, 12, 12, 12, 12),
        " 9/1/2023 2:30 pm ": datetime(2023, 9, 1, 14, 30),
        "03/10/2024 02:30 AM": datetime(2024, 3, 10, 2, 30),
    }
    check(dates.parse_clock_time, {**cases, **dict.fromkeys(invalid_inputs)})


def test_parse_clock_time_with_day_first(check):
    cases = {
        "13/01/2024 02:30 PM": datetime(2024, 1, 13, 14, 30),
        "01/13/2024 02:30 PM": None,
    }
    check(lambda x: dates.parse_clock_time(x, day_first=True), cases)


def test_parse_iso_day(check):
    valid_cases = dict.fromkeys(
        ["2024-02-29", " 2024-02-29 ", "2024-02-29 later"], date(2024, 2, 29)
    )
    check(
        dates.parse_iso_day,
        {
            **valid_cases,
            **dict.fromkeys(["2023-02-29", "2024-2-9", "2024-02-29T1", "2024", None]),
        },
    )


def test_date_key_and_month_label(check):
    check(dates.date_key, {date(2024, 2, 29): 20240229, None: -1}, "date")
    check(dates.month_label, {date(987, 2, 1): "0987-02", None: "N/I"}, "date")


def test_parse_count_and_grouped_count(check):
    invalid_cases = dict.fromkeys(
        ["-", "2.5", "3 un", "+3", "3\t", "1234567890", "٣", None]
    )
    check(numbers.parse_count, {" 03 ": 3, "0": 0, "-2": -2, **invalid_cases})
    check(
        numbers.parse_grouped_count,
        {"148.000": 148000, "1.2.3": 123, "-1": None, "120,5": None, ".": None},
    )


def test_parse_fraction_does_not_rescale(check):
    valid_cases = {
        "0.85": Decimal("0.85"),
        "0.33335": Decimal("0.3334"),
        "60": Decimal(60),
    }
    check(
        numbers.parse_fraction,
        {**valid_cases, **dict.fromkeys(["0,65", "60%", "99.99995", "-0.5", ".5"])},
    )


def test_parse_money(check):
    valid_cases = {
        "R$ 1.850,00": "1850",
        "1850.00": "1850",
        "1.200": "1200",
        "0.200": "0.20",
        "1200.000": "1200",
        "-R$0,005": "-0.01",
        "9999999999999.994": "9999999999999.99",
    }
    invalid_cases = dict.fromkeys(
        ["R$ -", "1e3", "1,2,3", "5.", "9999999999999.995", "1" + ".000" * 5000, None]
    )
    check(
        lambda x: numbers.parse_money(x, "R$"),
        {**{k: Decimal(v) for k, v in valid_cases.items()}, **invalid_cases},
    )


def test_parse_money_can_treat_single_dot_as_decimal_separator(check):
    cases = {"1.200": Decimal("1.20"), "1.200,5": Decimal("1200.50"), "1.200.000": None}
    check(lambda x: numbers.parse_money(x, "R$", grouped_wholes=False), cases)


def test_classification_follows_rule_precedence(check):
    categories = {
        "RACAO MEDICAMENTOSA": "Medicamento",
        "BRINQUEDO PARA GATO": "Racao",
        None: "Nao Informado",
    }
    check(lambda x: labels.classify(x, CATEGORY_RULES), categories)
    check(
        lambda x: labels.classify(x, CHANNEL_RULES),
        {"WHATSAPP": "WhatsApp", "LOJA DO SITE": "Site"},
    )
    check(
        lambda x: labels.classify_multilabel(x, CHANNEL_RULES),
        {"WHATSAPP": ("WhatsApp", "App"), None: ()},
    )


def test_flags_require_exact_match(check):
    cases = {
        "X": "Sim",
        "NAO": "Nao",
        "SIMPLES": "Nao Informado",
        None: "Nao Informado",
    }
    check(lambda x: labels.label_by_membership(x, FLAG_SPELLINGS), cases)


def test_size_band_boundaries(check):
    cases = {
        0: "Pequena",
        149: "Pequena",
        150: "Media",
        400: "Media",
        401: "Grande",
        None: "Nao Informado",
    }
    check(lambda x: labels.label_by_range(x, SIZE_BANDS), cases, "int")


def test_safe_divide_avoids_double_rounding(spark):
    rng = Random(1)
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -8),
        (1249999996, 10**10),
        (10**24 - 1, 8 * 10**24),
        (10**22, 3),
    ]
    pairs += [
        (rng.randint(-9999, 9999), rng.choice([-40, 7, 8, 200])) for _ in range(300)
    ]

    def divide_half_up(dividend, divisor):
        hundredths = Fraction(dividend, divisor) * 100
        return Decimal(int(hundredths + Fraction(1 if hundredths > 0 else -1, 2))) / 100

    df = create_df(
        spark, "a decimal(30,0), b decimal(30,0)", [*pairs, (1, 0), (1, None)]
    )
    quotients = [
        value
        for (value,) in collect_tuples(
            df.select(exact.safe_divide(col("a"), col("b"), 25, 2).alias("q"))
        )
    ]
    assert quotients == [*(divide_half_up(*pair) for pair in pairs), None, None]
