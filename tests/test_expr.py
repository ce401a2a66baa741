from decimal import Decimal

from pyspark.sql import functions as F

from fieldscore.functions.expr import decimal_text, hms, rnd, survey_date, title_case


def one_col(spark, values, type_, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_rnd_is_half_to_even_on_the_scaled_double(spark):
    assert one_col(spark, [0.25, 0.35, -0.25], "double", lambda c: rnd(c, 1)) == [0.2, 0.4, -0.2]
    assert one_col(spark, [0.545, 2.5, 3.5], "double", lambda c: rnd(c, 2)) == [0.55, 2.5, 3.5]
    assert one_col(spark, [2.5, 3.5, -0.4], "double", lambda c: rnd(c, 0)) == [2.0, 4.0, 0.0]


def test_hms(spark):
    assert one_col(spark, [3725.9, 90061.0, None, 0.0], "double", hms) == ["01:02:05", "01:01:01", None, "00:00:00"]


def test_title_case(spark):
    got = one_col(spark, ["o'neil  mc-DONALD 3rd", "đình\tBAO", None, "  x ", ""], "string", title_case)
    assert got == ["O'Neil Mc-Donald 3Rd", "Đình Bao", "", "X", ""]


def test_title_case_is_idempotent_and_case_blind(spark):
    values = ["nGUYỄN  văn-a", "ANH tuấn 2b", "a'b c"]
    once = one_col(spark, values, "string", title_case)
    assert one_col(spark, once, "string", title_case) == once
    assert one_col(spark, [v.upper() for v in values], "string", title_case) == once


def test_survey_date(spark):
    got = one_col(spark, ["Jul 5, 2022 9:03:07 AM", "Dec 31, 2022 11:59:59 PM", "bad", "", None, "2022-07-05"],
                  "string", survey_date)
    assert got == ["05/07/2022", "31/12/2022", None, None, None, None]


def test_decimal_text_has_no_exponent(spark):
    got = one_col(spark, [40470000.0, 8094.0, 8093.72, 0.0001, 2.0, None], "double", decimal_text)
    assert got == ["40470000.0", "8094.0", "8093.72", "0.0001", "2.0", None]


def test_decimal_text_keeps_every_digit_at_any_size(spark):
    values = [4.047e7, 1.5, -2.5e21, 1e300, 1.2345678901234567e10, 123456789.125, 1e-4, -1.25e-20, 0.0, 4.0e7]
    got = one_col(spark, [*values, None], "double", decimal_text)
    want = [format(Decimal(repr(v)), "f") for v in values]
    assert got == [w if "." in w else f"{w}.0" for w in want] + [None]
