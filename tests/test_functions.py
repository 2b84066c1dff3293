from datetime import date, datetime
from random import Random

from pyspark.sql.functions import col, lit

from logcellar.frames import create_local_df
from logcellar.functions import bits, clock, text
from tests.comparing import assert_rows


def assert_expression_results(spark, input_type, expression, expected):
    """Apply an expression to each key of `expected` and compare with its value."""
    input_df = create_local_df(
        spark, [(value,) for value in expected], f"x {input_type}"
    )
    assert_rows(input_df.select("x", expression(col("x"))), expected.items())


def test_decode_utf8_replaces_invalid_sequences_like_python(spark):
    # Synthetic corrupt input: random sequences of UTF-8 boundary bytes.
    boundary_bytes = bytes.fromhex(
        "61 80 8f 90 9f a0 b3 bd bf c0 c2 e0 e5 ef f0 f4 f5 ff"
    )
    rng = Random(0)
    samples = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(0, 6))) for _ in range(3000)
    ]
    expected = {data: data.decode(errors="replace") for data in samples}
    assert_expression_results(
        spark, "BINARY", text.decode_utf8, expected | {None: None}
    )
    expected_validity = {data: expected[data].encode() == data for data in samples}
    assert_expression_results(spark, "BINARY", text.is_utf8, expected_validity)


def test_flat_text_trims_only_spaces_and_c0_control_characters(spark):
    preserved = "\xa0a\x7f"
    cases = {
        b"\x00 a b\r\n": "a b",
        b" \t": None,
        b"": None,
        None: None,
        preserved.encode(): preserved,
    }
    assert_expression_results(spark, "BINARY", text.flat_text, cases)


def test_parse_digits_accepts_only_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        ["", "-1", "+1", " 1", "1\n", "1.0", "9" * 19, "\u0665", None]
    )
    assert_expression_results(
        spark,
        "STRING",
        text.parse_digits,
        invalid_cases | {"007": 7, "9" * 18: 10**18 - 1},
    )


def test_fingerprints_are_distinct_and_bounded_in_length(spark):
    values = ["", "a", "a" * 63, "a" * 64, "a" * 9000 + "b", "a" * 9000 + "c"]
    df = create_local_df(spark, [(value,) for value in [*values, None]], "x STRING")
    fingerprints = [row[0] for row in df.select(text.fingerprint(col("x"))).collect()]
    assert fingerprints.pop() is None
    assert len(set(map(bytes, fingerprints))) == len(values)
    assert max(map(len, fingerprints)) == 64


def test_utc_day_handles_day_boundaries_and_pre_epoch_timestamps(spark):
    cases = {
        datetime(2025, 3, 9, 0, 0): date(2025, 3, 9),
        datetime(2025, 3, 9, 23, 59, 59, 999_999): date(2025, 3, 9),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): date(1969, 12, 31),
        None: None,
    }
    assert_expression_results(spark, "TIMESTAMP", clock.utc_day, cases)


def test_floor_div_is_exact_for_large_and_negative_numbers(spark):
    numbers = [0, 6, 7, -1, -7, -8, 2**62 + 5]
    assert_expression_results(
        spark, "BIGINT", lambda x: clock.floor_div(x, 7), {n: n // 7 for n in numbers}
    )


def test_lowest_and_highest_bit_include_sign_bit(spark):
    sign_bit = -(2**63)
    assert_expression_results(
        spark, "BIGINT", bits.lowest_bit, {0: None, 1: 0, 12: 2, sign_bit: 63, -1: 0}
    )
    assert_expression_results(
        spark, "BIGINT", bits.highest_bit, {0: None, 1: 0, 12: 3, sign_bit: 63, -1: 63}
    )


def test_bits_below_keeps_only_lower_bits(spark):
    full_mask = lit(-1).cast("long")
    expected = {0: 0, 3: 7, 63: 2**63 - 1, 64: -1, 10**12: -1}
    assert_expression_results(
        spark, "BIGINT", lambda bit: bits.bits_below(full_mask, bit), expected
    )
