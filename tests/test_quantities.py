from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from blockwait.functions import instants, quantities
from tests.feed import ETHER, GWEI, at
from tests.results import collect_sorted_rows, table

NUMBERS = st.integers(0, 125).flatmap(
    lambda bits: st.integers(max(0, 2**bits - 2), 2 ** (bits + 1))
)
HEX_ENCODINGS = st.tuples(NUMBERS, st.integers(0, 40), st.sampled_from("xX"))


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(HEX_ENCODINGS, min_size=100, max_size=200))
def test_hex_decoding_matches_python_integers(spark, encodings):
    hex_rows = [
        (n, f"0x{'0' * zeros}{number:{case}}")
        for n, (number, zeros, case) in enumerate(encodings)
    ]
    long_col = quantities.decode_long(col("text"))
    decimal_col = quantities.decode_decimal(col("text"))
    decoded = table(spark, "n int, text string", hex_rows).select(
        "n",
        long_col,
        quantities.whole_gwei(long_col),
        decimal_col,
        quantities.ether(decimal_col),
        quantities.exact_ether(decimal_col),
    )
    for (_, *actual), (number, _, _) in zip(
        collect_sorted_rows(decoded), encodings, strict=True
    ):
        assert actual[:2] == (
            [number, number // GWEI] if number < 2**63 else [None, None]
        )
        exact = Fraction(number, ETHER)
        assert actual[2:] == (
            [number, float(exact), exact] if number < 2**120 else [None, None, None]
        )


def test_invalid_hex_quantity_decodes_to_null(spark):
    invalid_values = [
        None,
        "",
        "0x",
        "1f",
        "0X1f",
        "0x1g",
        "0x-1",
        "+0x1",
        " 0x1",
        "0x1 ",
        "0x1\n",
        "0x１",
    ]
    text_col = col("text")
    df = table(spark, "text string", [(value,) for value in invalid_values])
    assert set(
        collect_sorted_rows(
            df.select(
                quantities.decode_long(text_col), quantities.decode_decimal(text_col)
            )
        )
    ) == {(None, None)}


def test_only_whole_gwei_conversion_rounds_down(spark):
    converters = (
        quantities.whole_gwei,
        quantities.fractional_gwei,
        quantities.exact_gwei,
    )
    df = table(spark, "wei bigint", [(999_999_999,), (1_999_999_999,)])
    assert collect_sorted_rows(
        df.select(*(convert(col("wei")) for convert in converters))
    ) == [
        (0, 0.999999999, Decimal("0.999999999")),
        (1, 1.999999999, Decimal("1.999999999")),
    ]


def test_legacy_ether_drops_leading_zeros_of_fractional_part(spark):
    amounts = [0, 1, ETHER // 20, ETHER // 10, ETHER, ETHER + ETHER // 20, 2**64]
    wei = quantities.decode_decimal(col("text"))
    df = table(spark, "text string", [(hex(amount),) for amount in amounts])
    result = df.select(
        quantities.ether(wei),
        quantities.legacy_ether(wei),
        quantities.legacy_ether_is_wrong(wei),
    )
    assert collect_sorted_rows(result) == [
        (0.0, 0.0, False),
        (1e-18, 0.1, True),
        (0.05, 0.5, True),
        (0.1, 0.1, False),
        (1.0, 1.0, False),
        (1.05, 1.5, True),
        (18.446744073709553, 18.446744073709553, False),
    ]


def test_time_buckets_round_down_for_pre_epoch_timestamps(spark):
    pre_epoch = at(0).replace(year=1969, month=12, day=31, hour=23)
    df = table(
        spark,
        "t timestamp",
        [(pre_epoch.replace(minute=59, second=59, microsecond=999_999),)],
    )
    buckets = df.select(
        instants.time_bucket_start("t", instants.HOUR), instants.utc_date("t")
    )
    assert collect_sorted_rows(buckets) == [(pre_epoch, pre_epoch.date())]
