"""Wei parsing agrees with exact decimal arithmetic on generated amount text."""

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nftlake.functions.wei import to_wei

digits = st.text(alphabet="0123456789", min_size=1, max_size=42)
amounts = st.one_of(
    digits,
    st.builds(lambda sign, a, b: f"{sign}{a}.{b}", st.sampled_from(["", "-", "+"]), digits, digits),
    st.builds(lambda a, e: f"{a}e{e}", digits, st.integers(-5, 40)),
    st.builds(lambda a: f"  {a} ", digits),
    st.sampled_from(["", "x", "1.2.3", "--1", "0x10", "1e", " ", "12a"]),
)


def expected(text: str):
    with localcontext() as ctx:
        ctx.prec = 200
        try:
            d = Decimal(text.strip())
        except InvalidOperation:
            return None
        if not d.is_finite() or text.strip() == "" or any(c in text.strip() for c in "nN_ "):
            return None
        if abs(d) >= Decimal(10) ** 60:
            return None
        r = d.quantize(Decimal(1), rounding=ROUND_HALF_UP)
        return None if len(str(abs(r))) > 38 else r


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amounts, min_size=1, max_size=40))
def test_to_wei_matches_exact_rounding(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(to_wei("v")).collect()]
    assert got == [expected(t) for t in texts]
