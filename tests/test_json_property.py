"""JSON validity agrees with a strict parser on generated documents, truncations and trailing text."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nftlake.functions.json import json_is_valid, json_is_valid_object

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12), st.text(max_size=6))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)), max_leaves=8)
# Trailing text chosen to slip past one wrapper or the other.
tails = st.sampled_from(["", " ", "\n", "x", "]", "}", ",1", ',"k":1', "],0]", "}}", " {}"])


def strict(text: str):
    def no_constants(name):
        raise ValueError(name)

    try:
        return True, json.loads(text, parse_constant=no_constants)
    except ValueError:
        return False, None


@st.composite
def documents(draw):
    text = json.dumps(draw(values), ensure_ascii=draw(st.booleans()))
    cut = draw(st.integers(0, len(text)))
    return text[:cut] if draw(st.booleans()) else text + draw(tails)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(documents(), min_size=1, max_size=30))
def test_validity_matches_a_strict_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    got = [(r[0], r[1]) for r in df.select(json_is_valid("j"), json_is_valid_object("j")).collect()]
    want = []
    for t in texts:
        ok, value = strict(t)
        want.append((ok, ok and isinstance(value, dict)))
    assert got == want
